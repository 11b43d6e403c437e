-- The archive's records, with their fields as text and as each kind of number that they fit.
SELECT *,
       [CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS INTEGER) END
        FOR field IN fields] AS ints,
       [CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS BIGINT) END
        FOR field IN fields] AS bigints,
       [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
        FOR field IN fields] AS doubles
FROM (
    SELECT *,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM extract_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)
