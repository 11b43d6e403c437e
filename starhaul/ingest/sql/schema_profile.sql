WITH headers AS (
    SELECT generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name
    FROM (SELECT string_split(min(line_text), ',') AS names FROM extract_lines WHERE line_no = 1)
),
cells AS (
    SELECT line_id, generate_subscripts(list_resize(fields, 53), 1) AS position,
           unnest(fields) AS field, unnest(ints) AS small, unnest(bigints) AS large
    FROM {{extract_records}}
)
SELECT headers.position,
       column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(field) = count(small) THEN 'int'
            WHEN count(field) = count(large) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(line_id) AS row_count,
       count(line_id) - count(field) AS empty_count
FROM headers LEFT JOIN cells USING (position)
GROUP BY ALL
