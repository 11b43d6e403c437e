WITH columns AS (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE staged_lines)),
counted AS (
    SELECT column_name, CASE WHEN NOT is_text AND text = '-0.0' THEN '0.0' ELSE text END AS value,
           count(*) AS holders
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_lines)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN columns USING (column_name)
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(holders) FILTER (value IS NULL), 0)::BIGINT AS nulls,
       count(value) AS distinct_values,
       coalesce(max(holders) FILTER (value IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(holders) FILTER (trim(value, ' ') = ''), 0) END::BIGINT AS blanks,
       CASE WHEN is_text THEN max(length(value)) END::INTEGER AS max_length
FROM columns LEFT JOIN counted USING (column_name)
GROUP BY column_name, is_text
