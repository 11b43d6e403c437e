SELECT *
FROM (
    SELECT category_id, category_name, department_id, department_name
    FROM staged_lines
)
GROUP BY category_id, category_name, department_id, department_name
QUALIFY row_number() OVER (
    PARTITION BY category_id
    ORDER BY count(*) DESC, category_name NULLS LAST, department_id NULLS LAST,
             department_name NULLS LAST
) = 1
