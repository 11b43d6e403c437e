SELECT column_name,
       label,
       first_value(label) OVER (
           PARTITION BY column_name, regexp_replace(strip_accents(lower(label)), '[^\pL\d]', '', 'g')
           ORDER BY count(*) DESC, label
       ) AS usual_label,
       count(*) AS lines
FROM (
    SELECT market, order_region, order_country, customer_segment, customer_country, shipping_mode,
           delivery_status, order_status, type, category_name, department_name
    FROM staged_lines
) UNPIVOT (label FOR column_name IN (COLUMNS(*)))
WHERE regexp_matches(label, '[\pL\d]')
GROUP BY column_name, label
QUALIFY label <> usual_label
