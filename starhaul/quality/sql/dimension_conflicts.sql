WITH cells AS (
    SELECT *
    FROM (
        SELECT customer_id, product_card_id, category_id,
               COLUMNS(['customer_fname', 'customer_lname', 'customer_segment', 'customer_city',
                        'customer_state', 'customer_country', 'customer_zipcode',
                        'product_name', 'product_category_id', 'product_price', 'product_status',
                        'category_name', 'department_id', 'department_name'])::VARCHAR
        FROM staged_lines
    ) UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (COLUMNS(* EXCLUDE (customer_id, product_card_id, category_id)))
    )
),
versions AS (
    SELECT replace(split_part(attribute, '_', 1), 'department', 'category') AS dimension,
           CASE split_part(attribute, '_', 1) WHEN 'customer' THEN customer_id
                                              WHEN 'product' THEN product_card_id
                                              ELSE category_id END AS key_id,
           attribute, value, count(*) AS holders
    FROM cells
    GROUP BY ALL
)
SELECT dimension, key_id, attribute, count(*) AS variants, sum(holders)::BIGINT AS lines,
       (sum(holders) - max(holders))::BIGINT AS minority_lines
FROM versions
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
