SELECT *
FROM (
    SELECT product_card_id AS product_id, product_name, product_category_id AS category_id,
           product_price, product_status
    FROM staged_lines
)
GROUP BY product_id, product_name, category_id, product_price, product_status
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY count(*) DESC, product_name NULLS LAST, category_id NULLS LAST,
             product_price NULLS LAST, product_status NULLS LAST
) = 1
