SELECT order_id, customer_id, date_trunc('month', order_date)::DATE AS order_month, order_date,
       segment, country, product_name, category_name, department_name, shipping_mode, market, region,
       quantity, sales, profit
FROM stored_facts
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, segment, country FROM stored_customers ORDER BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) product_id, product_name FROM stored_products ORDER BY ALL
) USING (product_id)
LEFT JOIN (
    SELECT DISTINCT ON (category_id) category_id, category_name, department_name
    FROM stored_categories
    ORDER BY ALL
) USING (category_id)
LEFT JOIN (
    SELECT DISTINCT ON (shipping_id) shipping_id, shipping_mode FROM stored_shipping ORDER BY ALL
) USING (shipping_id)
LEFT JOIN (
    SELECT DISTINCT ON (region_id) region_id, market, region FROM stored_regions ORDER BY ALL
) USING (region_id)
