SELECT *
FROM (VALUES
    ('stored_customers', 'customer_id',
     (SELECT count(*) FROM (SELECT 1 FROM stored_customers GROUP BY customer_id HAVING count(*) > 1))),
    ('stored_products', 'product_id',
     (SELECT count(*) FROM (SELECT 1 FROM stored_products GROUP BY product_id HAVING count(*) > 1))),
    ('stored_categories', 'category_id',
     (SELECT count(*) FROM (SELECT 1 FROM stored_categories GROUP BY category_id HAVING count(*) > 1))),
    ('stored_shipping', 'shipping_id',
     (SELECT count(*) FROM (SELECT 1 FROM stored_shipping GROUP BY shipping_id HAVING count(*) > 1))),
    ('stored_regions', 'region_id',
     (SELECT count(*) FROM (SELECT 1 FROM stored_regions GROUP BY region_id HAVING count(*) > 1)))
) AS results(table_name, key_column, duplicate_keys)
