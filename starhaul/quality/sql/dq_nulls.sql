SELECT *
FROM (VALUES
    ('stored_facts', 'order_id', (SELECT count(*) FROM stored_facts WHERE order_id IS NULL)),
    ('stored_facts', 'customer_id', (SELECT count(*) FROM stored_facts WHERE customer_id IS NULL)),
    ('stored_facts', 'product_id', (SELECT count(*) FROM stored_facts WHERE product_id IS NULL)),
    ('stored_facts', 'category_id', (SELECT count(*) FROM stored_facts WHERE category_id IS NULL)),
    ('stored_facts', 'shipping_id', (SELECT count(*) FROM stored_facts WHERE shipping_id IS NULL)),
    ('stored_facts', 'region_id', (SELECT count(*) FROM stored_facts WHERE region_id IS NULL)),
    ('stored_facts', 'order_date', (SELECT count(*) FROM stored_facts WHERE order_date IS NULL)),
    ('stored_customers', 'customer_id', (SELECT count(*) FROM stored_customers WHERE customer_id IS NULL)),
    ('stored_products', 'product_id', (SELECT count(*) FROM stored_products WHERE product_id IS NULL)),
    ('stored_categories', 'category_id', (SELECT count(*) FROM stored_categories WHERE category_id IS NULL)),
    ('stored_shipping', 'shipping_id', (SELECT count(*) FROM stored_shipping WHERE shipping_id IS NULL)),
    ('stored_regions', 'region_id', (SELECT count(*) FROM stored_regions WHERE region_id IS NULL))
) AS results(table_name, column_name, null_count)
