WITH used(name, key) AS (
    SELECT 'customer_id', customer_id::VARCHAR FROM stored_facts
    UNION ALL SELECT 'product_id', product_id::VARCHAR FROM stored_facts
    UNION ALL SELECT 'category_id', category_id::VARCHAR FROM stored_facts
    UNION ALL SELECT 'shipping_id', shipping_id::VARCHAR FROM stored_facts
    UNION ALL SELECT 'region_id', region_id::VARCHAR FROM stored_facts
    UNION ALL SELECT 'order_date', order_date::VARCHAR FROM stored_facts
),
known(name, key) AS (
    SELECT 'customer_id', customer_id::VARCHAR FROM stored_customers
    UNION SELECT 'product_id', product_id::VARCHAR FROM stored_products
    UNION SELECT 'category_id', category_id::VARCHAR FROM stored_categories
    UNION SELECT 'shipping_id', shipping_id::VARCHAR FROM stored_shipping
    UNION SELECT 'region_id', region_id::VARCHAR FROM stored_regions
    UNION SELECT 'order_date', full_date::VARCHAR FROM stored_dates
),
orphans AS (SELECT * FROM used ANTI JOIN known USING (name, key)),
unused AS (SELECT * FROM known ANTI JOIN used USING (name, key))
SELECT column_name,
       (SELECT count(*) FROM used WHERE name = column_name AND key IS NULL) AS null_rows,
       (SELECT count(key) FROM orphans WHERE name = column_name) AS orphan_rows,
       (SELECT count(DISTINCT key) FROM orphans WHERE name = column_name) AS orphan_keys,
       (SELECT count(key) FROM unused WHERE name = column_name) AS unused_keys
FROM unnest(['customer_id', 'product_id', 'category_id', 'shipping_id', 'region_id', 'order_date'])
    AS checked(column_name)
