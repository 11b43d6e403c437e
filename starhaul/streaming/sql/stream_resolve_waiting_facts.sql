WITH offered(dimension, key, id, arrived_at, arrival_id) AS (
    SELECT 'customer', [customer_id::VARCHAR], customer_id, NULL::TIMESTAMP, NULL::BIGINT FROM stored_customers
    UNION ALL SELECT 'product', [product_id::VARCHAR], product_id, NULL, NULL FROM stored_products
    UNION ALL SELECT 'shipping', [shipping_mode, delivery_status], shipping_id, NULL, NULL FROM stored_shipping
    UNION ALL SELECT 'region', [market, region], region_id, NULL, NULL FROM stored_regions
    UNION ALL
    SELECT unnest(['customer', 'product', 'shipping', 'region']),
           unnest([[customer_id::VARCHAR], [product_id::VARCHAR], [shipping_mode, delivery_status], [market, region]]),
           unnest([customer_id, product_id, shipping_id, region_id]), arrived_at, arrival_id
    FROM member_arrivals
),
members AS (
    SELECT * FROM offered
    WHERE id IS NOT NULL AND list_count(key) = len(key)
    QUALIFY row_number() OVER (PARTITION BY dimension, key ORDER BY arrived_at NULLS FIRST, arrival_id, id) = 1
)
SELECT order_item_id, order_id, customer_id, product_card_id AS product_id, s.id AS shipping_id, r.id AS region_id,
       ordered_at::DATE AS order_date, sales,
       list_count([c.id, p.id, s.id, r.id]) = 4 AS resolved,
       list_where(['customer', 'product', 'shipping', 'region'],
                  [c.id IS NULL, p.id IS NULL, s.id IS NULL, r.id IS NULL]) AS missing,
       if(resolved, greatest(c.arrived_at, p.arrived_at, s.arrived_at, r.arrived_at), NULL) AS resolved_at
FROM {{timed_lines}} AS line
LEFT JOIN members AS c ON c.dimension = 'customer' AND c.key = [customer_id::VARCHAR]
LEFT JOIN members AS p ON p.dimension = 'product' AND p.key = [product_card_id::VARCHAR]
LEFT JOIN members AS s ON s.dimension = 'shipping' AND s.key = [shipping_mode, delivery_status]
LEFT JOIN members AS r ON r.dimension = 'region' AND r.key = [market, order_region]
