WITH mentions(dimension, key, members, facts, sales) AS (
    SELECT unnest(['customer', 'product', 'category', 'shipping', 'region']),
           unnest([customer_id, product_id, category_id, shipping_id, region_id]), 0, 1, sales
    FROM {{exact_facts}}
    UNION ALL SELECT unnest(['customer', 'product', 'category', 'shipping', 'region']), -1, 0, 0, NULL
    UNION ALL SELECT 'customer', customer_id, 1, 0, NULL FROM stored_customers
    UNION ALL SELECT 'product', product_id, 1, 0, NULL FROM stored_products
    UNION ALL SELECT 'category', category_id, 1, 0, NULL FROM stored_categories
    UNION ALL SELECT 'shipping', shipping_id, 1, 0, NULL FROM stored_shipping
    UNION ALL SELECT 'region', region_id, 1, 0, NULL FROM stored_regions
)
SELECT dimension, coalesce(key, -1) AS key_id,
       CASE WHEN key_id = -1 THEN 'unknown' WHEN sum(members) > 0 THEN 'stored' ELSE 'inferred' END AS origin,
       sum(members)::BIGINT AS rows_before, sum(facts)::BIGINT AS lines,
       round(coalesce(sum(sales), 0), 2)::DOUBLE AS revenue
FROM mentions
GROUP BY dimension, key_id
