WITH stored(key_column, key, member, details) AS (
    SELECT 'customer_id', customer_id, [customer_id::VARCHAR], own::VARCHAR FROM stored_customers AS own
    UNION SELECT 'product_id', product_id, [product_id::VARCHAR], own::VARCHAR FROM stored_products AS own
    UNION SELECT 'category_id', category_id, [category_id::VARCHAR], own::VARCHAR FROM stored_categories AS own
    UNION SELECT 'shipping_id', shipping_id, [shipping_mode, delivery_status], [scheduled_days, actual_days]::VARCHAR
          FROM stored_shipping
    UNION SELECT 'region_id', region_id, [market, region], '' FROM stored_regions
),
rebuilt(key_column, key, member, details) AS (
    SELECT 'customer_id', customer_id, [customer_id::VARCHAR], own::VARCHAR FROM {{dim_customer}} AS own
    UNION SELECT 'product_id', product_id, [product_id::VARCHAR], own::VARCHAR FROM {{dim_product}} AS own
    UNION SELECT 'category_id', category_id, [category_id::VARCHAR], own::VARCHAR FROM {{dim_category}} AS own
    UNION SELECT 'shipping_id', shipping_id, [shipping_mode, delivery_status], [scheduled_days, actual_days]::VARCHAR
          FROM {{dim_shipping}}
    UNION SELECT 'region_id', region_id, [market, region], '' FROM {{dim_region}}
),
outcomes AS (
    SELECT key_column, member,
           CASE WHEN count(stored.key) = 0 THEN 'added'
                WHEN count(rebuilt.key) = 0 THEN 'removed'
                WHEN bool_or(stored.key != rebuilt.key) THEN 'renumbered'
                WHEN bool_or(stored.details != rebuilt.details) THEN 'changed'
                ELSE 'unchanged' END AS outcome
    FROM (FROM stored WHERE key IS NOT NULL) AS stored
    FULL JOIN (FROM rebuilt WHERE key IS NOT NULL) AS rebuilt USING (key_column, member)
    GROUP BY key_column, member
),
used AS (
    SELECT key_column, member, count(*) AS facts
    FROM (FROM stored_facts
          UNPIVOT (key FOR key_column IN (customer_id, product_id, category_id, shipping_id, region_id)))
    JOIN (SELECT DISTINCT key_column, key, member FROM stored) USING (key_column, key)
    GROUP BY ALL
)
SELECT key_column, outcome, count(*) AS members, coalesce(sum(facts), 0)::BIGINT AS facts
FROM outcomes LEFT JOIN used USING (key_column, member)
GROUP BY ALL
