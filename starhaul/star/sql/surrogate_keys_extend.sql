WITH mentions(dimension, label_1, label_2, id, staged) AS (
    SELECT 'region', market, order_region, NULL, 1 FROM staged_lines
    UNION ALL SELECT 'region', market, region, region_id, 0 FROM stored_regions
    UNION ALL SELECT 'shipping', shipping_mode, delivery_status, NULL, 1 FROM staged_lines
    UNION ALL SELECT 'shipping', shipping_mode, delivery_status, shipping_id, 0 FROM stored_shipping
),
members AS (
    SELECT dimension, label_1, label_2, min(id) AS stored_id, sum(staged)::BIGINT AS staged_rows,
           greatest(max(max(id)) OVER (PARTITION BY dimension), 0) AS highest
    FROM mentions
    GROUP BY dimension, label_1, label_2
)
SELECT dimension, label_1, label_2,
       coalesce(stored_id, highest + row_number() OVER (
           PARTITION BY dimension, stored_id ORDER BY label_1 NULLS FIRST, label_2 NULLS FIRST
       )) AS member_id,
       stored_id, staged_rows
FROM members
