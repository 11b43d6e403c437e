SELECT year, market, order_region,
       row_number() OVER (PARTITION BY year, market, order_region ORDER BY revenue DESC, product_id)::INTEGER
           AS position,
       product_id, revenue, quantity
FROM (
    SELECT year(ordered_at)::INTEGER AS year, market, order_region, product_card_id AS product_id,
           round(coalesce(sum(exact_sales), 0), 2)::DOUBLE AS revenue,
           coalesce(sum(order_item_quantity), 0)::BIGINT AS quantity
    FROM {{timed_lines}}
    WHERE product_card_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
