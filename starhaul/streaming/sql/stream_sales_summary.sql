SELECT date_trunc('month', ordered_at)::DATE AS month,
       sum(exact_sales)::DOUBLE AS total_sales,
       sum(exact_profit)::DOUBLE AS total_profit,
       sum(order_item_quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_id) AS total_orders
FROM {{timed_lines}}
GROUP BY ALL
