SELECT order_id,
       min(customer_id) AS customer_id,
       count(*) AS lines,
       count(DISTINCT product_card_id) AS products,
       sum(order_item_quantity)::BIGINT AS quantity,
       round(sum(exact_sales), 2)::DOUBLE AS revenue,
       round(sum(order_item_discount::DECIMAL(18, 6)), 2)::DOUBLE AS discount,
       round(sum(exact_profit), 2)::DOUBLE AS profit,
       min(ordered_at) AS ordered_at,
       max(shipped_at) AS last_shipped_at,
       coalesce(bool_or(late_delivery_risk = 1), false) AS any_late
FROM {{timed_lines}}
WHERE order_id IS NOT NULL
GROUP BY order_id
