SELECT CASE WHEN order_region IS NOT NULL THEN market END AS market,
       CASE WHEN market IS NOT NULL THEN order_region END AS region,
       CASE WHEN delivery_status IS NOT NULL THEN shipping_mode END AS shipping_mode,
       CASE WHEN shipping_mode IS NOT NULL THEN delivery_status END AS delivery_status,
       count(*) AS lines, sum(exact_sales)::DOUBLE AS revenue, count(DISTINCT customer_id) AS customers
FROM {{timed_lines}}
GROUP BY 1, 2, 3, 4
