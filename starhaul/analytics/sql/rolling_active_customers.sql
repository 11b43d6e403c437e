SELECT full_date,
       count(DISTINCT customer_id) FILTER (first_order = full_date) AS new_customers,
       count(DISTINCT customer_id) FILTER (order_date > full_date - 30) AS active_30d,
       count(DISTINCT customer_id) FILTER (order_date > full_date - 90) AS active_90d,
       count(DISTINCT customer_id) AS active_365d
FROM (SELECT DISTINCT full_date FROM stored_dates)
LEFT JOIN (
    SELECT DISTINCT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_order
    FROM stored_facts
) ON order_date BETWEEN full_date - 364 AND full_date
GROUP BY full_date
