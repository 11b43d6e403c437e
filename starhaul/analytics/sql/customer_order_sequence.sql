SELECT customer_id, order_id, row_number() OVER in_time AS order_no, order_date,
       (order_date - lag(order_date) OVER in_time)::INTEGER AS gap_days,
       sales::DOUBLE AS revenue,
       (sum(sales) OVER in_time)::DOUBLE AS lifetime_revenue
FROM (
    SELECT customer_id, order_id, min(order_date) AS order_date, round(coalesce(sum(sales), 0), 2) AS sales
    FROM {{exact_facts}}
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_id)
