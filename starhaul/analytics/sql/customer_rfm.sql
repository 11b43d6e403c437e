SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id,
           (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS orders,
           round(coalesce(sum(sales), 0), 2)::DOUBLE AS revenue
    FROM {{exact_facts}}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
