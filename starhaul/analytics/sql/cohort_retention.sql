WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM {{exact_facts}}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT cohort, date_diff('month', cohort, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       round(coalesce(sum(sales), 0), 2)::DOUBLE AS revenue
FROM placed
JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort) USING (cohort)
GROUP BY cohort, months_since, cohort_size
