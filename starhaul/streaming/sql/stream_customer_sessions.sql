WITH inserts AS (
    SELECT *,
           changed_at > lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at)
                        + INTERVAL 30 MINUTE AS opens
    FROM {{timed_changes}}
    WHERE op = 'I' AND customer_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY changed_at) AS session
    FROM inserts
)
SELECT customer_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS lines,
       count(DISTINCT order_id) AS orders, round(coalesce(sum(exact_sales), 0), 2)::DOUBLE AS revenue
FROM numbered
GROUP BY customer_id, session
