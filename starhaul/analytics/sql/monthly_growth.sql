WITH months AS (
    SELECT market, date_trunc('month', ordered_at)::DATE AS month,
           round(coalesce(sum(exact_sales), 0), 2) AS revenue
    FROM {{timed_lines}}
    WHERE ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT now.market, now.month, now.revenue::DOUBLE AS revenue,
       now.revenue::DOUBLE / nullif(last_month.revenue, 0) AS month_ratio,
       now.revenue::DOUBLE / nullif(last_year.revenue, 0) AS year_ratio,
       sum(now.revenue) OVER (PARTITION BY now.market, year(now.month) ORDER BY now.month)::DOUBLE
           AS year_to_date
FROM months AS now
LEFT JOIN months AS last_month
    ON last_month.market IS NOT DISTINCT FROM now.market AND last_month.month = now.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.market IS NOT DISTINCT FROM now.market AND last_year.month = now.month - INTERVAL 1 YEAR
