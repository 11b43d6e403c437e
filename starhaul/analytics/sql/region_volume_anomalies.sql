WITH daily AS (
    SELECT region_id, order_date, count(DISTINCT order_id) AS orders FROM stored_facts GROUP BY ALL
),
examined AS (
    SELECT region_id, unnest((SELECT list(DISTINCT full_date) FROM stored_dates)) AS full_date
    FROM (SELECT DISTINCT region_id FROM stored_facts WHERE region_id IS NOT NULL)
),
histories AS (
    SELECT day.region_id, full_date, back, coalesce(orders, 0) AS seen
    FROM (SELECT *, unnest(range(29))::INTEGER AS back FROM examined) AS day
    LEFT JOIN daily ON daily.region_id = day.region_id AND order_date = full_date - back
    WHERE full_date >= (SELECT min(full_date) + 28 FROM stored_dates)
)
SELECT *, (orders - baseline) / deviation AS z_score
FROM (
    SELECT region_id, full_date,
           max(seen) FILTER (back = 0) AS orders,
           avg(seen) FILTER (back > 0) AS baseline,
           stddev_pop(seen) FILTER (back > 0) AS deviation
    FROM histories
    GROUP BY ALL
)
WHERE deviation > 0 AND abs(orders - baseline) > 3 * deviation + 1e-9
