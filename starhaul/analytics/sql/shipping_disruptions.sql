WITH bad AS (
    SELECT region_id, date_trunc('week', order_date)::DATE AS week, count(*) AS lines,
           count(*) FILTER (late_delivery_risk = 1) AS late_lines
    FROM stored_facts
    WHERE region_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
    HAVING 4 * late_lines >= 3 * lines
),
starts AS (
    SELECT region_id, week AS first_week FROM bad EXCEPT SELECT region_id, week + 7 FROM bad
)
SELECT bad.region_id, first_week, max(week) AS last_week, count(*)::INTEGER AS weeks,
       sum(lines)::BIGINT AS lines, sum(late_lines)::BIGINT AS late_lines
FROM bad ASOF JOIN starts ON bad.region_id = starts.region_id AND week >= first_week
GROUP BY ALL
HAVING count(*) >= 2
