WITH waits AS (
    SELECT shipping_mode, ordered_at::DATE AS ordered_on, shipped_at::DATE AS shipped_on, exact_sales
    FROM {{timed_lines}}
    WHERE shipped_at::DATE >= ordered_at::DATE
)
SELECT days.shipping_mode, day,
       count(*) FILTER (ordered_on = day) AS ordered,
       count(*) FILTER (shipped_on = day) AS shipped,
       count(*) FILTER (shipped_on > day) AS backlog,
       round(coalesce(sum(exact_sales) FILTER (shipped_on > day), 0), 2)::DOUBLE AS backlog_value
FROM (SELECT DISTINCT shipping_mode, unnest([ordered_on, shipped_on]) AS day FROM waits) AS days
JOIN waits
    ON waits.shipping_mode IS NOT DISTINCT FROM days.shipping_mode AND day BETWEEN ordered_on AND shipped_on
GROUP BY ALL
