SELECT place.region_id, full_date,
       round(coalesce(sum(sales) FILTER (order_date = full_date), 0), 2)::DOUBLE AS revenue,
       round(coalesce(sum(sales) FILTER (order_date > full_date - 7), 0), 2)::DOUBLE AS revenue_7d,
       round(coalesce(sum(sales), 0), 2)::DOUBLE AS revenue_28d
FROM (
    SELECT region_id, unnest((SELECT list(DISTINCT full_date) FROM stored_dates)) AS full_date
    FROM (SELECT DISTINCT region_id FROM stored_facts WHERE region_id IS NOT NULL)
) AS place
LEFT JOIN {{exact_facts}} AS fact
    ON fact.region_id = place.region_id AND order_date BETWEEN full_date - 27 AND full_date
GROUP BY ALL
