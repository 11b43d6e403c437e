SELECT market, order_region AS region, count(*) AS lines, count(DISTINCT order_id) AS orders,
       round(coalesce(sum(exact_sales), 0), 2)::DOUBLE AS revenue,
       round(coalesce(sum(exact_profit), 0), 2)::DOUBLE AS profit
FROM {{deciding_changes}}
WHERE op <> 'D' AND market IS NOT NULL AND order_region IS NOT NULL
GROUP BY ALL
