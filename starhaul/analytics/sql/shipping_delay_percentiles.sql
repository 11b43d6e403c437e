SELECT shipping_mode, market, order_region, count(*) AS lines, avg(delay) AS mean_delay,
       avg((delay > 0)::INTEGER) AS late_rate,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50,
       list(delay ORDER BY delay)[(count(*) * 90 + 99) // 100] AS p90,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99,
       max(delay) AS max_delay
FROM (SELECT *, days_for_shipping_real::BIGINT - days_for_shipment_scheduled AS delay FROM staged_lines)
WHERE delay IS NOT NULL
GROUP BY shipping_mode, market, order_region
