SELECT date_trunc('hour', changed_at) AS hour_start,
       count(*) AS changes,
       count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOUR) AS late_changes,
       count(*) FILTER (op <> 'D' AND sales < 0) AS negative_sales,
       count(*) FILTER (op <> 'D' AND order_item_quantity < 0) AS negative_quantity,
       count(*) FILTER (op <> 'D' AND abs(order_item_profit_ratio) > 5) AS invalid_profit_ratio,
       count(*) FILTER (op <> 'D' AND ordered_at IS NULL) AS invalid_date
FROM {{timed_changes}}
GROUP BY ALL
