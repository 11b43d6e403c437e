WITH totals AS {{kpi_totals}}
SELECT 'trend' AS panel, strftime(month, '%Y-%m') AS label, NULL AS detail, total_sales AS value
FROM {{sales_summary}}
UNION ALL SELECT 'segment', segment, NULL, revenue FROM {{customer_analysis}}
UNION ALL SELECT 'region', region, market, revenue FROM {{top_regions}}
UNION ALL SELECT 'shipping', shipping_mode, delivery_status, orders FROM {{shipping_performance}}
UNION ALL SELECT 'kpi', 'Total Revenue', NULL, total_sales FROM totals
UNION ALL SELECT 'kpi', 'Total Profit', NULL, total_profit FROM totals
UNION ALL SELECT 'kpi', 'Total Orders', NULL, total_orders FROM totals
