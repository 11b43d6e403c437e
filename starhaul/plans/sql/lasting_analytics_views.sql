WITH facts AS {{exact_facts}},
lines AS {{timed_lines}},
shown(phase, view_name, labels, sales, profit, counted) AS (
    SELECT 'before', 'sales_summary', [strftime(order_date, '%Y-%m')], sales, profit, order_id FROM facts
    UNION ALL
    SELECT 'before', 'customer_analysis', [segment], sales, profit, customer_id
    FROM facts JOIN stored_customers USING (customer_id)
    UNION ALL
    SELECT 'before', 'region_performance', [market, region], sales, profit, order_id
    FROM facts JOIN stored_regions USING (region_id)
    UNION ALL
    SELECT 'before', 'shipping_performance', [shipping_mode, member.delivery_status], sales, profit, order_id
    FROM facts JOIN stored_shipping AS member USING (shipping_id)
    UNION ALL
    SELECT 'after', 'sales_summary', [strftime(ordered_at, '%Y-%m')], exact_sales, exact_profit, order_id FROM lines
    UNION ALL
    SELECT 'after', 'customer_analysis', [], exact_sales, exact_profit, customer_id
    FROM lines WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'after', 'region_performance', [market, order_region], exact_sales, exact_profit, order_id
    FROM lines WHERE market IS NOT NULL AND order_region IS NOT NULL
    UNION ALL
    SELECT 'after', 'shipping_performance', [shipping_mode, delivery_status], exact_sales, exact_profit, order_id
    FROM lines WHERE shipping_mode IS NOT NULL AND delivery_status IS NOT NULL
    UNION ALL
    SELECT phase, unnest(['sales_summary', 'customer_analysis', 'region_performance', 'shipping_performance']),
           [], 0, 0, NULL
    FROM unnest(['before', 'after']) AS phases(phase)
)
SELECT phase, view_name, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
       count(DISTINCT (labels, counted)) FILTER (counted IS NOT NULL) AS counted
FROM shown
GROUP BY phase, view_name
