SELECT grouping(year, market, segment, shipping_mode)::INTEGER AS rolled_up,
       year, market, segment, shipping_mode,
       round(sum(sales), 2)::DOUBLE AS revenue,
       round(sum(profit), 2)::DOUBLE AS profit,
       count(DISTINCT order_id) AS orders
FROM {{exact_facts}}
JOIN stored_dates ON order_date = full_date
JOIN stored_regions USING (region_id)
JOIN stored_customers USING (customer_id)
JOIN stored_shipping USING (shipping_id)
GROUP BY CUBE (year, market, segment, shipping_mode)
HAVING count(*) > 0
