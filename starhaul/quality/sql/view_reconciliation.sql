WITH facts AS {{exact_facts}},
matched(view_name, sales, matches) AS (
    SELECT 'customer_analysis', sales,
           (SELECT count(*) FROM stored_customers WHERE customer_id = facts.customer_id)
    FROM facts
    UNION ALL
    SELECT 'region_performance', sales,
           (SELECT count(*) FROM stored_regions WHERE region_id = facts.region_id)
    FROM facts
    UNION ALL
    SELECT 'shipping_performance', sales,
           (SELECT count(*) FROM stored_shipping WHERE shipping_id = facts.shipping_id)
    FROM facts
)
SELECT view_name,
       coalesce(sum(sales), 0)::DOUBLE AS fact_revenue,
       count(*) FILTER (matches = 0) AS dropped_rows,
       coalesce(sum(sales) FILTER (matches = 0), 0)::DOUBLE AS dropped_revenue,
       coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS extra_rows,
       coalesce(sum(sales * (matches - 1)) FILTER (matches > 1), 0)::DOUBLE AS extra_revenue,
       coalesce(sum(sales * matches), 0)::DOUBLE AS view_revenue
FROM unnest(['customer_analysis', 'region_performance', 'shipping_performance']) AS views(view_name)
LEFT JOIN matched USING (view_name)
GROUP BY view_name
