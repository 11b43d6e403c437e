SELECT order_country, shipping_mode, count(*) AS shipments, count(*) FILTER (NOT late) AS on_time,
       avg((NOT late)::INTEGER) AS on_time_rate,
       sum(count(*) FILTER (NOT late)) OVER mode / sum(count(*)) OVER mode AS mode_rate,
       round(coalesce(sum(sales) FILTER (late), 0), 2)::DOUBLE AS late_revenue
FROM (
    SELECT order_country, shipping_mode, order_id, sum(exact_sales) AS sales,
           bool_or(days_for_shipping_real > days_for_shipment_scheduled) AS late
    FROM {{timed_lines}}
    WHERE order_id IS NOT NULL
        AND days_for_shipping_real IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL
    GROUP BY ALL
)
GROUP BY order_country, shipping_mode
WINDOW mode AS (PARTITION BY shipping_mode)
