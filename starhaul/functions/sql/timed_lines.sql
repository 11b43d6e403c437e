-- Staged lines with their strict M/d/yyyy H:mm texts read as times.
SELECT *,
       CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS ordered_at,
       CASE WHEN regexp_full_match(shipping_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(shipping_date, '%m/%d/%Y %H:%M') END AS shipped_at,
       sales::DECIMAL(18, 6) AS exact_sales,
       order_profit_per_order::DECIMAL(18, 6) AS exact_profit
FROM staged_lines
