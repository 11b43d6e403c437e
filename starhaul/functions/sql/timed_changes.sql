-- Each change once, with its order date read as a time.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS ordered_at,
       sales::DECIMAL(18, 6) AS exact_sales,
       order_profit_per_order::DECIMAL(18, 6) AS exact_profit
FROM line_changes
