SELECT *,
       [rule FOR rule IN [CASE WHEN sales < 0 THEN 'negative_sales' END,
                          CASE WHEN quantity < 0 THEN 'negative_quantity' END,
                          CASE WHEN abs(profit_ratio) > 5 THEN 'invalid_profit_ratio' END,
                          CASE WHEN order_date IS NULL THEN 'invalid_date' END]
        IF rule IS NOT NULL] AS broken_rules
FROM stored_facts
WHERE sales < 0 OR quantity < 0 OR abs(profit_ratio) > 5 OR order_date IS NULL
