SELECT *
FROM (VALUES
    ('negative_sales', (SELECT count(*) FROM stored_facts WHERE sales < 0)),
    ('negative_quantity', (SELECT count(*) FROM stored_facts WHERE quantity < 0)),
    ('invalid_profit_ratio', (SELECT count(*) FROM stored_facts WHERE abs(profit_ratio) > 5)),
    ('invalid_date', (SELECT count(*) FROM stored_facts WHERE order_date IS NULL))
) AS results(rule_name, violations)
