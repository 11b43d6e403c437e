SELECT *
FROM (VALUES
    ('staged_lines', (SELECT count(*) FROM staged_lines)),
    ('stored_customers', (SELECT count(*) FROM stored_customers)),
    ('stored_categories', (SELECT count(*) FROM stored_categories)),
    ('stored_products', (SELECT count(*) FROM stored_products)),
    ('stored_shipping', (SELECT count(*) FROM stored_shipping)),
    ('stored_regions', (SELECT count(*) FROM stored_regions)),
    ('stored_dates', (SELECT count(*) FROM stored_dates)),
    ('stored_facts', (SELECT count(*) FROM stored_facts))
) AS results(table_name, row_count)
