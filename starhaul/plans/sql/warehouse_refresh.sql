WITH lines AS {{load_staging}}
SELECT *
FROM (VALUES
    ('staging', (SELECT count(*) FROM lines)),
    ('dim_customer', (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM lines))),
    ('dim_category', (SELECT count(*) FROM (SELECT DISTINCT category_id FROM lines))),
    ('dim_product', (SELECT count(*) FROM (SELECT DISTINCT product_card_id FROM lines))),
    ('dim_shipping', (SELECT count(*) FROM (SELECT DISTINCT shipping_mode, delivery_status FROM lines))),
    ('dim_region', (SELECT count(*) FROM (SELECT DISTINCT market, order_region FROM lines))),
    ('dim_date', (SELECT count(DISTINCT ordered_at::DATE) FROM {{dated_records}})),
    ('fact_orders', (SELECT count(*) FROM lines))
) AS counts(table_name, row_count)
