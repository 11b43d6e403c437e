SELECT order_item_id, order_id, customer_id, product_card_id AS product_id, category_id,
       date_trunc('month', ordered_at)::DATE AS order_month, ordered_at::DATE AS order_date,
       order_item_quantity AS quantity, sales, order_profit_per_order AS profit, delivery_status
FROM (
    SELECT * FROM {{timed_lines}} ANTI JOIN line_changes USING (order_item_id)
    UNION ALL BY NAME
    SELECT * FROM {{deciding_changes}} WHERE op <> 'D'
)
