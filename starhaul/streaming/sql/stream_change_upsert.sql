SELECT order_item_id, change_id, changed_at, order_id, customer_id, order_status, delivery_status,
       shipping_date, order_item_quantity, sales
FROM {{deciding_changes}}
WHERE op <> 'D'
