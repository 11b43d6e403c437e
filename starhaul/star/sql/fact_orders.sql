SELECT order_id, customer_id, product_card_id AS product_id, category_id, shipping_id, region_id,
       ordered_at::DATE AS order_date, order_item_quantity AS quantity, sales,
       order_item_discount AS discount, order_profit_per_order AS profit,
       order_item_profit_ratio AS profit_ratio, delivery_status, late_delivery_risk
FROM {{timed_lines}} AS line
LEFT JOIN {{dim_shipping}} AS shipping USING (shipping_mode, delivery_status)
LEFT JOIN {{dim_region}} AS place ON place.market = line.market AND place.region = line.order_region
