SELECT order_id, line.customer_id, product.product_id, line.category_id, shipping_id, region_id,
       ordered_at::DATE AS order_date, order_item_quantity AS quantity, sales,
       order_item_discount AS discount, order_profit_per_order AS profit,
       order_item_profit_ratio AS profit_ratio, line.delivery_status, late_delivery_risk
FROM {{timed_lines}} AS line
LEFT JOIN stored_customers AS customer ON customer.customer_id = line.customer_id
LEFT JOIN stored_products AS product ON product.product_id = line.product_card_id
LEFT JOIN stored_categories AS category ON category.category_id = line.category_id
LEFT JOIN stored_shipping AS shipping USING (shipping_mode, delivery_status)
LEFT JOIN stored_regions AS place ON place.market = line.market AND place.region = line.order_region
