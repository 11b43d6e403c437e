SELECT *,
       coalesce(shipping_id IS NOT NULL AND region_id IS NOT NULL
                AND customer_id IN (SELECT customer_id FROM stored_customers)
                AND product_id IN (SELECT product_id FROM stored_products), false) AS resolved
FROM (
    SELECT order_item_id, order_id, customer_id, product_card_id AS product_id,
           (SELECT min(shipping_id) FROM stored_shipping
            WHERE shipping_mode = line.shipping_mode AND delivery_status = line.delivery_status)
               AS shipping_id,
           (SELECT min(region_id) FROM stored_regions
            WHERE market = line.market AND region = line.order_region) AS region_id,
           ordered_at::DATE AS order_date, sales
    FROM {{timed_lines}} AS line
)
