-- The distinct products of each order.
SELECT DISTINCT order_id, product_id
FROM stored_facts
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
