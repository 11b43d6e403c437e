SELECT order_item_id, count(*) AS copies, count(DISTINCT line) AS versions,
       min(sales) AS min_sales, max(sales) AS max_sales
FROM staged_lines AS line
WHERE order_item_id IS NOT NULL
GROUP BY order_item_id
HAVING count(*) > 1
