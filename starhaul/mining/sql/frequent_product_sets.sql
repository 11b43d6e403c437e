WITH RECURSIVE items AS {{basket_items}},
baskets AS (SELECT count(DISTINCT order_id) AS n FROM items),
held(order_id, products) AS (
    SELECT order_id, [product_id] FROM items
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM held JOIN items USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT greatest(5, n / 1000) FROM baskets)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS orders,
       count(*) / (SELECT n FROM baskets) AS support
FROM held
WHERE len(products) > 1
GROUP BY products
