WITH sold AS (
    SELECT product_id, year(order_date) * 12 + month(order_date) AS month, sales, quantity
    FROM {{exact_facts}}
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND sales > 0 AND quantity > 0
),
demand AS (
    SELECT product_id, month, sum(sales) AS sales, coalesce(sum(quantity), 0) AS units
    FROM (SELECT product_id, unnest(range(min(month), max(month) + 1)) AS month FROM sold GROUP BY product_id)
    LEFT JOIN sold USING (product_id, month)
    GROUP BY ALL
),
products AS (
    SELECT product_id, round(sum(sales), 2) AS sales, stddev_pop(units) / avg(units) AS variation
    FROM demand
    GROUP BY product_id
)
SELECT product_id, sales::DOUBLE AS revenue,
       CASE WHEN sum(sales) OVER ranked - sales < 0.80 * sum(sales) OVER () THEN 'A'
            WHEN sum(sales) OVER ranked - sales < 0.95 * sum(sales) OVER () THEN 'B'
            ELSE 'C' END AS abc,
       variation,
       CASE WHEN round(variation, 6) <= 0.5 THEN 'X'
            WHEN round(variation, 6) <= 1 THEN 'Y'
            ELSE 'Z' END AS xyz
FROM products
WINDOW ranked AS (ORDER BY sales DESC, product_id)
