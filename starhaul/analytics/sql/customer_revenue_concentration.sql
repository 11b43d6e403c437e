SELECT customer_id, row_number() OVER ranked AS position, sales::DOUBLE AS revenue,
       sales::DOUBLE / sum(sales) OVER () AS share,
       (sum(sales) OVER ranked)::DOUBLE / sum(sales) OVER () AS cumulative_share
FROM (SELECT customer_id, round(sum(sales), 2) AS sales FROM {{exact_facts}} GROUP BY customer_id)
WHERE customer_id IS NOT NULL AND sales > 0
WINDOW ranked AS (ORDER BY sales DESC, customer_id)
