WITH lines AS (
    SELECT ordered_at, order_id, exact_sales, true AS was,
           NOT EXISTS (SELECT 1 FROM line_changes WHERE order_item_id = line.order_item_id) AS stays
    FROM {{timed_lines}} AS line
    UNION ALL
    SELECT ordered_at, order_id, exact_sales, false, true FROM {{deciding_changes}} WHERE op <> 'D'
)
SELECT date_trunc('month', ordered_at)::DATE AS month,
       count(*) FILTER (NOT stays) AS rows_removed,
       count(*) FILTER (NOT was) AS rows_added,
       coalesce(sum(exact_sales) FILTER (was), 0)::DOUBLE AS sales_before,
       coalesce(sum(exact_sales) FILTER (stays), 0)::DOUBLE AS sales_after,
       count(DISTINCT order_id) FILTER (was) AS orders_before,
       count(DISTINCT order_id) FILTER (stays) AS orders_after
FROM lines
GROUP BY ALL
HAVING rows_removed + rows_added > 0
