WITH levels AS (
    SELECT grouping(department_id, category_id, product_id) AS rolled, department_id, category_id, product_id,
           round(coalesce(sum(sales), 0), 2)::DOUBLE AS revenue,
           round(coalesce(sum(profit), 0), 2)::DOUBLE AS profit
    FROM (SELECT product_id, sales, profit FROM {{exact_facts}})
    LEFT JOIN (SELECT product_id, min(category_id) AS category_id FROM stored_products GROUP BY 1)
        USING (product_id)
    LEFT JOIN (SELECT category_id, min(department_id) AS department_id FROM stored_categories GROUP BY 1)
        USING (category_id)
    GROUP BY ROLLUP (department_id, category_id, product_id)
    HAVING count(*) > 0
)
SELECT CASE own.rolled WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'department' ELSE 'total' END
           AS level,
       own.* EXCLUDE (rolled),
       own.profit / nullif(own.revenue, 0) AS margin,
       own.revenue / nullif(parent.revenue, 0) AS parent_share
FROM levels AS own
LEFT JOIN levels AS parent
    ON parent.rolled = own.rolled * 2 + 1
    AND (parent.rolled >= 7 OR parent.department_id IS NOT DISTINCT FROM own.department_id)
    AND (parent.rolled >= 3 OR parent.category_id IS NOT DISTINCT FROM own.category_id)
