WITH changes AS {{timed_changes}},
staged AS {{timed_lines}}
SELECT as_of, totals.*
FROM (SELECT DISTINCT arrived_at::DATE AS as_of FROM line_changes),
LATERAL (
    SELECT count(*) AS lines,
           coalesce(sum(exact_sales), 0)::DOUBLE AS total_sales,
           coalesce(sum(exact_profit), 0)::DOUBLE AS total_profit
    FROM (
        SELECT exact_sales, exact_profit
        FROM staged
        WHERE NOT EXISTS (
            SELECT 1 FROM changes WHERE order_item_id = staged.order_item_id AND arrived_at::DATE <= as_of
        )
        UNION ALL
        SELECT exact_sales, exact_profit
        FROM changes
        WHERE arrived_at::DATE <= as_of
        QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND op <> 'D'
    )
) AS totals
