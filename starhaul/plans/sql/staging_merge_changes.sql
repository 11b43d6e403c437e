SELECT * FROM staged_lines ANTI JOIN line_changes USING (order_item_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at, arrived_at, ordered_at, exact_sales, exact_profit)
FROM {{deciding_changes}}
WHERE op <> 'D'
