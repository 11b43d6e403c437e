WITH placed AS (
    SELECT order_item_id, changed_at AS placed_at,
           changed_at + to_days(days_for_shipment_scheduled + 1) AS due_at
    FROM line_changes
    WHERE op = 'I'
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at, change_id) = 1
),
followed AS (
    SELECT *,
           (SELECT min(changed_at) FROM line_changes
            WHERE order_item_id = placed.order_item_id AND changed_at >= placed_at
                AND (op = 'D' OR delivery_status IS NOT NULL)) AS closed_at
    FROM placed
)
SELECT *
FROM followed
WHERE coalesce(closed_at, (SELECT max(changed_at) FROM line_changes)) > due_at
