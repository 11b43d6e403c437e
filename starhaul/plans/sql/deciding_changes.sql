-- The change that decides each line.
SELECT *
FROM {{timed_changes}}
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, change_id DESC) = 1
