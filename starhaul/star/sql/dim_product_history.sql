-- Structs sort field by field with nulls last.
WITH moments AS (
    SELECT product_card_id AS product_id,
           ordered_at AS valid_from,
           min({product_price: product_price, category_id: product_category_id}) AS details
    FROM {{timed_lines}}
    WHERE product_card_id IS NOT NULL AND ordered_at IS NOT NULL
        AND product_price IS NOT NULL AND product_category_id IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM moments
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id,
       (row_number() OVER in_time)::INTEGER AS version,
       details.*,
       valid_from,
       lead(valid_from) OVER in_time AS valid_to,
       lead(valid_from) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
