-- Structs sort field by field with nulls last.
WITH moments AS (
    SELECT customer_id,
           ordered_at AS valid_from,
           {segment: customer_segment, city: customer_city, state: customer_state,
            country: customer_country, zipcode: customer_zipcode} AS details
    FROM {{timed_lines}}
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, ordered_at ORDER BY details) = 1
),
changes AS (
    SELECT *
    FROM moments
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id,
       (row_number() OVER in_time)::INTEGER AS version,
       details.*,
       valid_from,
       lead(valid_from) OVER in_time AS valid_to,
       lead(valid_from) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
