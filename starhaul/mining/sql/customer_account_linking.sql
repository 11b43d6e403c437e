WITH RECURSIVE mentions AS (
    SELECT DISTINCT customer_id, scope,
           translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM (
        SELECT customer_id, customer_email AS text, 'email' AS scope FROM staged_lines
        UNION ALL SELECT customer_id, customer_street, customer_zipcode::VARCHAR FROM staged_lines
    )
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS near, b.customer_id AS far
    FROM mentions AS a JOIN mentions AS b USING (scope, text)
    WHERE text <> ''
),
reached(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM mentions
    UNION
    SELECT customer_id, far FROM reached JOIN links ON other = near
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
