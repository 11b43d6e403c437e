-- Structs sort field by field with nulls last.
WITH incoming AS (
    SELECT customer_id,
           {first_name: customer_fname, last_name: customer_lname, segment: customer_segment,
            city: customer_city, state: customer_state, country: customer_country,
            zipcode: customer_zipcode} AS staged
    FROM {{timed_lines}}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at DESC NULLS LAST, staged) = 1
),
existing AS (
    SELECT customer_id, struct_pack(first_name, last_name, segment, city, state, country, zipcode) AS held
    FROM stored_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY held) = 1
)
SELECT customer_id,
       unnest(coalesce(staged, held)),
       CASE WHEN existing.customer_id IS NULL THEN 'inserted'
            WHEN incoming.customer_id IS NULL THEN 'kept'
            WHEN staged IS NOT DISTINCT FROM held THEN 'unchanged'
            ELSE 'updated' END AS action
FROM incoming FULL JOIN existing USING (customer_id)
