WITH active AS (
    SELECT customer_id FROM {{timed_lines}} WHERE ordered_at >= '2024-01-01'
    UNION SELECT customer_id FROM {{timed_changes}} WHERE ordered_at >= '2024-01-01'
),
held(table_name, customer_id, order_item_id, first_name, last_name, email, street, zipcode, segment, sales) AS (
    SELECT 'staged_lines', customer_id, order_item_id, customer_fname, customer_lname, customer_email,
           customer_street, customer_zipcode, customer_segment, sales
    FROM staged_lines
    UNION ALL
    SELECT 'line_changes', customer_id, order_item_id, customer_fname, customer_lname, customer_email,
           customer_street, customer_zipcode, customer_segment, sales
    FROM line_changes
    UNION ALL
    SELECT 'stored_customers', customer_id, NULL, first_name, last_name, NULL, NULL, zipcode, segment, NULL
    FROM stored_customers
)
SELECT * REPLACE (if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
                  if(erased, NULL, email) AS email, if(erased, NULL, street) AS street,
                  if(erased, NULL, zipcode) AS zipcode)
FROM (SELECT *, NOT coalesce(customer_id IN (SELECT customer_id FROM active), false) AS erased FROM held)
