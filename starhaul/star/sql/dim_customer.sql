SELECT *
FROM (
    SELECT customer_id, customer_fname AS first_name, customer_lname AS last_name,
           customer_segment AS segment, customer_city AS city, customer_state AS state,
           customer_country AS country, customer_zipcode AS zipcode
    FROM staged_lines
)
GROUP BY customer_id, first_name, last_name, segment, city, state, country, zipcode
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY count(*) DESC, first_name NULLS LAST, last_name NULLS LAST, segment NULLS LAST,
             city NULLS LAST, state NULLS LAST, country NULLS LAST, zipcode NULLS LAST
) = 1
