WITH yearly AS (
    SELECT category_id, product_id, year(order_date)::INTEGER AS year,
           sum(sales)::DOUBLE AS r, sum(quantity) AS q
    FROM {{exact_facts}}
    WHERE category_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
        AND sales > 0 AND quantity > 0
    GROUP BY ALL
),
bridge AS (
    SELECT category_id, year, sum(r0) AS prior_revenue, sum(r) AS revenue,
           sum((q - q0) * r0 / q0) AS volume_effect,
           sum(r - q * r0 / q0) AS price_effect,
           coalesce(sum(r) FILTER (r0 IS NULL), 0) AS new_revenue,
           coalesce(sum(r0) FILTER (r IS NULL), 0) AS lost_revenue
    FROM yearly
    FULL JOIN (SELECT category_id, product_id, year + 1 AS year, r AS r0, q AS q0 FROM yearly)
        USING (category_id, product_id, year)
    GROUP BY category_id, year
)
SELECT * REPLACE (CASE WHEN abs(volume_effect) >= 0.005 THEN volume_effect ELSE 0 END AS volume_effect,
                  CASE WHEN abs(price_effect) >= 0.005 THEN price_effect ELSE 0 END AS price_effect)
FROM bridge
WHERE prior_revenue IS NOT NULL AND revenue IS NOT NULL
