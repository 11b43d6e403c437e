WITH sold AS (
    SELECT product_id, order_date, quantity
    FROM stored_facts
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND sales > 0 AND quantity > 0
),
daily AS (
    SELECT product_id, order_date, coalesce(sum(quantity), 0) AS units
    FROM (
        SELECT product_id,
               unnest(generate_series(min(order_date), (SELECT max(order_date) FROM sold), INTERVAL 1 DAY))::DATE
                   AS order_date
        FROM sold
        GROUP BY product_id
    )
    LEFT JOIN sold USING (product_id, order_date)
    GROUP BY ALL
)
SELECT *, ceil(round(14 * daily_mean + safety_stock, 6))::BIGINT AS reorder_point
FROM (
    SELECT product_id, count(*)::INTEGER AS days, avg(units) AS daily_mean, stddev_pop(units) AS daily_deviation,
           1.6448536269514722 * sqrt(14) * stddev_pop(units) AS safety_stock
    FROM daily
    GROUP BY product_id
)
