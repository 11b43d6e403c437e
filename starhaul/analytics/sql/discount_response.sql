SELECT category_id, count(*) AS lines, avg(rate) AS mean_rate,
       CASE WHEN count(DISTINCT rate) > 1 THEN regr_slope(order_item_quantity, rate) END AS quantity_slope,
       CASE WHEN count(DISTINCT rate) > 1 THEN regr_slope(order_item_profit_ratio, rate) END AS profit_slope
FROM (SELECT *, order_item_discount_rate AS rate FROM staged_lines)
WHERE category_id IS NOT NULL AND rate IS NOT NULL
    AND order_item_quantity > 0 AND abs(order_item_profit_ratio) <= 5
GROUP BY category_id
