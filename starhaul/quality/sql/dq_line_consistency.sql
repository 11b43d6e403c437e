WITH outcomes AS (
    SELECT round(abs(sales - order_item_product_price * order_item_quantity), 4) > 0.01 AS sales,
           round(abs(order_item_discount - sales * order_item_discount_rate), 4) > 0.01 AS discount,
           round(abs(order_item_total - (sales - order_item_discount)), 4) > 0.01 AS total,
           round(abs(order_profit_per_order - order_item_total * order_item_profit_ratio), 4) > 0.01
               AS profit,
           customer_id <> order_customer_id AS customer,
           product_card_id <> order_item_cardprod_id AS product,
           category_id <> product_category_id AS category,
           shipped_at < ordered_at AS dates
    FROM {{timed_lines}}
)
SELECT rule_name, counts[1] AS checked, counts[2] AS violations
FROM (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] FROM outcomes)
UNPIVOT (counts FOR rule_name IN (COLUMNS(*)))
