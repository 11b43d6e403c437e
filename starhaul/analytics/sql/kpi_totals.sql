SELECT *,
       format('${:,.2f}', total_sales) AS sales_text,
       format('${:,.2f}', total_profit) AS profit_text,
       format('{:,}', total_orders) AS orders_text
FROM (
    SELECT coalesce(sum(sales), 0)::DOUBLE AS total_sales,
           coalesce(sum(profit), 0)::DOUBLE AS total_profit,
           (SELECT coalesce(sum(total_orders), 0)::BIGINT FROM {{sales_summary}}) AS total_orders
    FROM {{exact_facts}}
)
