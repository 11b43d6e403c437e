"""The four analytics views.

They use Spark SQL rather than the DataFrame API so that one definition serves both temporary and permanent views.
Fact-to-dimension joins have inner join semantics: unmatched facts are dropped, and facts are counted once per
duplicate dimension row. Duplicates are applied as a weight to avoid join fan-out.
"""

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from starhaul.functions.columns import union_all
from starhaul.functions.money import to_cents_sql
from starhaul.schema import WAREHOUSE_NAMES
from starhaul.sources.tables import Star
from starhaul.sources.warehouse import MissingTable, Warehouse

_SALES = to_cents_sql("sales")
_PROFIT = to_cents_sql("profit")

_SALES_SUMMARY = f"""
    SELECT trunc(order_date, 'month') AS month,
           sum({_SALES}) / 100        AS total_sales,
           sum({_PROFIT}) / 100       AS total_profit,
           sum(quantity)              AS total_quantity,
           count(DISTINCT order_id)   AS total_orders
    FROM {{facts}}
    GROUP BY ALL
    ORDER BY month NULLS LAST
"""

# Pre-aggregate facts to one row per customer so that large customers do not skew the join.
_CUSTOMER_ANALYSIS = f"""
    SELECT segment,
           count(*)                   AS customers,
           sum(sales * copies) / 100  AS revenue,
           sum(profit * copies) / 100 AS profit
    FROM (SELECT customer_id, sum({_SALES}) AS sales, sum({_PROFIT}) AS profit FROM {{facts}} GROUP BY ALL)
    JOIN (SELECT customer_id, segment, count(*) AS copies FROM {{customers}} GROUP BY ALL) USING (customer_id)
    GROUP BY segment
    ORDER BY revenue DESC NULLS FIRST, segment NULLS LAST
"""

_REGION_PERFORMANCE = f"""
    SELECT market,
           region,
           sum({_SALES} * copies) / 100  AS revenue,
           sum({_PROFIT} * copies) / 100 AS profit,
           count(DISTINCT order_id)      AS orders
    FROM {{facts}}
    JOIN (SELECT region_id, market, region, count(*) AS copies FROM {{regions}} GROUP BY ALL) USING (region_id)
    GROUP BY market, region
    ORDER BY revenue DESC NULLS FIRST, market NULLS LAST, region NULLS LAST
"""

_SHIPPING_PERFORMANCE = f"""
    SELECT *, order_lines / sum(order_lines) OVER (PARTITION BY shipping_mode) AS mode_share
    FROM (
        SELECT member.shipping_mode,
               member.delivery_status,
               count(DISTINCT order_id)                   AS orders,
               sum(copies)                                AS order_lines,
               sum(if(late_delivery_risk = 1, copies, 0)) AS late_lines,
               sum({_SALES} * copies) / 100               AS revenue,
               sum({_PROFIT} * copies) / 100              AS profit
        FROM {{facts}}
        JOIN (
            SELECT shipping_id, shipping_mode, delivery_status, count(*) AS copies
            FROM {{shipping}}
            GROUP BY ALL
        ) AS member USING (shipping_id)
        GROUP BY ALL
    )
    ORDER BY shipping_mode NULLS LAST, delivery_status NULLS LAST
"""

# Maps each view name to its SQL template. Placeholders are named after the tables' roles in the star schema.
VIEWS = {
    "sales_summary": _SALES_SUMMARY,
    "customer_analysis": _CUSTOMER_ANALYSIS,
    "region_performance": _REGION_PERFORMANCE,
    "shipping_performance": _SHIPPING_PERFORMANCE,
}

_TOTAL_COLUMNS = {
    "sales_summary": ("total_sales", "total_profit", "total_orders"),
    "customer_analysis": ("revenue", "profit", "customers"),
    "region_performance": ("revenue", "profit", "orders"),
    "shipping_performance": ("revenue", "profit", "orders"),
}


def view(star: Star, name: str) -> DataFrame:
    """Return the named view over ``star`` as a DataFrame."""
    return star.source.spark.sql(
        VIEWS[name], **{role: getattr(star, role) for role in _referenced_tables(name)}
    )


def publish_views(star: Star, names: Iterable[str] = tuple(VIEWS)) -> None:
    """Create or replace the named temporary views in the current session."""
    for name in names:
        view(star, name).createOrReplaceTempView(name)


def publish_catalog_views(warehouse: Warehouse, schema: str = "analytics") -> None:
    """Create permanent views in ``schema`` for every client of the session's catalog.

    The warehouse stores the definitions, so any job that later replaces an underlying table also updates the views.
    """
    draft = warehouse.draft()
    for name, query in VIEWS.items():
        tables = {
            role: getattr(WAREHOUSE_NAMES, role) for role in _referenced_tables(name)
        }
        if missing := [table for table in tables.values() if not draft.has(table)]:
            raise MissingTable(f"The view {name} needs the table {missing[0]}")
        draft.define_view(schema, name, query, tables)
    draft.publish()


def view_totals(spark: SparkSession, schema: str = "analytics") -> DataFrame:
    """Return the total revenue, profit and order or customer count of each permanent view."""
    return union_all(
        spark.sql(
            f"""SELECT '{name}' AS view_name, nvl(sum({to_cents_sql(revenue_col)}), 0) / 100 AS revenue,
                       nvl(sum({to_cents_sql(profit_col)}), 0) / 100 AS profit, nvl(sum({count_col}), 0) AS counted
                FROM IDENTIFIER(:view)""",
            args={"view": f"{schema}.{name}"},
        )
        for name, (revenue_col, profit_col, count_col) in _TOTAL_COLUMNS.items()
    )


def _referenced_tables(name: str) -> list[str]:
    return [field for _, field, _, _ in Formatter().parse(VIEWS[name]) if field]
