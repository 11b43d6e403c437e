"""Dashboard metrics derived from the analytics views."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    format_number,
    lit,
    row_number,
    substring,
    zeroifnull,
)

from starhaul.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    explode_structs,
    make_struct,
    union_all,
)
from starhaul.functions.money import format_dollars, total_cents

# Maps each dashboard KPI label to its source column.
KPI_LABELS = {
    "Total Revenue": "total_sales",
    "Total Profit": "total_profit",
    "Total Orders": "total_orders",
}


def headline_totals(sales_summary_df: DataFrame) -> DataFrame:
    """Return total revenue, profit and orders across all months, as numbers and as formatted strings.

    The order total is the sum of monthly counts, so an order with lines in two months is counted twice.
    """
    totals_df = sales_summary_df.agg(
        (total_cents("total_sales") / 100).alias("total_sales"),
        (total_cents("total_profit") / 100).alias("total_profit"),
        zeroifnull(F.sum("total_orders")).alias("total_orders"),
    )
    return totals_df.withColumns(
        {
            "sales_text": format_dollars("total_sales"),
            "profit_text": format_dollars("total_profit"),
            "orders_text": format_number("total_orders", 0),
        }
    )


def top_regions_by_revenue(
    region_performance_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` regions by revenue, ranked from 1. Null revenue sorts first, matching the view."""
    sort_cols = [
        F.round("revenue", 2).desc_nulls_first(),
        asc_nulls_last("market"),
        asc_nulls_last("region"),
    ]
    top_regions_df = region_performance_df.orderBy(*sort_cols).limit(top_n)
    return top_regions_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )


def dashboard_metrics(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """Return one row per dashboard metric, read from the views published in the session or in ``schema``."""

    def read_view(view: str) -> DataFrame:
        return spark.sql(
            "SELECT * FROM IDENTIFIER(:view)",
            args={"view": f"{schema}.{view}" if schema else view},
        )

    monthly_df = read_view("sales_summary")
    kpis = (
        make_struct(label=lit(label), total=col(name).cast("double"))
        for label, name in KPI_LABELS.items()
    )
    return union_all(
        [
            headline_totals(monthly_df)
            .select(explode_structs(kpis))
            .select(_metric_columns("kpi", "label", "total")),
            monthly_df.select(
                _metric_columns(
                    "trend", substring(col("month").cast("string"), 1, 7), "total_sales"
                )
            ),
            read_view("customer_analysis").select(
                _metric_columns("segment", "segment", "revenue")
            ),
            top_regions_by_revenue(read_view("region_performance")).select(
                _metric_columns("region", "region", "revenue", "market")
            ),
            read_view("shipping_performance").select(
                _metric_columns(
                    "shipping", "shipping_mode", "orders", "delivery_status"
                )
            ),
        ]
    )


def _metric_columns(
    panel: str, label_col: ColumnOrName, value_col: str, detail_col: str | None = None
) -> list[Column]:
    return alias_columns(
        {
            "panel": lit(panel),
            "label": as_column(label_col),
            "detail": detail_col or lit(None).cast("string"),
            "value": col(value_col).cast("double"),
        }
    )
