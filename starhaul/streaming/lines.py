"""Streaming jobs that process incoming order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from starhaul.functions.columns import all_not_null, union_all
from starhaul.functions.dates import month_start, parse_date
from starhaul.functions.money import total
from starhaul.ingest.staging import to_staging
from starhaul.sources.tables import Star, open_star
from starhaul.sources.warehouse import Draft, Warehouse
from starhaul.star.facts import MemberLookup
from starhaul.streaming.runtime import warehouse_writer

LIVE_STAGING = "live_staging"
LIVE_FACTS = "live_facts"
LIVE_SALES_SUMMARY = "live_sales_summary"

# The staging columns that each job reads.
FACT_INPUTS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_card_id",
    "shipping_mode",
    "delivery_status",
    "market",
    "order_region",
    "order_date",
    "sales",
)
SUMMARY_INPUTS = (
    "order_id",
    "order_date",
    "sales",
    "order_profit_per_order",
    "order_item_quantity",
)


def append_staging(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append records from incoming extract files as typed staging rows, each with its ``file_name``."""
    staged_df = to_staging(records, keep=["file_name"])
    return warehouse_writer(
        staged_df,
        warehouse,
        LIVE_STAGING,
        lambda draft, batch: draft.append(LIVE_STAGING, batch),
    )


def append_facts(
    lines: DataFrame, warehouse: Warehouse, star_path: str | None = None
) -> DataStreamWriter:
    """Append one fact per incoming line, resolved against the dimensions as of the start of its micro-batch.

    Dimensions are read from ``warehouse`` unless ``star_path`` points to another warehouse or a data directory.
    """
    dimension_lookup = MemberLookup()

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        star = open_star(draft.spark, star_path) if star_path else Star(draft)
        draft.append(LIVE_FACTS, dimension_lookup.resolve(batch, star))

    return warehouse_writer(
        lines.select(*FACT_INPUTS), warehouse, LIVE_FACTS, append_batch
    )


def maintain_sales_summary(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain monthly sales, profit, quantity and an exact distinct order count.

    Streaming does not support distinct counts, and collecting ids into a set would put each month in one task.
    Instead, orders are deduplicated in state keyed by month and order id, and first occurrences are counted.
    """
    dated_df = lines.select(*SUMMARY_INPUTS).withColumn(
        "month", month_start(parse_date("order_date"))
    )
    distinct_orders_df = (
        dated_df.filter(all_not_null("order_id"))
        .select("month", "order_id")
        .dropDuplicates()
    )
    by_month = union_all([dated_df.drop("order_id"), distinct_orders_df]).groupBy(
        "month"
    )
    summary_df = by_month.agg(
        total("sales").alias("total_sales"),
        total("order_profit_per_order").alias("total_profit"),
        F.sum("order_item_quantity").alias("total_quantity"),
        count("order_id").alias("total_orders"),
    )
    return warehouse_writer(
        summary_df,
        warehouse,
        LIVE_SALES_SUMMARY,
        lambda draft, batch: draft.replace(LIVE_SALES_SUMMARY, batch),
    ).outputMode("complete")
