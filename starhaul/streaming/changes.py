"""Streaming jobs on the change data capture (CDC) feed, whose events may be duplicated, late or out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from starhaul.functions.columns import all_not_null, alias_columns, union_all
from starhaul.functions.dates import hour_start, parse_date
from starhaul.functions.money import cents_to_amount, to_cents_or_zero
from starhaul.operators.changes import CHANGE_COLUMNS, is_live, latest_changes
from starhaul.operators.joins import filter_by_ids
from starhaul.plans.versions import VersionMerge, append_versions
from starhaul.quality.rules import BUSINESS_RULES
from starhaul.session import run_together, work_table
from starhaul.sources.warehouse import Draft, Warehouse
from starhaul.streaming.runtime import warehouse_writer

LINE_VERSIONS = "line_versions"
LIVE_REGIONS = "live_region_performance"
HOURLY_QUALITY = "hourly_quality"

_REGION_LINES = "region_line_versions"
_REGION_ORDERS = "region_orders"
_REGION = ["market", "region"]

# The feed columns that each job reads.
REGION_INPUTS = (
    *CHANGE_COLUMNS,
    "market",
    "order_region",
    "order_id",
    "sales",
    "order_profit_per_order",
)
QUALITY_INPUTS = (
    *CHANGE_COLUMNS,
    "arrived_at",
    "sales",
    "order_item_quantity",
    "order_item_profit_ratio",
    "order_date",
)


def maintain_lines(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the latest change per order line, with all columns. Read the result with :func:`current_lines`."""

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        append_versions(draft, LINE_VERSIONS, latest_changes(batch))

    return warehouse_writer(changes, warehouse, LINE_VERSIONS, merge_batch)


def current_lines(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each line written by :func:`maintain_lines`, excluding deleted lines."""
    return latest_changes(warehouse.read(LINE_VERSIONS)).filter(is_live()).drop("op")


def maintain_regions(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain line count, order count, revenue and profit per region. Read them with :func:`region_totals`.

    Each batch applies its latest changes and retracts the versions they supersede, so it writes only the
    affected lines and orders, and reads only the files that overlap their id range.
    """
    return warehouse_writer(
        changes.select(*REGION_INPUTS), warehouse, LIVE_REGIONS, _update_regions
    )


def region_totals(warehouse: Warehouse) -> DataFrame:
    """Return the per-region totals written by :func:`maintain_regions`."""
    amounts = {
        "revenue": cents_to_amount("revenue_cents"),
        "profit": cents_to_amount("profit_cents"),
    }
    return warehouse.read(LIVE_REGIONS).select(
        *_REGION, "lines", "orders", *alias_columns(amounts)
    )


def monitor_quality(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain hourly counts of changes, changes over 24 hours late, and violations of each business rule."""
    fact_columns = {
        "quantity": col("order_item_quantity"),
        "profit_ratio": col("order_item_profit_ratio"),
        "order_date": parse_date("order_date"),
    }
    deduplicated_df = (
        changes.select(*QUALITY_INPUTS)
        .dropDuplicates(["change_id"])
        .withColumns(fact_columns)
    )
    hourly_df = deduplicated_df.groupBy(
        hour_start("changed_at").alias("hour_start")
    ).agg(
        count("*").alias("changes"),
        count_if(expr("arrived_at > changed_at + INTERVAL 24 HOURS")).alias(
            "late_changes"
        ),
        *(
            count_if(is_live() & expr(violation_sql)).alias(name)
            for name, violation_sql in BUSINESS_RULES.items()
        ),
    )
    return warehouse_writer(
        hourly_df,
        warehouse,
        HOURLY_QUALITY,
        lambda draft, batch: draft.replace(HOURLY_QUALITY, batch),
    ).outputMode("complete")


def _update_regions(draft: Draft, batch: DataFrame) -> None:
    merge_plan = VersionMerge.plan(draft, _REGION_LINES, batch)
    deltas_df = work_table(
        union_all(
            [
                _region_deltas(merge_plan.winners, 1),
                _region_deltas(merge_plan.losers, -1),
            ]
        )
    )

    # An order counts toward a region only while it has a non-deleted line there, so track line counts per order.
    line_deltas_df = _order_line_deltas(deltas_df)
    stored_df = filter_by_ids(
        draft.read_or_empty(_REGION_ORDERS, line_deltas_df),
        deltas_df.select("order_id"),
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("lines", "revenue_cents", "profit_cents")
    ]
    orders = union_all(
        [deltas_df, stored_df.withColumn("lines_before", col("lines"))]
    ).groupBy(*_REGION, "order_id")
    orders = orders.agg(*sums, zeroifnull(F.sum("lines_before")).alias("lines_before"))

    order_deltas_df = orders.selectExpr(
        *_REGION,
        "lines - lines_before AS lines",
        "revenue_cents",
        "profit_cents",
        "if(order_id IS NULL, 0, bigint(lines > 0) - bigint(lines_before > 0)) AS orders",
    )
    totals = union_all(
        [order_deltas_df, draft.read_or_empty(LIVE_REGIONS, order_deltas_df)]
    ).groupBy(*_REGION)
    totals = totals.agg(*sums, F.sum("orders").alias("orders"))
    writes = [
        merge_plan.store,
        partial(
            draft.append, _REGION_ORDERS, line_deltas_df, condense=_order_line_deltas
        ),
        partial(draft.replace, LIVE_REGIONS, totals.filter("lines > 0")),
    ]
    run_together(draft.spark, writes)


def _order_line_deltas(steps: DataFrame) -> DataFrame:
    """Return the nonzero net change in line count per region and order."""
    by_order = steps.filter(all_not_null("order_id")).groupBy(*_REGION, "order_id")
    return by_order.agg(F.sum("lines").alias("lines")).filter("lines != 0")


def _region_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Return each line version's contribution to its region's totals. A negative ``sign`` retracts it."""
    return versions_df.filter(
        is_live() & all_not_null("market", "order_region")
    ).select(
        "market",
        col("order_region").alias("region"),
        "order_id",
        lit(sign).cast("bigint").alias("lines"),
        (sign * to_cents_or_zero("sales")).alias("revenue_cents"),
        (sign * to_cents_or_zero("order_profit_per_order")).alias("profit_cents"),
    )
