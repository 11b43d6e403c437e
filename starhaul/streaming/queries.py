"""Backfills that replay a full table from a data folder through a streaming job into a new warehouse.

The input is split into ``deliveries`` batches, and the stream restarts from its checkpoint for each one.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit, pmod, xxhash64

from starhaul.functions.dates import parse_timestamp
from starhaul.functions.money import total
from starhaul.operators.changes import LINE_ID, arrival_period
from starhaul.sources.tables import DataFolder, open_star
from starhaul.sources.warehouse import Warehouse
from starhaul.streaming import changes, lines, overdue, sessions, waiting
from starhaul.streaming.replay import DELIVERY, replay_archive, replay_tables
from starhaul.streaming.runtime import StreamingJob

DEFAULT_DELIVERIES = 3

_TRACKED_COLUMNS = (
    LINE_ID,
    "change_id",
    "changed_at",
    "op",
    "order_id",
    "customer_id",
    "order_status",
    "delivery_status",
    "shipping_date",
    "order_item_quantity",
    "sales",
)


def stream_load_staging(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream extract files into staging, loading each record once, and return totals per file."""
    archive = DataFolder(spark, data_dir).read("extract_lines")
    archive = archive.withColumn(DELIVERY, _assign_delivery(["line_id"], deliveries))
    warehouse = replay_archive(archive, lines.append_staging)
    by_file = warehouse.read(lines.LIVE_STAGING).groupBy("file_name")
    return by_file.agg(
        count("*").alias("records"),
        count_distinct("order_id").alias("orders"),
        count_if(parse_timestamp("order_date").isNull()).alias("bad_dates"),
        total("sales").alias("total_sales"),
    )


def stream_fact_orders(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Build facts from incoming order lines, flagging those with missing dimension members."""
    job = partial(lines.append_facts, star_path=data_dir)
    return replay_tables(
        job, _read_lines_with_delivery(spark, data_dir, deliveries, lines.FACT_INPUTS)
    ).read(lines.LIVE_FACTS)


def stream_resolve_waiting_facts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Store incoming order lines as facts and resolve them against late-arriving dimension members."""
    arrivals = DataFolder(spark, data_dir).read("member_arrivals")
    arrivals = arrivals.withColumn(DELIVERY, arrival_period(arrivals, deliveries))
    staged_lines = _read_lines_with_delivery(
        spark, data_dir, deliveries, lines.FACT_INPUTS
    )
    return waiting.read_resolved_facts(
        replay_tables(
            partial(waiting.resolve_facts, star_path=data_dir), staged_lines, arrivals
        )
    )


def stream_sales_summary(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Incrementally update the monthly sales summary, with no cutoff for late-arriving lines."""
    staged_lines = _read_lines_with_delivery(
        spark, data_dir, deliveries, lines.SUMMARY_INPUTS
    )
    return replay_tables(lines.maintain_sales_summary, staged_lines).read(
        lines.LIVE_SALES_SUMMARY
    )


def stream_change_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Upsert order lines from the change feed, handling duplicates, deletes and out-of-order events."""
    warehouse = _replay_changes(
        spark, data_dir, deliveries, changes.maintain_lines, _TRACKED_COLUMNS
    )
    return changes.current_lines(warehouse)


def stream_region_performance(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Incrementally update revenue by region, retracting old values on updates and deletes."""
    warehouse = _replay_changes(
        spark, data_dir, deliveries, changes.maintain_regions, changes.REGION_INPUTS
    )
    return changes.region_totals(warehouse)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Check the deduplicated change feed against the business rules and return hourly results."""
    warehouse = _replay_changes(
        spark, data_dir, deliveries, changes.monitor_quality, changes.QUALITY_INPUTS
    )
    return warehouse.read(changes.HOURLY_QUALITY)


def stream_overdue_shipments(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return the placed lines that were not shipped or canceled by their deadline."""
    warehouse = _replay_changes(
        spark, data_dir, deliveries, overdue.watch_deadlines, overdue.OVERDUE_INPUTS
    )
    return overdue.overdue_lines(warehouse)


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Sessionize each customer's new order lines to identify orders that could ship together."""
    warehouse = _replay_changes(
        spark, data_dir, deliveries, sessions.maintain_sessions, sessions.SESSION_INPUTS
    )
    return sessions.customer_sessions(warehouse)


def _assign_delivery(columns: Sequence[str], deliveries: int) -> Column:
    """Hash rows evenly across deliveries, for tables without an arrival timestamp."""
    return pmod(xxhash64(*columns), lit(deliveries))


def _read_lines_with_delivery(
    spark: SparkSession, data_dir: str, deliveries: int, columns: Sequence[str]
) -> DataFrame:
    return open_star(spark, data_dir).staging.select(
        *columns, _assign_delivery(columns, deliveries).alias(DELIVERY)
    )


def _replay_changes(
    spark: SparkSession,
    data_dir: str,
    deliveries: int,
    job: StreamingJob,
    columns: Sequence[str],
) -> Warehouse:
    change_feed = DataFolder(spark, data_dir).read("line_changes")
    return replay_tables(
        job,
        change_feed.select(
            *columns, arrival_period(change_feed, deliveries).alias(DELIVERY)
        ),
    )
