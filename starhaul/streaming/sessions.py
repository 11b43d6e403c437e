"""Sessionize each customer's newly placed order lines."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from starhaul.functions.columns import all_not_null
from starhaul.functions.dates import minute_index
from starhaul.functions.money import cents_to_amount, to_cents_or_zero
from starhaul.operators.joins import lookup
from starhaul.session import work_table
from starhaul.sources.warehouse import Draft, Warehouse
from starhaul.streaming.runtime import warehouse_writer

SESSION_ORDERS = "session_orders"

# Change feed columns required by the job.
SESSION_INPUTS = ("change_id", "op", "changed_at", "customer_id", "order_id", "sales")

_SESSION_KEY = ["customer_id", "first_at", "last_at"]


def maintain_sessions(
    changes: DataFrame, warehouse: Warehouse, gap_minutes: int = 30
) -> DataStreamWriter:
    """Maintain the orders in each session. Read the result with :func:`customer_sessions`.

    A session ends after more than ``gap_minutes`` of inactivity. Spark's session windows drop late rows and
    process each customer in a single task, so sessions are stored in a table instead. Each batch retracts the
    sessions near its inserts by appending rows with negative counts, and adds the merged sessions.
    """
    inserts = (
        changes.select(*SESSION_INPUTS)
        .filter("op = 'I'")
        .filter(all_not_null("customer_id"))
    )
    intervals = inserts.dropDuplicates(["change_id"]).select(
        "customer_id",
        col("changed_at").alias("first_at"),
        col("changed_at").alias("last_at"),
        "order_id",
        lit(1).cast("bigint").alias("lines"),
        to_cents_or_zero("sales").alias("cents"),
    )
    return warehouse_writer(
        intervals,
        warehouse,
        SESSION_ORDERS,
        partial(_update_sessions, gap_minutes=gap_minutes),
    )


def customer_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each session's first and last event time, line count, order count and revenue."""
    by_session = _net_session_orders(warehouse.read(SESSION_ORDERS)).groupBy(
        *_SESSION_KEY
    )
    return by_session.agg(
        F.sum("lines").alias("lines"),
        count("order_id").alias("orders"),
        cents_to_amount(F.sum("cents")).alias("revenue"),
    )


def merge_sessions(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each customer's intervals that are at most ``gap_minutes`` apart, returning one row per session and order.

    Intervals that start in the same ``gap_minutes`` time bucket always merge, so they are pre-aggregated to one
    row per bucket. This bounds the window's rows per day, regardless of how many lines the customer places.
    """
    bucketed = intervals.withColumn("slot", _time_bucket("first_at", gap_minutes))
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    prev_max_end = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") > prev_max_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    session_window = Window.partitionBy("customer_id", "session")
    session_bounds = (
        bucketed.groupBy("customer_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(customer_window))
        .select(
            "customer_id",
            "slot",
            F.min("first_at").over(session_window).alias("first_at"),
            F.max("last_at").over(session_window).alias("last_at"),
        )
    )
    return _net_session_orders(
        lookup(
            bucketed.drop("first_at", "last_at"),
            session_bounds,
            ["customer_id", "slot"],
        )
    )


def _time_bucket(timestamp_col: str, gap_minutes: int) -> Column:
    return floor(minute_index(timestamp_col) / gap_minutes)


def _net_session_orders(rows: DataFrame) -> DataFrame:
    """Sum the deltas for each session and order, dropping those that are fully retracted."""
    by_order = rows.groupBy(*_SESSION_KEY, "order_id")
    return by_order.agg(
        F.sum("lines").alias("lines"), F.sum("cents").alias("cents")
    ).filter("lines != 0")


def _update_sessions(draft: Draft, batch: DataFrame, gap_minutes: int) -> None:
    new_intervals = work_table(batch)
    affected_sessions = new_intervals.limit(0)
    if draft.has(SESSION_ORDERS):
        affected_sessions = _get_affected_sessions(
            draft.read(SESSION_ORDERS), new_intervals, gap_minutes
        )
    retractions = affected_sessions.withColumns(
        {"lines": -col("lines"), "cents": -col("cents")}
    )
    merged_sessions = merge_sessions(
        affected_sessions.unionByName(new_intervals), gap_minutes
    )
    draft.append(
        SESSION_ORDERS,
        _net_session_orders(merged_sessions.unionByName(retractions)),
        condense=_net_session_orders,
    )


def _get_affected_sessions(
    stored_sessions: DataFrame, new_intervals: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return stored sessions that overlap or are adjacent to a time bucket with a new insert for the same customer."""
    cutoff = new_intervals.agg(
        (F.min("first_at") - make_dt_interval(mins=lit(gap_minutes))).cast("string")
    ).first()[0]
    recent_sessions = stored_sessions.filter(
        col("last_at") >= lit(cutoff).cast("timestamp_ntz")
    )
    new_buckets = new_intervals.select(
        "customer_id", _time_bucket("first_at", gap_minutes).alias("slot")
    ).distinct()
    candidates = work_table(
        _net_session_orders(
            lookup(
                recent_sessions,
                new_buckets.select("customer_id").distinct(),
                "customer_id",
                "left_semi",
            )
        )
    )
    bucket_range = sequence(
        _time_bucket("first_at", gap_minutes) - 1,
        _time_bucket("last_at", gap_minutes) + 1,
    )
    session_buckets = (
        candidates.select(*_SESSION_KEY)
        .distinct()
        .withColumn("slot", explode(bucket_range))
    )
    affected_keys = (
        session_buckets.join(new_buckets, new_buckets.columns, "left_semi")
        .select(*_SESSION_KEY)
        .distinct()
    )
    return work_table(lookup(candidates, affected_keys, _SESSION_KEY, "left_semi"))
