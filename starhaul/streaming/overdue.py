"""Monitor the change feed for order lines that are not shipped or canceled by their deadline."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from starhaul.functions.columns import all_not_null
from starhaul.operators.changes import CHANGE_COLUMNS, LINE_ID, latest_revisions
from starhaul.operators.joins import lookup, filter_by_ids
from starhaul.session import work_table
from starhaul.sources.warehouse import Draft, Warehouse
from starhaul.streaming.runtime import warehouse_writer

DEADLINES = "line_deadlines"
GRACE_DAYS = 1

_MILESTONES = "line_milestones"
_CLOCK = "line_deadlines:clock"

# Change feed columns required by the job.
OVERDUE_INPUTS = (*CHANGE_COLUMNS, "days_for_shipment_scheduled", "delivery_status")

_latest_line_revisions = partial(latest_revisions, per=[LINE_ID])


def watch_deadlines(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each placed line's deadline and overdue flag. Read the result with :func:`overdue_lines`.

    A line is placed at its earliest insert, is due after its scheduled days plus a one-day grace period, and is
    closed by a delete or a delivery status. Deadlines are checked against the maximum event time seen so far.
    All inserts and closing events are retained, so late-arriving events can still change the overdue flag.
    Each batch recomputes only its own lines and those that fall due as event time advances.
    """
    return warehouse_writer(
        changes.select(*OVERDUE_INPUTS), warehouse, DEADLINES, _update_deadlines
    )


def overdue_lines(warehouse: Warehouse) -> DataFrame:
    """Return the lines that were closed after their deadline or are still open past it.

    ``due_at`` is null for deadlines before year 1, which are outside the timestamp range.
    """
    return (
        _latest_line_revisions(warehouse.read(DEADLINES))
        .filter("overdue")
        .select(LINE_ID, "placed_at", "due_at", "closed_at")
    )


def _update_deadlines(draft: Draft, batch: DataFrame) -> None:
    prev_max_event_time = lit(draft.marks.get(_CLOCK)).cast("timestamp_ntz")
    draft.mark(
        _CLOCK,
        batch.agg(
            greatest(F.max("changed_at"), prev_max_event_time).cast("string")
        ).first()[0],
    )
    max_event_time = lit(draft.marks[_CLOCK]).cast("timestamp_ntz")

    is_closing_event = expr("op = 'D' OR delivery_status IS NOT NULL").alias("closes")
    new_milestones = batch.select(
        *CHANGE_COLUMNS, "days_for_shipment_scheduled", is_closing_event
    ).filter("op = 'I' OR closes")
    milestones = new_milestones
    if draft.has(DEADLINES):
        newly_due = draft.read(DEADLINES).filter(
            isnull("closed_at")
            & col("due_at").between(prev_max_event_time, max_event_time)
        )
        affected_ids = new_milestones.select(LINE_ID).union(newly_due.select(LINE_ID))
        milestones = work_table(
            filter_by_ids(draft.read(_MILESTONES), affected_ids)
        ).unionByName(new_milestones)
    draft.append(_MILESTONES, new_milestones, condense=lambda df: df.distinct())
    draft.append(
        DEADLINES,
        _compute_deadlines(milestones, max_event_time).withColumn(
            "revision", lit(draft.number)
        ),
        _latest_line_revisions,
    )


def _compute_deadlines(milestones: DataFrame, max_event_time: Column) -> DataFrame:
    allowed_days = (
        min_by("days_for_shipment_scheduled", struct("changed_at", "change_id")).cast(
            "bigint"
        )
        + GRACE_DAYS
    )
    placed_lines = milestones.filter("op = 'I'").groupBy(LINE_ID)
    placed_lines = placed_lines.agg(
        F.min("changed_at").alias("placed_at"), allowed_days.alias("days")
    ).filter(all_not_null("days"))
    due_at = expr("try_add(placed_at, try_multiply(INTERVAL 1 DAY, days))")
    in_timestamp_range = due_at.between(
        *(
            lit(str(bound)).cast("timestamp_ntz")
            for bound in (datetime.min, datetime.max)
        )
    )
    # An out-of-range deadline is either before or after every change, depending on the sign of days.
    is_overdue = coalesce(
        coalesce("closed_at", max_event_time) > col("due_at"), col("days") < 0
    )
    return (
        lookup(milestones, placed_lines, LINE_ID, "inner")
        .groupBy(LINE_ID, "placed_at", "days")
        .agg(
            expr(
                "min(if(closes AND changed_at >= placed_at, changed_at, NULL)) AS closed_at"
            )
        )
        .withColumn("due_at", when(in_timestamp_range, due_at))
        .select(
            LINE_ID, "placed_at", "due_at", "closed_at", is_overdue.alias("overdue")
        )
    )
