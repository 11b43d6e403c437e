"""Change data capture (CDC) operators for applying inserts, updates and deletes to order lines.

Lines are keyed by ``order_item_id``. A line's state is set by the change with the latest ``changed_at``, with ties
broken by the highest ``change_id``, so duplicate and out-of-order events do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_part,
    desc,
    floor,
    least,
    lit,
    row_number,
    zeroifnull,
)

from starhaul.functions.dates import minute_index
from starhaul.operators.joins import exclude_ids

LINE_ID = "order_item_id"
CHANGE_COLUMNS = (LINE_ID, "changed_at", "change_id", "op")


def is_live() -> Column:
    """Return a predicate that is true for changes other than deletes."""
    return col("op") != "D"


def latest_changes(changes: DataFrame, per: Sequence[str] = (LINE_ID,)) -> DataFrame:
    """Return the latest change for each line, including deletes.

    Spark also applies the rank filter before the shuffle, so each task emits at most one row per line.
    """
    return latest_revisions(changes, per, ("changed_at", "change_id"))


def latest_revisions(
    rows: DataFrame, per: Sequence[str], order: Sequence[str] = ("revision",)
) -> DataFrame:
    """Deduplicate ``rows`` on the ``per`` columns, keeping the latest row by ``order``."""
    window = Window.partitionBy(*per).orderBy(*map(desc, order))
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def apply_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each id's latest change to ``lines`` as an upsert or delete, superseding all existing rows for that id."""
    # Cast changes to the target table's schema, which may for example store zip codes as strings.
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in lines.dtypes
        if name in changes.columns
    )
    upserts = latest_changes(changes).filter(is_live()).selectExpr(*cast_exprs)
    return exclude_ids(lines, changes.select(LINE_ID)).unionByName(
        upserts, allowMissingColumns=True
    )


def arrival_period(changes: DataFrame, num_periods: int) -> Column:
    """Split the feed's arrival time range into ``num_periods`` equal buckets and return each row's 0-based bucket."""
    arrival_seconds = minute_index("arrived_at") * 60 + date_part(
        lit("SECONDS"), "arrived_at"
    ).cast("double")
    start, end = changes.agg(
        zeroifnull(F.min(arrival_seconds)), zeroifnull(F.max(arrival_seconds))
    ).first()
    return least(
        floor((arrival_seconds - start) * num_periods / (end - start or 1)),
        lit(num_periods - 1),
    )
