"""Restatement of previously reported figures after changes to order lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lag, lit, struct, when

from starhaul.functions.columns import (
    all_not_null,
    alias_columns,
    explode_structs,
    make_struct,
    union_all,
)
from starhaul.functions.dates import month_start, parse_date
from starhaul.functions.money import to_cents_or_zero
from starhaul.operators.changes import CHANGE_COLUMNS, LINE_ID, is_live, latest_changes
from starhaul.operators.joins import lookup
from starhaul.operators.running import running

_MEASURES = ("lines", "sales", "profit")


def restated_months(staging_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compare sales and orders before and after applying the changes, for each month with added or removed rows."""
    required_cols = ["order_date", "order_id", "sales"]
    changed_ids_df = changes_df.select(LINE_ID, lit(True).alias("changed")).distinct()
    flagged_df = lookup(
        staging_df.select(LINE_ID, *required_cols), changed_ids_df, LINE_ID
    )
    upserts_df = latest_changes(
        changes_df.select(*CHANGE_COLUMNS, *required_cols)
    ).filter(is_live())
    combined_df = union_all(
        [
            flagged_df.selectExpr(
                *required_cols, "true AS before", "changed IS NULL AS after"
            ),
            upserts_df.selectExpr(*required_cols, "false AS before", "true AS after"),
        ]
    )
    exists_before = col("before")
    exists_after = col("after")
    sales_cents = to_cents_or_zero("sales")
    order_aggs = {
        "rows_removed": count_if(~exists_after),
        "rows_added": count_if(~exists_before),
        "sales_before": F.sum(when(exists_before, sales_cents).otherwise(0)),
        "sales_after": F.sum(when(exists_after, sales_cents).otherwise(0)),
        "orders_before": bool_or(exists_before & all_not_null("order_id")).cast("int"),
        "orders_after": bool_or(exists_after & all_not_null("order_id")).cast("int"),
    }
    return (
        combined_df.groupBy(
            month_start(parse_date("order_date")).alias("month"), "order_id"
        )
        .agg(*alias_columns(order_aggs))
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in order_aggs))
        .filter("rows_removed + rows_added > 0")
        .withColumns(
            {name: col(name) / 100 for name in ("sales_before", "sales_after")}
        )
    )


def totals_as_known(staging_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute point-in-time line count, sales and profit as of the end of each day on which changes arrived.

    Uses a running total of each line's daily deltas instead of building daily snapshots, so staging is
    scanned once regardless of the number of days.
    """
    events_df = changes_df.select(
        *CHANGE_COLUMNS,
        col("arrived_at").cast("date").alias("as_of"),
        *_weighted_measures(is_live().cast("int")),
    )
    daily_deltas_df = (
        union_all([_change_deltas(events_df), _staging_deltas(staging_df, events_df)])
        .groupBy("as_of")
        .agg(*(F.sum(name).alias(f"{name}_step") for name in _MEASURES))
    )
    totals_df = running(
        daily_deltas_df, ["as_of"], totals={name: f"{name}_step" for name in _MEASURES}
    )
    return totals_df.filter(all_not_null("as_of")).selectExpr(
        "as_of", "lines", "sales / 100 AS total_sales", "profit / 100 AS total_profit"
    )


def _change_deltas(events_df: DataFrame) -> DataFrame:
    """Compute, per line and day, the delta between the change in effect at end of day and the one in effect before."""
    # Deduplicate to one row per line and day so window partitions are bounded by the number of calendar days.
    daily_df = latest_changes(events_df, per=[LINE_ID, "as_of"])
    line_window = Window.partitionBy(LINE_ID).orderBy("as_of")
    return (
        daily_df.withColumn(
            "now",
            F.max(struct("changed_at", "change_id", *_MEASURES)).over(line_window),
        )
        .withColumn("before", lag("now").over(line_window))
        .selectExpr(
            "as_of",
            *(f"now.{name} - nvl(before.{name}, 0) AS {name}" for name in _MEASURES),
        )
    )


def _staging_deltas(staging_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Emit staging rows as an opening balance (null ``as_of``) and reverse each line when its first change arrives."""
    first_changes_df = events_df.groupBy(LINE_ID).agg(
        F.min("as_of").alias("replaced_on")
    )
    opening_entry = make_struct(as_of=lit(None).cast("date"), sign=lit(1))
    reversal_entry = make_struct(as_of="replaced_on", sign=lit(-1))
    return (
        lookup(
            staging_df.select(LINE_ID, *_weighted_measures(lit(1))),
            first_changes_df,
            LINE_ID,
        )
        .groupBy("replaced_on")
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        .select("*", explode_structs([opening_entry, reversal_entry]))
        .filter("sign = 1 OR as_of IS NOT NULL")
        .selectExpr("as_of", *(f"sign * {name} AS {name}" for name in _MEASURES))
    )


def _weighted_measures(weight: Column) -> list[Column]:
    """Return a line's contribution to each of ``_MEASURES``, multiplied by ``weight``. Amounts are in cents."""
    values = (
        lit(1),
        to_cents_or_zero("sales"),
        to_cents_or_zero("order_profit_per_order"),
    )
    return [
        (weight * value).alias(name)
        for name, value in zip(_MEASURES, values, strict=True)
    ]
