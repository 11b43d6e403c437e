"""Row numbers, running totals and lag/lead values over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from starhaul.functions.columns import ColumnOrName, alias_columns
from starhaul.operators.skew import split_hot_keys
from starhaul.session import checkpoint

_GROUP_SLICE_KEYS = ["_group", "_slice"]


def running(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    *,
    by: Sequence[str] = (),
    position: str | None = None,
    totals: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
    following: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add ``row_number``, cumulative ``sum``, ``lag`` and ``lead``, partitioned by ``by`` and sorted by ``order``.

    A standard window sorts each group in one task, or the whole table if ``by`` is empty, so it is used only
    for groups that easily fit in a task. Larger groups are range-partitioned on ``(by, order)`` into evenly
    sized slices. The window runs within each slice and is then adjusted with aggregates from the other slices.

    ``order`` is ascending and should be unique within a group. ``position`` names the 1-based row number
    column. ``totals``, ``previous`` and ``following`` map output column names to input expressions; totals
    treat nulls as 0.
    """
    totals = {**(totals or {}), **({position: lit(1)} if position else {})}
    previous = previous or {}
    following = following or {}
    if not by:
        return _running_by_slice(df, by, order, totals, previous, following)

    cold_df, hot_df = split_hot_keys(checkpoint(df), by)
    exprs = _window_columns(
        Window.partitionBy(*by).orderBy(*order), totals, previous, following
    )
    return cold_df.select("*", *alias_columns(exprs)).union(
        _running_by_slice(hot_df, by, order, totals, previous, following)
    )


def _window_columns(
    window: WindowSpec,
    totals: Mapping[str, ColumnOrName],
    previous: Mapping[str, ColumnOrName],
    following: Mapping[str, ColumnOrName],
) -> dict[str, Column]:
    """Build the running total, lag and lead expressions over ``window``, keyed by output column name."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{
            name: coalesce(F.sum(value).over(cumulative_window), lit(0))
            for name, value in totals.items()
        },
        **{name: lag(value).over(window) for name, value in previous.items()},
        **{name: lead(value).over(window) for name, value in following.items()},
    }


def _running_by_slice(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    previous: Mapping[str, ColumnOrName],
    following: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Compute :func:`running` for groups of any size, at the cost of two shuffles."""
    # Range bounds are sampled, so checkpoint to ensure both downstream reads see the same slices.
    sliced = checkpoint(
        df.repartitionByRange(*by, *order).withColumns(
            {"_group": struct(*by) if by else lit(0), "_slice": spark_partition_id()}
        )
    )
    carryover = _compute_slice_carryover(sliced, order, totals, previous, following)

    slice_window = Window.partitionBy(*_GROUP_SLICE_KEYS).orderBy(*order)
    exprs = _window_columns(slice_window, totals, previous, following)
    for name in totals:
        exprs[name] += coalesce(f"_carried_{name}", lit(0))
    for offset_fn, names in ((lag, previous), (lead, following)):
        for name in names:
            is_boundary = offset_fn("_slice").over(slice_window).isNull()
            exprs[name] = when(is_boundary, col(f"_carried_{name}")).otherwise(
                exprs[name]
            )
    return sliced.join(broadcast(carryover), _GROUP_SLICE_KEYS, "left").select(
        *df.columns, *alias_columns(exprs)
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    order: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    previous: Mapping[str, ColumnOrName],
    following: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Compute running total offsets and boundary lag/lead values for groups that span multiple slices.

    Only the first and last group of a slice can cross its boundaries, so there are at most two rows per slice.
    """
    sort_key = struct(*order)
    slice_summaries = sliced.groupBy(*_GROUP_SLICE_KEYS).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
        *(min_by(value, sort_key).alias(name) for name, value in following.items()),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return slice_summaries.select(
        *_GROUP_SLICE_KEYS,
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in totals
        ),
        *(lag(name).over(group_window).alias(f"_carried_{name}") for name in previous),
        *(
            lead(name).over(group_window).alias(f"_carried_{name}")
            for name in following
        ),
        coalesce(
            lag("_slice").over(group_window), lead("_slice").over(group_window)
        ).alias("_other_slice"),
    ).filter("_other_slice IS NOT NULL")
