"""Analysis of factors associated with late delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    desc,
    grouping_id,
    log,
    posexplode,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from starhaul.functions.columns import all_not_null, scalar_aggregate
from starhaul.models.orders import build_order_features
from starhaul.operators.joins import lookup
from starhaul.session import work_table

LATENESS_FEATURES = ("shipping_mode", "region", "month", "weekday", "size", "payment")


def find_lateness_factors(
    staging: DataFrame, significance_level: float = 0.05
) -> DataFrame:
    """Find feature combinations of any size with elevated late rates, sorted by descending excess late orders.

    A combination is reported only if every feature contributes: its late rate must be significantly higher than
    ``parent_rate``, the highest rate among combinations with one feature removed. ``z_score`` is the square root of
    the likelihood ratio statistic, whose tail bound also holds for small samples. The threshold is corrected for
    multiple comparisons, so the family-wise error rate is at most ``significance_level``.

    Only shipped orders are included. ``lift`` and ``excess_late_orders`` are relative to their overall late rate.
    Features that are not part of a combination are null.
    """
    rates = _compute_late_rates(build_order_features(staging).filter("has_shipped"))
    hypothesis_counts = rates.groupBy("traits").agg(F.count("*").alias("tried"))
    z_threshold = sqrt(
        2 * log(col("tried") * len(LATENESS_FEATURES) / significance_level)
    )
    late_count = col("late_orders")
    on_time_count = col("orders") - col("late_orders")
    log_likelihood_ratio = _log_ratio(late_count, col("parent_rate")) + _log_ratio(
        on_time_count, 1 - col("parent_rate")
    )
    base_rate = scalar_aggregate(rates.filter("traits = 0"), F.max("late_rate"))
    return (
        lookup(_with_parent_rate(rates), hypothesis_counts, "traits")
        .withColumn(
            "z_score",
            when(
                col("late_rate") > col("parent_rate"),
                sqrt(2 * F.abs(log_likelihood_ratio)),
            ),
        )
        .filter(col("z_score") >= z_threshold)
        .select(
            *rates.columns,
            "parent_rate",
            "z_score",
            (col("late_rate") / base_rate).alias("lift"),
            (late_count - col("orders") * base_rate).alias("excess_late_orders"),
        )
        .orderBy(desc("excess_late_orders"), *LATENESS_FEATURES)
    )


def _log_ratio(count: Column, expected_rate: Column) -> Column:
    return zeroifnull(count * log(try_divide(count, col("orders") * expected_rate)))


def _compute_late_rates(orders: DataFrame) -> DataFrame:
    """Compute the order count and late rate for every combination of non-null feature values.

    Orders are pre-aggregated by all features, so the cube expands aggregated rows rather than individual orders.
    """
    rates = work_table(
        orders.groupBy(*LATENESS_FEATURES)
        .agg(F.count("*").alias("orders"), F.sum("is_late").alias("late_orders"))
        .cube(*LATENESS_FEATURES)
        .agg(
            (len(LATENESS_FEATURES) - bit_count(grouping_id())).alias("traits"),
            F.sum("orders").alias("orders"),
            F.sum("late_orders").alias("late_orders"),
            (F.sum("late_orders") / F.sum("orders")).alias("late_rate"),
        )
    )
    return rates.filter(size(array_compact(array(*LATENESS_FEATURES))) == col("traits"))


def _with_parent_rate(rates: DataFrame) -> DataFrame:
    feature_values = array(*LATENESS_FEATURES)
    parent_rates = rates.select(
        feature_values.alias("parent"), col("late_rate").alias("parent_rate")
    )
    with_parent_keys = (
        rates.select("*", posexplode(feature_values).alias("left_out", "value"))
        .filter(all_not_null("value"))
        .withColumn(
            "parent",
            transform(
                feature_values,
                lambda value, index: when(index != col("left_out"), value),
            ),
        )
    )
    return (
        lookup(with_parent_keys, parent_rates, "parent")
        .groupBy(*rates.columns)
        .agg(F.max("parent_rate").alias("parent_rate"))
    )
