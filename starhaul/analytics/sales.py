"""Sales analytics by period and geography.

Time-series windows run over daily or monthly aggregates, so partition size is bounded by the number of periods.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    explode,
    grouping_id,
    lit,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
)

from starhaul.functions.columns import all_not_null, scalar_aggregate, union_all
from starhaul.functions.dates import lines_with_order_date, month_index, month_start
from starhaul.functions.money import (
    cents_to_amount,
    to_cents,
    total_cents,
    rounded_total_cents,
)
from starhaul.operators.joins import lookup_each
from starhaul.sources.tables import Star

CUBE_LABELS = ("year", "market", "segment", "shipping_mode")


def cube(star: Star) -> DataFrame:
    """Aggregate revenue, profit and exact order counts for every subset of ``CUBE_LABELS``.

    Join semantics match the views. ``rolled_up`` is the grouping id: a bit is set for each rolled-up label,
    with the first label in the most significant bit.
    """
    dimensions = {
        "segment": (star.customers, "customer_id"),
        "year": (star.dates.withColumnRenamed("full_date", "order_date"), "order_date"),
        "market": (star.regions, "region_id"),
        "shipping_mode": (star.shipping, "shipping_id"),
    }
    lookups = {
        join_key: dim_df.groupBy(join_key, label).agg(
            count("*").alias(f"{label}_copies")
        )
        for label, (dim_df, join_key) in dimensions.items()
    }
    facts_df = lookup_each(
        star.facts.select("order_id", "sales", "profit", *lookups), lookups, "inner"
    )
    fanout = math.prod(col(f"{label}_copies").cast("double") for label in dimensions)
    order_cells_df = facts_df.groupBy(*CUBE_LABELS, "order_id").agg(
        F.sum(to_cents("sales") * fanout).alias("sales"),
        F.sum(to_cents("profit") * fanout).alias("profit"),
    )

    # A distinct count would shuffle every order 16 times. Nearly all orders fall in one cell at the finest grain,
    # so their counts are additive; only orders spanning multiple cells keep their id for the distinct count.
    spans_cells = count("*").over(Window.partitionBy("order_id")) > 1
    cells_df = (
        order_cells_df.withColumn("split_order", when(spans_cells, col("order_id")))
        .groupBy(*CUBE_LABELS, "split_order")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
            (count("order_id") - count("split_order")).alias("whole_orders"),
        )
    )
    totals_df = cells_df.cube(*CUBE_LABELS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        cents_to_amount(F.sum("sales")).alias("revenue"),
        cents_to_amount(F.sum("profit")).alias("profit"),
        (F.sum("whole_orders") + count_distinct("split_order")).alias("orders"),
    )
    return totals_df.select("rolled_up", *CUBE_LABELS, "revenue", "profit", "orders")


def market_growth(staging_df: DataFrame) -> DataFrame:
    """Return monthly revenue per market with month-over-month and year-over-year ratios and year-to-date totals."""
    monthly = lines_with_order_date(staging_df).groupBy(
        "market", month_start("order_day").alias("month")
    )
    monthly = monthly.agg(rounded_total_cents("sales").alias("cents"))
    market_window = Window.partitionBy("market").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("market", year("month")).orderBy("month")
    return monthly.select(
        "market",
        "month",
        cents_to_amount("cents").alias("revenue"),
        try_divide(
            "cents", F.sum("cents").over(market_window.rangeBetween(-1, -1))
        ).alias("month_ratio"),
        try_divide(
            "cents", F.sum("cents").over(market_window.rangeBetween(-12, -12))
        ).alias("year_ratio"),
        cents_to_amount(F.sum("cents").over(ytd_window)).alias("year_to_date"),
    )


def rolling_revenue(
    facts_df: DataFrame, dates_df: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return revenue per region and calendar day, with totals over each of ``window_days`` ending on that day."""
    daily = facts_df.filter(all_not_null("region_id")).groupBy(
        "region_id", col("order_date").alias("full_date")
    )
    daily = daily.agg(total_cents("sales").alias("cents"))
    calendar_dates = scalar_aggregate(
        dates_df.select("full_date").distinct(), collect_list("full_date")
    )
    date_spine_df = (
        daily.select("region_id")
        .distinct()
        .withColumn("calendar", calendar_dates)
        .select(
            "region_id", explode("calendar").alias("full_date"), lit(0.0).alias("cents")
        )
    )
    window = Window.partitionBy("region_id").orderBy(unix_date("full_date"))
    days_by_col = {"revenue": 1, **{f"revenue_{days}d": days for days in window_days}}
    return (
        union_all(
            [
                daily.filter(all_not_null("full_date")),
                date_spine_df.withColumn("wanted", lit(True)),
            ]
        )
        .withColumns(
            {
                name: F.sum("cents").over(window.rangeBetween(1 - days, 0))
                for name, days in days_by_col.items()
            }
        )
        .filter("wanted")
        .select(
            "region_id",
            "full_date",
            *(cents_to_amount(name).alias(name) for name in days_by_col),
        )
    )


def volume_anomalies(
    facts_df: DataFrame,
    dates_df: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
) -> DataFrame:
    """Find calendar days on which a region's order count is an outlier against the preceding ``baseline_days``.

    A day is flagged when its absolute z-score exceeds ``z_threshold``.
    """
    daily_df = (
        facts_df.filter(all_not_null("region_id", "order_date", "order_id"))
        .groupBy("region_id", "order_date")
        .agg(count_distinct("order_id").cast("decimal(14)").alias("orders"))
    )
    # Explode each day with orders into the later baselines it belongs to, so days without orders need no gap filling.
    shifted_df = daily_df.withColumn(
        "ahead", explode(sequence(lit(0), lit(baseline_days)))
    )
    baseline_orders = when(col("ahead") > 0, col("orders")).otherwise(0)
    stats_df = shifted_df.groupBy(
        "region_id", date_add("order_date", "ahead").alias("full_date")
    ).agg(
        F.sum(col("orders") - baseline_orders).cast("bigint").alias("orders"),
        F.sum(baseline_orders).alias("total"),
        F.sum(baseline_orders * baseline_orders).alias("squares"),
    )
    # Scale both sides to integers so rounding error cannot flag a day that is exactly on the threshold.
    scaled_diff = baseline_days * col("orders") - col("total")
    scaled_variance = baseline_days * col("squares") - col("total") * col("total")
    anomalies_df = stats_df.filter(
        (scaled_variance > 0)
        & (scaled_diff * scaled_diff > z_threshold**2 * scaled_variance)
    )
    eligible_dates_df = dates_df.filter(
        col("full_date")
        >= scalar_aggregate(dates_df, date_add(F.min("full_date"), baseline_days))
    )
    return anomalies_df.join(eligible_dates_df, "full_date", "left_semi").select(
        "region_id",
        "full_date",
        "orders",
        (col("total").cast("double") / baseline_days).alias("baseline"),
        (sqrt(scaled_variance) / baseline_days).alias("deviation"),
        (scaled_diff / sqrt(scaled_variance)).alias("z_score"),
    )
