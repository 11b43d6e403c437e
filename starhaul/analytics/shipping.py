"""Shipping analytics: delays, on-time rates, backlog and disruptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    date_sub,
    expr,
    lit,
    row_number,
    when,
)

from starhaul.functions.columns import all_not_null, explode_structs, make_struct
from starhaul.functions.dates import parse_date, week_start
from starhaul.functions.money import cents_to_amount, total_cents
from starhaul.star.facts import is_late

_REAL = "days_for_shipping_real"
_SCHEDULED = "days_for_shipment_scheduled"


def delay_distribution(
    staging_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the late rate and the mean, exact percentiles and maximum of delay in days, per mode and region.

    Delays are whole days, so percentiles are computed from a small histogram instead of sorting all order lines.
    """
    group_cols = ["shipping_mode", "market", "order_region"]
    delay, count = col("delay"), col("count")
    histogram_df = (
        staging_df.filter(all_not_null(_REAL, _SCHEDULED))
        .groupBy(
            *group_cols, (col(_REAL).cast("bigint") - col(_SCHEDULED)).alias("delay")
        )
        .count()
        .withColumn(
            "through", F.sum(count).over(Window.partitionBy(*group_cols).orderBy(delay))
        )
        .withColumn("lines", F.sum(count).over(Window.partitionBy(*group_cols)))
    )
    return histogram_df.groupBy(*group_cols, "lines").agg(
        (F.sum(delay.cast("double") * count) / col("lines")).alias("mean_delay"),
        (F.sum(when(delay > 0, count).otherwise(0)) / col("lines")).alias("late_rate"),
        *(
            expr(f"min(if(through * 100 >= lines * {pct}, delay, NULL)) AS p{pct}")
            for pct in percentiles
        ),
        F.max(delay).alias("max_delay"),
    )


def on_time_rate_by_lane(staging_df: DataFrame) -> DataFrame:
    """Compute the share of shipments with no late lines per country and shipping mode, and per mode overall."""
    lane_cols = ["order_country", "shipping_mode"]
    lanes_df = (
        staging_df.filter(all_not_null("order_id", _REAL, _SCHEDULED))
        .groupBy(*lane_cols, "order_id")
        .agg(
            bool_and(col(_REAL) <= col(_SCHEDULED)).alias("punctual"),
            total_cents("sales").alias("cents"),
        )
        .groupBy(*lane_cols)
        .agg(
            F.count("*").alias("shipments"),
            count_if("punctual").alias("on_time"),
            cents_to_amount(expr("sum(if(punctual, 0, cents))")).alias("late_revenue"),
        )
    )
    mode_window = Window.partitionBy("shipping_mode")
    return lanes_df.select(
        *lane_cols,
        "shipments",
        "on_time",
        (col("on_time") / col("shipments")).alias("on_time_rate"),
        (
            F.sum("on_time").over(mode_window) / F.sum("shipments").over(mode_window)
        ).alias("mode_rate"),
        "late_revenue",
    )


def daily_backlog(staging_df: DataFrame) -> DataFrame:
    """Return lines ordered, lines shipped, and the end-of-day backlog count and value per shipping mode and day."""
    parsed_dates = make_struct(
        ordered_on=parse_date("order_date"), shipped_on=parse_date("shipping_date")
    )
    intervals_df = (
        staging_df.select("shipping_mode", "sales", explode_structs([parsed_dates]))
        .filter("ordered_on <= shipped_on")
        .groupBy("shipping_mode", "ordered_on", "shipped_on")
        .agg(F.count("*").alias("lines"), total_cents("sales").alias("cents"))
    )
    events = [
        make_struct(day="ordered_on", sign=lit(1)),
        make_struct(day="shipped_on", sign=lit(-1)),
    ]
    daily = intervals_df.select("*", explode_structs(events)).groupBy(
        "shipping_mode", "day"
    )
    daily = daily.agg(
        expr("sum(if(sign > 0, lines, 0)) AS ordered"),
        expr("sum(if(sign < 0, lines, 0)) AS shipped"),
        expr("sum(sign * cents) AS cents"),
    )
    mode_window = Window.partitionBy("shipping_mode").orderBy("day")
    return daily.withColumns(
        {
            "backlog": F.sum(col("ordered") - col("shipped")).over(mode_window),
            "backlog_value": cents_to_amount(F.sum("cents").over(mode_window)),
        }
    ).drop("cents")


def detect_disruptions(
    facts_df: DataFrame, min_late_rate: float = 0.75, min_weeks: int = 2
) -> DataFrame:
    """Find each region's runs of ``min_weeks`` or more consecutive weeks with at least ``min_late_rate`` of lines late."""
    late_weeks_df = (
        facts_df.filter(all_not_null("region_id", "order_date"))
        .groupBy("region_id", week_start("order_date").alias("week"))
        .agg(F.count("*").alias("lines"), count_if(is_late()).alias("late_lines"))
        .filter(col("late_lines") >= min_late_rate * col("lines"))
    )
    # Gaps and islands: subtracting row_number weeks maps all consecutive weeks in a run to the same date.
    run_key = date_sub(
        "week", 7 * row_number().over(Window.partitionBy("region_id").orderBy("week"))
    )
    runs = late_weeks_df.withColumn("run", run_key).groupBy("region_id", "run")
    runs = runs.agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("*").cast("int").alias("weeks"),
        F.sum("lines").alias("lines"),
        F.sum("late_lines").alias("late_lines"),
    )
    return runs.filter(col("weeks") >= min_weeks).drop("run")
