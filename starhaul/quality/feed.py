"""Health metrics for the change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct

from starhaul.functions.dates import minute_index
from starhaul.operators.changes import LINE_ID
from starhaul.operators.joins import lookup
from starhaul.session import work_table


def compute_feed_health(changes: DataFrame) -> DataFrame:
    """Compute distinct changes, redeliveries, stale changes and delay in minutes for each arrival date.

    A change is stale if a newer one for the same line arrived on an earlier day. A daily load that applied
    changes in arrival order would overwrite the newer change with the stale one.
    """
    distinct_changes = work_table(
        changes.groupBy(
            LINE_ID,
            col("arrived_at").cast("date").alias("arrived_on"),
            struct("changed_at", "change_id").alias("rank"),
            (minute_index("arrived_at") - minute_index("changed_at")).alias("delay"),
        ).agg(count("*").alias("deliveries"))
    )
    # Aggregating to one row per line and day bounds each window partition by the number of days, even for hot keys.
    prior_days_window = (
        Window.partitionBy(LINE_ID)
        .orderBy("arrived_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_versions = (
        distinct_changes.groupBy(LINE_ID, "arrived_on")
        .agg(F.max("rank").alias("rank"))
        .select(
            LINE_ID,
            "arrived_on",
            F.max("rank").over(prior_days_window).alias("known_rank"),
        )
        .filter("known_rank IS NOT NULL")
    )
    return (
        lookup(distinct_changes, prior_versions, [LINE_ID, "arrived_on"])
        .groupBy("arrived_on")
        .agg(
            count("*").alias("changes"),
            (F.sum("deliveries") - count("*")).alias("redeliveries"),
            count_if(col("rank") < col("known_rank")).alias("stale_changes"),
            avg("delay").alias("mean_delay_minutes"),
            F.max("delay").alias("max_delay_minutes"),
        )
    )
