"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
)

from starhaul.functions.columns import (
    ColumnOrName,
    all_not_null,
    explode_structs,
    make_struct,
)
from starhaul.functions.dates import month_start
from starhaul.functions.money import cents_to_amount, total_cents
from starhaul.operators.running import running
from starhaul.session import shuffle_partitions, work_table

# Sketches keep 2**14 entries, for a standard error of 0.8%.
SKETCH_LG_K = 14

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

MERGE_BUCKETS = 256

_DISTINCT_COUNT_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


def monthly_sketches(facts: DataFrame) -> DataFrame:
    """Return the exact line count and HyperLogLog sketches of orders and customers for each month."""
    sketches = (
        hll_sketch_agg(key, SKETCH_LG_K).alias(name)
        for name, key in _DISTINCT_COUNT_COLUMNS.items()
    )
    return (
        _group_by_salted_key(
            facts.filter(all_not_null("order_date")),
            month_start("order_date").alias("month"),
        )
        .agg(count("*").alias("lines"), *sketches)
        .groupBy("month")
        .agg(
            F.sum("lines").alias("lines"),
            *(hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
        )
    )


def roll_up_sketches(monthly_df: DataFrame) -> DataFrame:
    """Roll up sketches to line counts and approximate distinct orders and customers by month, year and all time."""
    periods = {
        "month": col("month"),
        "year": trunc("month", "year"),
        "all": lit(None).cast("date"),
    }
    grains = explode_structs(
        make_struct(grain=lit(grain), period=period)
        for grain, period in periods.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        monthly_df.select("*", grains)
        .groupBy("grain", "period")
        .agg(F.sum("lines").alias("lines"), *estimates)
    )


def order_value_percentiles(
    staging: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate order value percentiles per market. Each is the value of an actual order."""
    by_order = staging.filter(all_not_null("order_id", "sales")).groupBy(
        "market", "order_id"
    )
    estimates = percentile_approx(
        "cents", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    by_market = by_order.agg(total_cents("sales").alias("cents")).groupBy("market")
    by_market = by_market.agg(count("*").alias("orders"), estimates.alias("estimates"))
    return by_market.select(
        "*", posexplode("estimates").alias("index", "cents")
    ).select(
        "market",
        get(lit(list(percentiles)), "index").alias("percentile"),
        "orders",
        cents_to_amount("cents").alias("order_value"),
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_card_id", "order_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find IDs that make up at least ``min_share`` of a column's non-null values, in one scan without shuffling keys.

    Counts come from a frequent-items sketch, with an error below 10% of ``min_share``. The threshold is 75% of
    ``min_share``, so no heavy hitter is missed and no key below half of ``min_share`` is reported.
    """
    top_k = int(2 / min_share)
    max_tracked = int(40 / min_share)
    cells = explode_structs(
        make_struct(column_name=lit(name), key=col(name).cast("bigint"))
        for name in columns
    )
    top_keys = (
        _group_by_salted_key(
            df.select(cells).filter(all_not_null("key")), "column_name"
        )
        .agg(
            expr(f"approx_top_k_accumulate(key, {max_tracked}) AS sketch"),
            count("*").alias("lines"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_id, estimated_lines)",
            "total_lines",
        )
    )
    return top_keys.filter(
        col("estimated_lines") >= 0.75 * min_share * col("total_lines")
    )


def audience_overlap(facts: DataFrame) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of categories.

    Facts are aggregated to one theta sketch per category, so only the sketches are joined pairwise.
    """
    category_sketches = work_table(
        _group_by_salted_key(
            facts.filter(all_not_null("category_id", "customer_id")), "category_id"
        )
        .agg(theta_sketch_agg("customer_id", SKETCH_LG_K).alias("sketch"))
        .groupBy("category_id")
        .agg(theta_union_agg("sketch", SKETCH_LG_K).alias("sketch"))
    )
    ranked = running(
        category_sketches.select("category_id"), ["category_id"], position="place"
    )
    preceding_ranks = ranked.filter("place > 1").select(
        col("category_id").alias("category_b"),
        explode(sequence(lit(1), col("place") - 1)).alias("place"),
    )
    pairs = preceding_ranks.join(
        ranked.withColumnRenamed("category_id", "category_a"), "place"
    )
    # The pairs are small but expensive to process. Repartition so Spark does not run them in a single task.
    pairs = pairs.repartition(
        shuffle_partitions(facts.sparkSession), "category_a", "category_b"
    )
    for side in "ab":
        pairs = pairs.join(
            category_sketches.toDF(f"category_{side}", f"sketch_{side}"),
            f"category_{side}",
        )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_LG_K))
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    estimates = pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_customers"),
        overlap.alias("shared"),
    )
    return estimates.withColumn(
        "shared_customers", least("shared", "either_customers")
    ).drop("shared")


def _group_by_salted_key(df: DataFrame, key: ColumnOrName) -> GroupedData:
    """Group by ``key`` and a salt derived from the partition ID, to merge sketches in two stages.

    Each input task produces one sketch per key. Without the salt, a single task would have to merge them all.
    """
    return df.withColumn(
        "_lane", pmod(spark_partition_id(), lit(MERGE_BUCKETS))
    ).groupBy(key, "_lane")
