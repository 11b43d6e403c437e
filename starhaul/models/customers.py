"""Customer churn prediction and segmentation."""

import math
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from starhaul.functions.columns import all_not_null, alias_columns, scalar_aggregate
from starhaul.functions.dates import lines_with_order_date
from starhaul.functions.money import cents_to_amount, total_cents
from starhaul.models.fitting import DEFAULT_CUTOFF, fit_classifier, probability
from starhaul.session import checkpoint, run_together, work_table

_CUSTOMERS_PER_TASK = 100_000


def lapse_risks(
    staging: DataFrame, cutoff: date = DEFAULT_CUTOFF, months: int = 6
) -> DataFrame:
    """Predict the probability that each customer known at ``cutoff`` places no order in the following ``months``.

    The model is trained on snapshots from one and two periods earlier, whose labels are known by the cutoff.
    Later orders are used only to compute ``lapsed``, the actual outcome.
    """
    order_days = (
        lines_with_order_date(staging.filter(all_not_null("customer_id")))
        .select("customer_id", "order_day")
        .distinct()
    )
    order_day = col("order_day")
    periods_back = col("periods_back")
    start = add_months(lit(cutoff), -months * periods_back)
    end = add_months(lit(cutoff), months * (1 - periods_back))
    age_days = when(order_day < start, datediff(start, order_day))
    features = {
        "recency": F.min(age_days),
        "tenure": F.max(age_days),
        "visits": count(age_days),
        **{f"visits_{days}d": count_if(age_days <= days) for days in (90, 180, 365)},
    }
    snapshots = work_table(
        order_days.withColumn("periods_back", explode(lit([0, 1, 2])))
        .groupBy("customer_id", "periods_back")
        .agg(
            # One decimal is precise enough for log features, and lets training merge identical examples.
            *alias_columns(
                {name: F.round(log1p(feature), 1) for name, feature in features.items()}
            ),
            bool_and((order_day < start) | (order_day >= end))
            .cast("int")
            .alias("lapsed"),
        )
        .filter(all_not_null("recency"))
    )
    model = fit_classifier(snapshots.filter(periods_back > 0), list(features), "lapsed")
    return model.transform(snapshots.filter(periods_back == 0)).select(
        "customer_id", "lapsed", probability().alias("risk")
    )


def cluster_customers(
    staging: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster customers with k-means on the standardised logarithms of recency, orders and revenue.

    K-means can converge to a poor local optimum, so it runs with ``num_runs`` seeds and the lowest-cost model is kept.
    """
    customers = _compute_rfm_features(staging)
    customer_count = customers.count()
    if customer_count == 0:
        return customers.withColumn("cluster", lit(0))
    # Seeded initialisation picks centroids by row position, so partitioning and row order must be deterministic.
    points = checkpoint(
        customers.withColumn(
            "features",
            _standardised_logs(customers, ["recency_days", "orders", "revenue"]),
        )
        .repartition(math.ceil(customer_count / _CUSTOMERS_PER_TASK), "customer_id")
        .sortWithinPartitions("customer_id")
    )
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster")
        for seed in range(num_runs)
    )
    models = run_together(
        staging.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def _compute_rfm_features(staging: DataFrame) -> DataFrame:
    totals = work_table(
        lines_with_order_date(staging.filter(all_not_null("customer_id")))
        .groupBy("customer_id")
        .agg(
            F.max("order_day").alias("last_order"),
            count_distinct("order_id").alias("orders"),
            greatest(cents_to_amount(total_cents("sales")), lit(0.0)).alias("revenue"),
        )
    )
    recency = datediff(
        scalar_aggregate(totals, F.max("last_order")), "last_order"
    ).alias("recency_days")
    return totals.select("customer_id", recency, "orders", "revenue")


def _standardised_logs(df: DataFrame, columns: list[str]) -> Column:
    """Return a vector of ln(1 + x) per column, scaled to zero mean and unit variance. Constant columns become 0."""
    log_columns = [log1p(name) for name in columns]
    moments = df.agg(
        *(struct(avg(column), stddev_pop(column)) for column in log_columns)
    ).first()
    scaled = [
        (column - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for column, (mean, stddev) in zip(log_columns, moments, strict=True)
    ]
    return array_to_vector(array(*scaled))
