"""Recommendations of products that a customer has not yet purchased."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    mode,
    row_number,
    sequence,
    when,
)

from starhaul.functions.columns import (
    all_not_null,
    scalar_aggregate,
    make_struct,
    union_all,
)
from starhaul.functions.dates import lines_with_order_date
from starhaul.models.fitting import DEFAULT_CUTOFF
from starhaul.operators.joins import lookup
from starhaul.operators.running import running
from starhaul.session import work_table

# Pseudocount that smooths each customer's department affinity towards the overall purchase distribution.
PRIOR_PURCHASES = 6.0


def recommend_products(
    staging: DataFrame, cutoff: date = DEFAULT_CUTOFF, count: int = 10
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer, based on purchases before ``cutoff``.

    A product's score is its buyer count weighted by the customer's affinity for its department. This preserves
    popularity order within a department, so candidates come from the top of a few rankings (keyed by ``shelf``):
    the global ranking and one for each department the customer has purchased from. Reading each ranking to a depth
    of ``count`` plus the customer's purchases in it gives the exact result without scoring the full catalogue.
    """
    purchases = work_table(
        lines_with_order_date(
            staging.filter(all_not_null("customer_id", "product_card_id"))
        )
        .filter(col("order_day") < cutoff)
        .groupBy("customer_id", col("product_card_id").alias("product_id"))
        .agg(F.max("department_id").alias("department_id"))
    )
    rankings = _rank_products_by_popularity(purchases)

    candidate_ranks = (
        lookup(
            purchases.drop("department_id"),
            rankings.select("product_id", "shelf"),
            "product_id",
        )
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("taken"))
        .withColumn("place", explode(sequence(lit(1), col("taken") + count)))
    )
    score = (col("buyers") * (PRIOR_PURCHASES + col("taken") * col("rarity"))).alias(
        "score"
    )
    candidates = lookup(candidate_ranks, rankings, ["shelf", "place"], "inner").select(
        "customer_id", "product_id", score
    )

    purchased = purchases.select("customer_id", "product_id", lit(True).alias("bought"))
    grouped = union_all([candidates, purchased]).groupBy("customer_id", "product_id")
    unpurchased = grouped.agg(
        F.max("score").alias("score"), F.max("bought").alias("bought")
    ).filter("bought IS NULL")
    position = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    return unpurchased.select(
        "customer_id", position.alias("position"), "product_id"
    ).filter(col("position") <= count)


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, both globally and within their department.

    ``shelf`` identifies the ranking and ``place`` is the rank. ``rarity`` is the affinity weight of one purchase:
    zero for the global ranking, and otherwise the inverse of the department's share of all purchases.
    """
    most_common_department = mode("department_id", deterministic=True).alias(
        "department_id"
    )
    products = work_table(
        purchases.groupBy("product_id").agg(
            F.count("*").alias("buyers"), most_common_department
        )
    )
    ranking_keys = array(
        make_struct(whole_shop=lit(True), department_id=lit(None).cast("bigint")),
        make_struct(whole_shop=lit(False), department_id="department_id"),
    )
    exploded = products.select(
        "product_id", "buyers", explode(ranking_keys).alias("shelf")
    )
    ranked = running(
        exploded, [-col("buyers"), "product_id"], by=["shelf"], position="place"
    )
    purchase_totals = exploded.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_purchases")
    )
    inverse_share = scalar_aggregate(products, F.sum("buyers")) / col("shelf_purchases")
    affinity_weight = when(col("shelf.whole_shop"), 0.0).otherwise(inverse_share)
    return work_table(
        lookup(ranked, purchase_totals, "shelf")
        .withColumn("rarity", affinity_weight)
        .drop("shelf_purchases")
    )
