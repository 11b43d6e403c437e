"""Market basket analysis. An order's basket is the set of its distinct products."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from starhaul.functions.columns import all_not_null, scalar_aggregate, union_all
from starhaul.operators.cooccurrence import find_frequent_pairs
from starhaul.operators.joins import lookup, lookup_each
from starhaul.session import work_table


def basket_items(facts: DataFrame) -> DataFrame:
    """Return the distinct (order, product) pairs as ``basket`` and ``item``."""
    items = facts.filter(all_not_null("order_id", "product_id")).selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    return work_table(items.distinct())


def find_frequent_product_pairs(facts: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    items = basket_items(facts)
    frequent_items = _find_frequent_items(items, min_orders)
    pairs = find_frequent_pairs(
        lookup(items, frequent_items, "item", "left_semi"), min_orders
    )
    pairs = lookup_each(
        pairs,
        {
            f"item_{side}": frequent_items.toDF(f"item_{side}", f"orders_{side}")
            for side in "ab"
        },
    )
    return pairs.withColumn(
        "orders", scalar_aggregate(items, count_distinct("basket"))
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS orders_both",
        "orders_a",
        "orders_b",
        "double(baskets) * orders / (double(orders_a) * orders_b) AS lift",
    )


def find_frequent_product_sets(
    facts: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_orders`` and ``min_support``.

    Itemsets grow by one product per pass. A basket is stored as one row per frequent prefix it contains, with the
    higher-sorting products that could extend it in ``rest``. Identical rows are aggregated, so each pass reads less
    data. Only frequent products are collected into arrays, and their number is bounded by the mean basket size
    divided by ``min_support``, regardless of the size of any one order.
    """
    items = basket_items(facts)
    num_orders = items.select("basket").distinct().count()
    threshold = max(min_orders, math.ceil(num_orders * min_support))
    items = lookup(items, _find_frequent_items(items, threshold), "item", "left_semi")

    pairs = find_frequent_pairs(items, threshold)
    levels = [
        work_table(
            pairs.selectExpr("array(item_a) AS prefix", "item_b AS item", "baskets")
        )
    ]
    baskets = items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("rest")
    )
    projected_baskets = _extend_prefixes(
        baskets.selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1L AS baskets")
    )
    while not levels[-1].isEmpty():
        extensions = (
            levels[-1]
            .groupBy("prefix")
            .agg(sort_array(collect_list("item")).alias("partners"))
        )
        pruned_baskets = lookup(
            projected_baskets, extensions, "prefix", "inner"
        ).selectExpr(
            "prefix",
            "filter(rest, item -> array_contains(partners, item)) AS rest",
            "baskets",
        )
        projected_baskets = _extend_prefixes(pruned_baskets, min_rest=1)
        candidates = projected_baskets.select(
            "prefix", explode("rest").alias("item"), "baskets"
        ).groupBy("prefix", "item")
        levels.append(
            work_table(
                candidates.agg(F.sum("baskets").alias("baskets")).filter(
                    col("baskets") >= threshold
                )
            )
        )

    return union_all(levels).select(
        array_append("prefix", col("item")).alias("products"),
        (size("prefix") + 1).alias("set_size"),
        col("baskets").alias("orders"),
        try_divide("baskets", lit(num_orders)).alias("support"),
    )


def _find_frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    return work_table(items.groupBy("item").count().filter(col("count") >= min_baskets))


def _extend_prefixes(baskets: DataFrame, min_rest: int = 2) -> DataFrame:
    """Extend ``prefix`` with each item of ``rest``, keeping the items after it as the new ``rest``."""
    exploded = baskets.filter(size("rest") > min_rest).select(
        "*", posexplode("rest").alias("index", "item")
    )
    extended = exploded.filter(size("rest") - col("index") > min_rest).selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(rest, index + 2, size(rest)) AS rest",
        "baskets",
    )
    return work_table(
        extended.groupBy("prefix", "rest").agg(F.sum("baskets").alias("baskets"))
    )
