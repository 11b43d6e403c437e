"""Fact tables at order-line and order grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    size,
    when,
)

from starhaul.functions.columns import ColumnOrName, all_not_null, alias_columns
from starhaul.functions.dates import parse_date, parse_timestamp
from starhaul.functions.money import cents_to_amount, to_cents
from starhaul.operators.joins import LookupTable, lookup_each, prepare_lookup_table
from starhaul.operators.skew import split_hot_keys
from starhaul.sources.tables import Star
from starhaul.star.dimensions import REGION_LABELS, SHIPPING_LABELS

# Maps each fact measure to its source column in staging.
MEASURES = {
    "quantity": "order_item_quantity",
    "sales": "sales",
    "discount": "order_item_discount",
    "profit": "order_profit_per_order",
    "profit_ratio": "order_item_profit_ratio",
}
FACT_IDS = (
    "order_id",
    "customer_id",
    "product_id",
    "category_id",
    "shipping_id",
    "region_id",
)
FACT_COLUMNS = (
    *FACT_IDS,
    "order_date",
    *MEASURES,
    "delivery_status",
    "late_delivery_risk",
)
SLIM_FACT_COLUMNS = (
    *(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "shipping_id",
        "region_id",
    ),
    *("order_date", "sales"),
)
ORDER_COLUMNS = (
    *(
        "order_id",
        "customer_id",
        "lines",
        "products",
        "quantity",
        "revenue",
        "discount",
        "profit",
    ),
    *("ordered_at", "last_shipped_at", "any_late"),
)

# Join keys for each dimension that a streamed order line is resolved against.
MEMBER_KEYS = {
    "customer": ("customer_id",),
    "product": ("product_id",),
    "shipping": SHIPPING_LABELS,
    "region": REGION_LABELS,
}


def build_order_facts(
    staging: DataFrame, shipping_df: DataFrame, regions_df: DataFrame
) -> DataFrame:
    """Build one fact per staging row, assuming the dimensions were built from the same rows.

    Those dimensions contain every customer, product and category exactly once, so their lookups are
    skipped. Only the two surrogate keys are looked up; a natural key containing a null yields a null id.
    """
    return lookup_each(
        _select_fact_inputs(staging), _surrogate_key_lookups(shipping_df, regions_df)
    ).select(*FACT_COLUMNS)


def build_order_facts_by_lookup(staging: DataFrame, star: Star) -> DataFrame:
    """Build facts against the existing dimensions in ``star``, equivalent to five left outer joins.

    An unmatched product, shipping or region yields a null id, while customer and category ids are kept.
    Duplicate dimension keys fan out the matching rows. Duplicates are counted rather than joined, and
    rows are replicated last, after any shuffle.
    """

    def count_matches(dimension_df: DataFrame, key: str, min_count: int) -> DataFrame:
        counts_df = dimension_df.groupBy(key).count().filter(col("count") >= min_count)
        return counts_df.withColumnRenamed("count", f"{key}_matches")

    # For customers and categories, zero or one match gives the same fact, so join only the few duplicate keys.
    lookups = {
        "customer_id": count_matches(star.customers, "customer_id", min_count=2),
        "product_id": count_matches(star.products, "product_id", min_count=1),
        "category_id": count_matches(star.categories, "category_id", min_count=2),
        **_surrogate_key_lookups(star.shipping, star.regions),
    }
    fan_out = expr(
        "nvl(customer_id_matches, 1) * nvl(product_id_matches, 1) * nvl(category_id_matches, 1)"
    )
    return (
        lookup_each(_select_fact_inputs(staging), lookups)
        .withColumn(
            "product_id", when(col("product_id_matches").isNotNull(), col("product_id"))
        )
        .withColumn("copy", explode(sequence(lit(1), fan_out)))
        .select(*FACT_COLUMNS)
    )


class MemberLookup:
    """Resolves dimension keys for successive batches, caching each lookup table until its dimension changes."""

    def __init__(self) -> None:
        self._prepared: dict[str, tuple[tuple, LookupTable]] = {}

    def find(self, staging: DataFrame, star: Star) -> DataFrame:
        """Return each line's keys, with the minimum matching id from each dimension as ``<dimension>_found``."""
        tables_by_key = {key: table for table, key in star.names.dimension_keys.items()}
        for dimension, key in MEMBER_KEYS.items():
            table_name = tables_by_key[f"{dimension}_id"]
            version = star.source.version(table_name)
            if (
                dimension not in self._prepared
                or self._prepared[dimension][0] != version
            ):
                ids_df = (
                    star.source.read(table_name)
                    .groupBy(*key)
                    .agg(F.min(f"{dimension}_id").alias(f"{dimension}_found"))
                )
                self._prepared[dimension] = version, prepare_lookup_table(ids_df)
        lookups = {
            MEMBER_KEYS[dimension]: table
            for dimension, (_, table) in self._prepared.items()
        }
        return lookup_each(
            staging.select("order_item_id", "sales", *_fact_key_columns()), lookups
        )

    def resolve(self, staging: DataFrame, star: Star) -> DataFrame:
        """Return exactly one slim fact per line, with ``resolved`` false if any dimension lookup has no match."""
        is_resolved = all_not_null(*(f"{dimension}_found" for dimension in MEMBER_KEYS))
        ids = {"shipping_id": col("shipping_found"), "region_id": col("region_found")}
        return (
            self.find(staging, star)
            .withColumns(ids)
            .select(*SLIM_FACT_COLUMNS, is_resolved.alias("resolved"))
        )


def compute_order_totals(staging: DataFrame) -> DataFrame:
    """Aggregate to one row per order, with counts, amounts, order and last shipment times, and a late flag.

    A distinct count forces all aggregates through two shuffles, with one row per order and product. Only hot
    keys need that parallelism. Other orders count products separately, using a set small enough for one task.
    """
    aggregates = [
        F.min("customer_id").alias("customer_id"),
        count("*").alias("lines"),
        F.sum("order_item_quantity").alias("quantity"),
        cents_to_amount(F.sum(to_cents("sales"))).alias("revenue"),
        cents_to_amount(F.sum(to_cents("order_item_discount"))).alias("discount"),
        cents_to_amount(F.sum(to_cents("order_profit_per_order"))).alias("profit"),
        F.min(parse_timestamp("order_date")).alias("ordered_at"),
        F.max(parse_timestamp("shipping_date")).alias("last_shipped_at"),
        bool_or(is_late()).alias("any_late"),
    ]
    regular_df, hot_df = split_hot_keys(
        staging.filter(all_not_null("order_id")), ["order_id"]
    )
    hot_totals_df = hot_df.groupBy("order_id").agg(
        *aggregates, count_distinct("product_card_id").alias("products")
    )

    # Spark sorts rows for collect_set, which uses less memory without the other aggregates' columns.
    product_count = size(collect_set("product_card_id")).cast("bigint")
    counts_df = regular_df.groupBy("order_id").agg(product_count.alias("products"))
    # Both sides are already partitioned by order_id; a shuffle hash join on the counts avoids sorting them.
    regular_totals_df = (
        regular_df.groupBy("order_id")
        .agg(*aggregates)
        .join(counts_df.hint("shuffle_hash"), "order_id")
    )
    return regular_totals_df.unionByName(hot_totals_df).select(*ORDER_COLUMNS)


def is_late() -> Column:
    """Return whether a staging or fact row was delivered late. Null is treated as not late."""
    return col("late_delivery_risk").eqNullSafe(1)


def _fact_key_columns() -> list[ColumnOrName]:
    """Return the staging ids, order date and natural key columns, aliased to their star schema names."""
    column_map = {
        "product_id": "product_card_id",
        "region": "order_region",
        "order_date": parse_date("order_date"),
    }
    return [
        "order_id",
        "customer_id",
        "market",
        *SHIPPING_LABELS,
        *alias_columns(column_map),
    ]


def _select_fact_inputs(staging: DataFrame) -> DataFrame:
    return staging.select(
        *_fact_key_columns(),
        "category_id",
        "late_delivery_risk",
        *alias_columns(MEASURES),
    )


def _surrogate_key_lookups(
    shipping_df: DataFrame, regions_df: DataFrame
) -> dict[tuple[str, ...], DataFrame]:
    return {
        SHIPPING_LABELS: shipping_df.select("shipping_id", *SHIPPING_LABELS),
        REGION_LABELS: regions_df.select("region_id", *REGION_LABELS),
    }
