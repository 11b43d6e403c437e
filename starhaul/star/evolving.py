"""Slowly changing dimensions (SCD) and surrogate keys that persist across loads."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from starhaul.functions.columns import (
    all_not_null,
    alias_columns,
    scalar_aggregate,
    union_all,
)
from starhaul.functions.dates import (
    lines_with_order_date,
    minute_index,
    parse_timestamp,
)
from starhaul.operators.history import build_scd2_history
from starhaul.operators.running import running
from starhaul.operators.survivors import deduplicate_by_min
from starhaul.schema import WAREHOUSE_NAMES
from starhaul.star.dimensions import CUSTOMER_ATTRIBUTES

TRACKED_ATTRIBUTES = ("segment", "city", "state", "country", "zipcode")


def upsert_customers(stored_df: DataFrame, staging: DataFrame) -> DataFrame:
    """Upsert each customer's latest staged attributes into the customer dimension (SCD Type 1).

    ``action`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for customers no longer present in
    staging. Rows with unparseable dates are treated as the oldest.
    """
    key = ["customer_id"]
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    staged_df = staging.filter(all_not_null(*key)).select(
        *key,
        *alias_columns(CUSTOMER_ATTRIBUTES),
        parse_timestamp("order_date").alias("ordered_at"),
    )
    versions_df = staged_df.groupBy(*key, *CUSTOMER_ATTRIBUTES).agg(
        F.max("ordered_at").alias("last_seen")
    )
    source_df = deduplicate_by_min(versions_df, key, prefer=-minute_index("last_seen"))
    target_df = deduplicate_by_min(
        stored_df.filter(all_not_null(*key)).select(*key, *CUSTOMER_ATTRIBUTES), key
    )

    new, old = col("new"), col("old")
    joined_df = source_df.select(*key, attributes.alias("new")).join(
        target_df.select(*key, attributes.alias("old")), key, "full"
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new == old, "unchanged")
    )
    merged_df = joined_df.select(
        *key,
        coalesce(new, old).alias("details"),
        action.otherwise("updated").alias("action"),
    )
    return merged_df.select(*key, "details.*", "action")


def build_customer_history(staging: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of customer segment and location. Each version starts at its first order."""
    tracked_columns = alias_columns(
        {name: CUSTOMER_ATTRIBUTES[name] for name in TRACKED_ATTRIBUTES}
    )
    lines_df = lines_with_order_date(
        staging.filter(all_not_null("customer_id"))
    ).select("customer_id", "ordered_at", *tracked_columns)
    return build_scd2_history(lines_df, "customer_id", "ordered_at")


def build_product_history(staging: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of product list price and category, skipping rows where either is null."""
    column_map = {
        "product_id": "product_card_id",
        "product_price": "product_price",
        "category_id": "product_category_id",
    }
    lines_df = lines_with_order_date(
        staging.filter(all_not_null(*column_map.values()))
    ).select("ordered_at", *alias_columns(column_map))
    return build_scd2_history(lines_df, "product_id", "ordered_at")


@dataclass(frozen=True)
class KeyedDimension:
    """A dimension with surrogate keys. ``labels`` (the natural key) and ``attributes`` map its columns to staging."""

    table: str
    id_column: str
    labels: Mapping[str, str]
    attributes: Mapping[str, str]

    def staged_versions(self, staging: DataFrame) -> DataFrame:
        """Count staging rows per distinct natural key and attribute combination, as ``staged_rows``."""
        return staging.groupBy(*alias_columns({**self.labels, **self.attributes})).agg(
            count("*").alias("staged_rows")
        )

    def extend(self, stored_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Add new members from :meth:`staged_versions` to ``stored_df``, with ids above the current maximum.

        Rows with an id are unchanged, so existing facts remain valid. Stored members with a null id are assigned one.
        """
        natural_key = list(self.labels)
        keyed_df = stored_df.filter(all_not_null(self.id_column))
        candidates_df = union_all(
            [
                versions_df,
                stored_df.filter(col(self.id_column).isNull()).drop(self.id_column),
            ]
        )
        members_df = deduplicate_by_min(
            candidates_df, natural_key, prefer=-col("staged_rows")
        ).drop("staged_rows")
        # Wrap the join key in a struct for a null-safe comparison.
        join_key = struct(*natural_key).alias("member")
        new_df = (
            members_df.select("*", join_key)
            .join(keyed_df.select(join_key), "member", "left_anti")
            .drop("member")
        )
        max_id = scalar_aggregate(keyed_df, greatest(F.max(self.id_column), lit(0)))
        numbered_df = running(new_df, natural_key, position="number").withColumn(
            self.id_column, max_id + col("number")
        )
        return keyed_df.unionByName(numbered_df.drop("number"))

    def describe(
        self, stored_df: DataFrame, extended_df: DataFrame, versions_df: DataFrame
    ) -> DataFrame:
        """Return each member's id before and after :meth:`extend`, and its staging row count."""
        combined_df = union_all(
            [
                extended_df.select(
                    *self.labels, col(self.id_column).alias("member_id")
                ),
                stored_df.select(*self.labels, col(self.id_column).alias("stored_id")),
                versions_df.select(*self.labels, "staged_rows"),
            ]
        )
        key_columns = (
            col(name).alias(f"label_{index}")
            for index, name in enumerate(self.labels, 1)
        )
        return combined_df.groupBy(*key_columns).agg(
            F.min("member_id").alias("member_id"),
            F.min("stored_id").alias("stored_id"),
            zeroifnull(F.sum("staged_rows")).alias("staged_rows"),
        )


REGION_DIMENSION = KeyedDimension(
    WAREHOUSE_NAMES.regions,
    "region_id",
    labels={"market": "market", "region": "order_region"},
    attributes={},
)
SHIPPING_DIMENSION = KeyedDimension(
    WAREHOUSE_NAMES.shipping,
    "shipping_id",
    labels={"shipping_mode": "shipping_mode", "delivery_status": "delivery_status"},
    attributes={
        "scheduled_days": "days_for_shipment_scheduled",
        "actual_days": "days_for_shipping_real",
    },
)
