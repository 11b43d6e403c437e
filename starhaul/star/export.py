"""Denormalized export of the star schema for reporting tools that do not support joins."""

from pyspark.sql import DataFrame

from starhaul.functions.dates import month_start
from starhaul.operators.joins import lookup_each
from starhaul.operators.survivors import deduplicate_by_min
from starhaul.sources.tables import Star

_MEASURES = ("quantity", "sales", "profit")


def flatten(star: Star) -> DataFrame:
    """Return exactly one row per fact, with its ``order_month`` and dimension attributes.

    Dimensions are deduplicated by key first to prevent join fan-out. Unmatched keys produce null
    attributes.
    """
    dimensions = {
        "customer_id": (star.customers, ["segment", "country"]),
        "product_id": (star.products, ["product_name"]),
        "category_id": (star.categories, ["category_name", "department_name"]),
        "shipping_id": (star.shipping, ["shipping_mode"]),
        "region_id": (star.regions, ["market", "region"]),
    }
    lookups = {
        key: deduplicate_by_min(df.select(key, *columns), [key])
        for key, (df, columns) in dimensions.items()
    }
    joined_df = lookup_each(
        star.facts.select("order_id", "order_date", *dimensions, *_MEASURES), lookups
    )
    attribute_columns = [
        column for _, columns in dimensions.values() for column in columns
    ]
    order_month = month_start("order_date").alias("order_month")
    return joined_df.select(
        "order_id",
        "customer_id",
        order_month,
        "order_date",
        *attribute_columns,
        *_MEASURES
    )
