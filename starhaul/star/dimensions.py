"""Builders for the six dimension tables, each derived from staging.

When rows with the same key conflict, the most frequent version is kept. Values are not cleaned and null
keys are retained, so that the data quality checks can detect both problems.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    day,
    lit,
    md5,
    month,
    quarter,
    raise_error,
    substring,
    when,
    year,
)

from starhaul.functions.columns import alias_columns
from starhaul.functions.dates import lines_with_order_date
from starhaul.operators.survivors import deduplicate_by_frequency
from starhaul.schema import WAREHOUSE_NAMES

# Maps dimension columns to staging columns. Email, password and street are excluded from the dimension.
CUSTOMER_ATTRIBUTES = {
    "first_name": "customer_fname",
    "last_name": "customer_lname",
    "segment": "customer_segment",
    "city": "customer_city",
    "state": "customer_state",
    "country": "customer_country",
    "zipcode": "customer_zipcode",
}

SHIPPING_LABELS = ("shipping_mode", "delivery_status")
REGION_LABELS = ("market", "region")

# Hex digits in a surrogate key. 52 bits are exactly representable in tools that store all numbers as doubles.
ID_DIGITS = 13


def customers(staging: DataFrame) -> DataFrame:
    """Return one row per ``customer_id``, with name, segment and location."""
    return deduplicate_by_frequency(
        staging.select("customer_id", *alias_columns(CUSTOMER_ATTRIBUTES)),
        ["customer_id"],
    )


def categories(staging: DataFrame) -> DataFrame:
    """Return one row per ``category_id``, with its name and department."""
    categories_df = staging.select(
        "category_id", "category_name", "department_id", "department_name"
    )
    return deduplicate_by_frequency(categories_df, ["category_id"])


def products(staging: DataFrame) -> DataFrame:
    """Return one row per ``product_id``, with its name, category, price and status."""
    products_df = staging.selectExpr(
        "product_card_id AS product_id",
        "product_name",
        "product_category_id AS category_id",
        "product_price",
        "product_status",
    )
    return deduplicate_by_frequency(products_df, ["product_id"])


def shipping(staging: DataFrame) -> DataFrame:
    """Return one ``shipping_id`` per mode and delivery status, with its most frequent scheduled and actual days."""
    shipping_df = staging.selectExpr(
        *SHIPPING_LABELS,
        "days_for_shipment_scheduled AS scheduled_days",
        "days_for_shipping_real AS actual_days",
    )
    return _with_surrogate_key(
        deduplicate_by_frequency(shipping_df, SHIPPING_LABELS),
        "shipping_id",
        SHIPPING_LABELS,
    )


def regions(staging: DataFrame) -> DataFrame:
    """Return one ``region_id`` per market and region."""
    regions_df = staging.selectExpr("market", "order_region AS region").distinct()
    return _with_surrogate_key(regions_df, "region_id", REGION_LABELS)


def dates(staging: DataFrame) -> DataFrame:
    """Return one row per distinct order date, with its calendar fields."""
    # Minute-precision timestamps have limited cardinality, so deduplicating first saves most of the parsing.
    dates_df = (
        lines_with_order_date(staging.select("order_date").distinct())
        .select("order_day")
        .distinct()
    )
    date_parts = {"year": year, "quarter": quarter, "month": month, "day": day}
    return dates_df.select(
        col("order_day").alias("full_date"),
        *(fn("order_day").alias(name) for name, fn in date_parts.items()),
    )


DIMENSIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    WAREHOUSE_NAMES.customers: customers,
    WAREHOUSE_NAMES.categories: categories,
    WAREHOUSE_NAMES.products: products,
    WAREHOUSE_NAMES.shipping: shipping,
    WAREHOUSE_NAMES.regions: regions,
    WAREHOUSE_NAMES.dates: dates,
}


def _with_surrogate_key(
    df: DataFrame, id_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Add a positive surrogate key computed by hashing the natural key columns.

    Keys are stable across loads regardless of which other rows exist, so facts stay valid when the
    dimension is rebuilt without them. A hash collision fails the build.
    """
    key_text = concat_ws(
        "|", *(coalesce(md5(column), lit("")) for column in natural_key)
    )
    hashed_df = df.withColumn(
        "hash", conv(substring(md5(key_text), 1, ID_DIGITS), 16, 10).cast("bigint") + 1
    )
    is_unique = count("*").over(Window.partitionBy("hash")) == 1
    validated_id = when(is_unique, col("hash")).otherwise(
        raise_error(f"Two members share a {id_column}")
    )
    return hashed_df.select(validated_id.alias(id_column), *df.columns)
