"""Referential integrity checks between the fact table and its dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType

from starhaul.functions.columns import (
    all_not_null,
    index_rows,
    alias_columns,
    union_all,
)
from starhaul.functions.money import to_cents
from starhaul.schema import WAREHOUSE_NAMES
from starhaul.sources.tables import Star
from starhaul.star.dimensions import DIMENSIONS, REGION_LABELS, SHIPPING_LABELS

_LABELS_OF_KEY = {"shipping_id": SHIPPING_LABELS, "region_id": REGION_LABELS}

_VIEW_OF_KEY = {
    "customer_id": "customer_analysis",
    "region_id": "region_performance",
    "shipping_id": "shipping_performance",
}


def count_orphan_keys(star: Star) -> DataFrame:
    """Count nulls, orphaned rows and keys, and unused dimension keys for each foreign key of the fact table."""
    dimensions = {
        "customer_id": star.customers,
        "product_id": star.products,
        "category_id": star.categories,
        "shipping_id": star.shipping,
        "region_id": star.regions,
        "order_date": star.dates.withColumnRenamed("full_date", "order_date"),
    }
    fact_count = col("facts")
    member_count = col("members")
    is_null = col("key").isNull()
    is_orphan = ~is_null & (member_count == 0)
    metrics = {
        "null_rows": _sum_where(is_null, fact_count),
        "orphan_rows": _sum_where(is_orphan, fact_count),
        "orphan_keys": count_if(is_orphan),
        "unused_keys": count_if(~is_null & (fact_count == 0)),
    }
    return (
        compute_key_usage(star.facts, dimensions)
        .groupBy("column_name")
        .agg(*alias_columns(metrics))
    )


def reconcile_views(star: Star) -> DataFrame:
    """Report the rows and revenue that each dimension view's join drops or duplicates."""
    key_usage = compute_key_usage(
        star.facts,
        {
            "customer_id": star.customers,
            "region_id": star.regions,
            "shipping_id": star.shipping,
        },
    )
    fact_count = col("facts")
    member_count = col("members")
    sales_cents = col("sales_cents")
    metrics = {
        "fact_revenue": F.sum(sales_cents) / 100,
        "dropped_rows": _sum_where(member_count == 0, fact_count),
        "dropped_revenue": _sum_where(member_count == 0, sales_cents) / 100,
        "extra_rows": _sum_where(member_count > 1, fact_count * (member_count - 1)),
        "extra_revenue": _sum_where(member_count > 1, sales_cents * (member_count - 1))
        / 100,
        "view_revenue": F.sum(sales_cents * member_count) / 100,
    }
    report = key_usage.groupBy(col("column_name").alias("view_name")).agg(
        *alias_columns(metrics)
    )
    return report.replace(_VIEW_OF_KEY, subset="view_name")


def compute_reload_impact(star: Star) -> DataFrame:
    """Count the dimension members and stored facts that rebuilding the dimensions from staging would affect.

    Shipping and region members are matched on their labels (the natural key), all others on their id. Each is
    classified as ``added``, ``removed``, ``renumbered`` (same member, new id), ``changed`` or ``unchanged``. Facts
    of a removed or renumbered member are orphaned; those of a changed member are reported with different attributes.
    """
    key_columns = list(WAREHOUSE_NAMES.dimension_keys.values())
    usage = (
        star.facts.unpivot([], key_columns, "key_column", "stored_id")
        .groupBy("key_column", "stored_id")
        .count()
    )
    versions = []
    for name, key in WAREHOUSE_NAMES.dimension_keys.items():
        rebuilt = DIMENSIONS[name](star.staging)
        member_columns = {
            "key_column": lit(key),
            "member": to_json(struct(*_LABELS_OF_KEY.get(key, [key]))),
            "details": xxhash64(to_json(struct(*rebuilt.drop(key).columns))),
        }
        for id_alias, df in (
            ("stored_id", star.source.read(star.names.name_of(name))),
            ("new_id", rebuilt),
        ):
            versions.append(
                df.filter(all_not_null(key)).select(
                    *alias_columns(member_columns | {id_alias: key})
                )
            )
    agg_exprs = [
        F.max("new_id").alias("new_id"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    per_id = union_all(versions).withColumns(
        dict.fromkeys(["lowest", "highest"], col("details"))
    )
    per_id = per_id.groupBy("key_column", "member", "stored_id").agg(*agg_exprs)
    outcome = expr("""CASE WHEN count(stored_id) = 0 THEN 'added'
                WHEN count(new_id) = 0 THEN 'removed'
                WHEN min(stored_id) != max(new_id) OR max(stored_id) != max(new_id) THEN 'renumbered'
                WHEN min(lowest) != max(highest) THEN 'changed'
                ELSE 'unchanged' END AS outcome""")
    return (
        per_id.join(usage, ["key_column", "stored_id"], "left")
        .groupBy("key_column", "member")
        .agg(outcome, zeroifnull(F.sum("count")).alias("facts"))
        .groupBy("key_column", "outcome")
        .agg(count("*").alias("members"), F.sum("facts").alias("facts"))
    )


def compute_key_usage(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``facts`` count, ``sales_cents`` total and dimension ``members`` count per column and key value.

    The fact table is scanned once for all columns. Both sides are unioned and aggregated rather than joined, so
    skewed and duplicate keys are partially aggregated before the shuffle. Every column has a row for the null key.
    """
    keys = posexplode(
        array(*(_as_number(facts, column) for column in dimensions))
    ).alias("column", "key")
    key_dfs = [
        facts.select(
            keys, lit(True).alias("is_fact"), to_cents("sales").alias("sales")
        ),
        index_rows(facts.sparkSession, len(dimensions), "column"),
    ]
    for index, (column, dimension) in enumerate(dimensions.items()):
        key = _as_number(dimension, column)
        key_dfs.append(
            dimension.select(
                lit(index).alias("column"), key.alias("key"), key.alias("member")
            )
        )
    grouped = union_all(key_dfs).groupBy("column", "key")
    return grouped.agg(
        count("is_fact").alias("facts"),
        zeroifnull(F.sum("sales")).alias("sales_cents"),
        count("member").alias("members"),
    ).withColumn("column_name", get(lit(list(dimensions)), "column"))


def _as_number(df: DataFrame, column: str) -> Column:
    is_date = isinstance(df.schema[column].dataType, DateType)
    return (unix_date(column) if is_date else col(column)).cast("bigint")


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
