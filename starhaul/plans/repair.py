"""Referential integrity repair for a star schema, so every foreign key matches exactly one dimension row."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

from starhaul.functions.columns import union_all
from starhaul.functions.money import cents_to_amount
from starhaul.operators.survivors import deduplicate_by_frequency
from starhaul.quality.checks import QualityFindings
from starhaul.quality.integrity import compute_key_usage
from starhaul.schema import WAREHOUSE_NAMES
from starhaul.session import run_together
from starhaul.sources.tables import Star
from starhaul.sources.warehouse import Release, Warehouse

UNKNOWN_ID = -1

DIMENSION_QUARANTINE = "dimension_quarantine"
MEMBER_ORIGINS = "member_origins"

_TABLE_OF_KEY = {key: table for table, key in WAREHOUSE_NAMES.dimension_keys.items()}


def repair_star(star: Star, warehouse: Warehouse) -> None:
    """Write the facts and five dimensions of ``star`` without duplicate or orphan keys.

    Null ids map to ``UNKNOWN_ID``, the unknown member added to every dimension. Duplicate keys keep their most
    frequent row, and orphan foreign keys get an inferred member with null attributes. No fact is dropped or added.
    Rejected dimension rows are appended to ``DIMENSION_QUARANTINE`` as JSON.

    All tables are published atomically after the written data is validated. The repair is idempotent.
    """
    draft = warehouse.draft()
    draft.replace(MEMBER_ORIGINS, _compute_member_origins(star))
    missing_members = draft.read(MEMBER_ORIGINS).filter("origin != 'stored'")

    def repair_dimension(key: str, dim: DataFrame) -> DataFrame:
        new_members = missing_members.filter(col("column_name") == key).select(
            col("key").alias(key)
        )
        deduplicated = deduplicate_by_frequency(
            dim.filter(col(key) != UNKNOWN_ID), [key]
        )
        draft.replace(_TABLE_OF_KEY[key], union_all([deduplicated, new_members]))
        rejected = dim.exceptAll(draft.read(_TABLE_OF_KEY[key]).select(*dim.columns))
        return rejected.selectExpr(
            f"'{key}' AS column_name", f"{key} AS key", "to_json(struct(*)) AS row"
        )

    draft.replace(
        WAREHOUSE_NAMES.facts, star.facts.fillna(UNKNOWN_ID, list(_TABLE_OF_KEY))
    )
    rejected = run_together(
        draft.spark,
        [partial(repair_dimension, key, dim) for key, dim in _read_dimensions(star)],
    )
    draft.append(DIMENSION_QUARANTINE, union_all(rejected))
    if (
        not _compute_star_key_usage(Star(draft))
        .filter("if(key IS NULL, facts > 0, members != 1)")
        .isEmpty()
    ):
        raise QualityFindings("The repaired star still has repeated keys or orphans")
    draft.publish()


def summarise_repaired_members(release: Release) -> DataFrame:
    """Return each dimension member with its ``origin``, pre-repair row count, fact count and revenue."""
    members = _compute_star_key_usage(Star(release)).join(
        release.read(MEMBER_ORIGINS), ["column_name", "key"]
    )
    return members.select(
        substring_index("column_name", "_", 1).alias("dimension"),
        col("key").alias("key_id"),
        "origin",
        "rows_before",
        col("facts").alias("lines"),
        cents_to_amount("sales_cents").alias("revenue"),
    )


def _read_dimensions(star: Star) -> Iterator[tuple[str, DataFrame]]:
    return (
        (key, star.source.read(table))
        for table, key in star.names.dimension_keys.items()
    )


def _compute_star_key_usage(star: Star) -> DataFrame:
    return compute_key_usage(
        star.facts,
        {key: dim.fillna({key: UNKNOWN_ID}) for key, dim in _read_dimensions(star)},
    )


def _compute_member_origins(star: Star) -> DataFrame:
    members = (
        _compute_star_key_usage(star)
        .fillna({"key": UNKNOWN_ID})
        .groupBy("column_name", "key")
    )
    origin = (
        when(col("key") == UNKNOWN_ID, "unknown")
        .when(F.sum("members") > 0, "stored")
        .otherwise("inferred")
    )
    return members.agg(origin.alias("origin"), F.sum("members").alias("rows_before"))
