"""PII erasure for lapsed customers. Ids and amounts are retained, so reports are unaffected."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from starhaul.functions.columns import union_all
from starhaul.functions.dates import parse_date
from starhaul.operators.joins import LookupTable, lookup, prepare_lookup_table
from starhaul.schema import WAREHOUSE_NAMES
from starhaul.session import run_together
from starhaul.sources.warehouse import Release, Warehouse

CHANGE_LOG = "line_changes"
ERASURE_LOG = "erasure_log"

_LINE_PII_COLUMNS = (
    *("customer_fname", "customer_lname", "customer_email", "customer_password"),
    *("customer_street", "customer_city", "customer_zipcode", "latitude", "longitude"),
)

# PII columns by table name.
PII_COLUMNS = {
    WAREHOUSE_NAMES.staging: _LINE_PII_COLUMNS,
    CHANGE_LOG: _LINE_PII_COLUMNS,
    WAREHOUSE_NAMES.customers: ("first_name", "last_name", "city", "zipcode"),
}


class ErasureIncomplete(RuntimeError):
    """Raised when a written row still contains PII that should have been erased. Nothing is published."""


def erase_lapsed_customers(
    tables: Mapping[str, DataFrame], warehouse: Warehouse, cutoff: date
) -> None:
    """Write the tables in ``PII_COLUMNS`` with PII set to null for customers with no order since ``cutoff``.

    Rows with a null customer id are erased too. ``ERASURE_LOG`` records each erased id with its row count per table.
    All tables are published atomically after the written data is validated. The erasure is idempotent.
    Earlier releases retain the PII until the folders listed by :meth:`Warehouse.superseded` are deleted.
    """
    draft = warehouse.draft()
    draft.replace(ERASURE_LOG, _find_lapsed_customers(tables, cutoff))
    lapsed_ids = read_erased_ids(draft)

    def erase_pii(name: str) -> None:
        masked = {
            column: when(~col("erased"), col(column)) for column in PII_COLUMNS[name]
        }
        draft.replace(
            name,
            with_erased_flag(tables[name], lapsed_ids)
            .withColumns(masked)
            .select(*tables[name].columns),
        )
        if (
            not with_erased_flag(draft.read(name).filter(_has_pii(name)), lapsed_ids)
            .filter("erased")
            .isEmpty()
        ):
            raise ErasureIncomplete(f"{name} still holds details of erased customers")

    run_together(draft.spark, [partial(erase_pii, name) for name in PII_COLUMNS])
    draft.publish()


def read_erased_ids(release: Release) -> LookupTable:
    """Read the customer ids in a release's erasure log as a lookup table for :func:`with_erased_flag`."""
    return prepare_lookup_table(
        release.read(ERASURE_LOG).select("customer_id", lit(True).alias("erased"))
    )


def with_erased_flag(df: DataFrame, lapsed_ids: LookupTable) -> DataFrame:
    """Add an ``erased`` flag marking rows subject to erasure, even if they never contained PII."""
    return lookup(df, lapsed_ids, "customer_id").withColumn(
        "erased", coalesce("erased", isnull("customer_id"))
    )


def _find_lapsed_customers(tables: Mapping[str, DataFrame], cutoff: date) -> DataFrame:
    activity_dfs = []
    for name, df in tables.items():
        is_recent = (
            parse_date("order_date") >= cutoff
            if "order_date" in df.columns
            else lit(False)
        )
        activity_dfs.append(
            df.select(
                "customer_id", lit(True).alias(name), is_recent.alias("is_recent")
            )
        )
    counts = [count(name).alias(f"{name}_rows") for name in tables]
    customers = (
        union_all(activity_dfs)
        .groupBy("customer_id")
        .agg(*counts, count_if("is_recent").alias("recent"))
    )
    return customers.filter("customer_id IS NULL OR recent = 0").drop("recent")


def _has_pii(table: str) -> Column:
    return greatest(*map(isnotnull, PII_COLUMNS[table]))
