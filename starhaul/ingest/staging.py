"""Cast extract records to the staging schema and validate them."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from starhaul.functions.columns import all_not_null
from starhaul.functions.dates import parse_timestamp
from starhaul.functions.fields import finite_sql, strict_cast_sql
from starhaul.schema import (
    EXTRACT_HEADERS,
    STAGING_COLUMNS,
    STAGING_TYPES,
    WAREHOUSE_NAMES,
    staging_name,
)
from starhaul.sources.extracts import parse_archive, read_extract
from starhaul.sources.tables import TableStore, store_table
from starhaul.sources.warehouse import Warehouse

QUARANTINE_TABLE = "staging_quarantine"
REQUIRED_KEYS = ("order_id", "order_item_id", "customer_id", "product_card_id")

_LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
_NUMERIC_COLUMNS = tuple(
    name for name, dtype in STAGING_TYPES.items() if dtype != "string"
)


def rename_headers(raw_df: DataFrame) -> DataFrame:
    """Rename standard extract headers to their staging column names, leaving other columns unchanged."""
    return raw_df.toDF(
        *(
            staging_name(name) if name in EXTRACT_HEADERS else name
            for name in raw_df.columns
        )
    )


def to_staging(
    raw_df: DataFrame, keep: Sequence[str] = (), as_text: Collection[str] = ()
) -> DataFrame:
    """Cast raw string records to the staging schema, with the ``keep`` columns first.

    Empty fields are expected to be null already. A number that is invalid for its column's type becomes null, and
    the record is kept. Numeric columns in ``as_text`` remain strings, e.g. to preserve leading zeros in zip codes.
    """
    numeric_types = {
        name: STAGING_TYPES[name] for name in _NUMERIC_COLUMNS if name not in as_text
    }
    cast_exprs = {
        name: f"{strict_cast_sql(name, dtype)} AS {name}"
        for name, dtype in numeric_types.items()
    }
    finite_exprs = {
        name: f"{finite_sql(name)} AS {name}"
        for name, dtype in numeric_types.items()
        if dtype == "double"
    }
    df = rename_headers(raw_df)
    # A single projection would parse each double twice: once for the finiteness check and once for the value.
    for exprs in (cast_exprs, finite_exprs):
        df = df.selectExpr(*keep, *(exprs.get(name, name) for name in STAGING_COLUMNS))
    return df


def load_extract(
    source: str,
    store: TableStore,
    encoding: str = "UTF-8",
    as_text: Collection[str] = (),
) -> DataFrame:
    """Overwrite the staging table with the CSV files at ``source`` and return the stored table."""
    staging_df = to_staging(
        read_extract(store.spark, source, encoding), as_text=as_text
    )
    return store_table(store, WAREHOUSE_NAMES.staging, staging_df)


def validate_records(extract_lines: DataFrame) -> DataFrame:
    """Parse archived records into staging rows with lineage columns and ``reason``, the first failed check or null."""
    non_null_count = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in _NUMERIC_COLUMNS)
    )
    raw_df = rename_headers(parse_archive(extract_lines)).withColumn(
        "numbers_given", non_null_count
    )
    staging_df = to_staging(
        raw_df, keep=[*_LINEAGE_COLUMNS, "is_complete", "numbers_given"]
    )
    reason = (
        when(~col("is_complete"), "field_count")
        .when(non_null_count < col("numbers_given"), "bad_number")
        .when(~all_not_null(*REQUIRED_KEYS), "missing_key")
        .when(parse_timestamp("order_date").isNull(), "bad_date")
    )
    return staging_df.select(
        *_LINEAGE_COLUMNS, reason.alias("reason"), *STAGING_COLUMNS
    )


def load_with_quarantine(extract_lines: DataFrame, warehouse: Warehouse) -> None:
    """Write valid records to staging, and quarantine invalid ones with their raw text and rejection reason."""
    is_rejected = col("reason").isNotNull()
    draft = warehouse.draft()
    draft.split(
        validate_records(extract_lines).withColumn(
            "line_text", when(is_rejected, col("line_text"))
        ),
        when(is_rejected, QUARANTINE_TABLE).otherwise(WAREHOUSE_NAMES.staging),
        {
            WAREHOUSE_NAMES.staging: STAGING_COLUMNS,
            QUARANTINE_TABLE: [*_LINEAGE_COLUMNS, "reason"],
        },
    )
    draft.publish()
