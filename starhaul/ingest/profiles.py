"""Data profiles of a raw extract, each computed in a single full scan."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, nullif

from starhaul.functions.columns import (
    index_rows,
    explode_structs,
    make_struct,
    union_all,
)
from starhaul.functions.dates import parse_date
from starhaul.functions.fields import NUMERIC_TYPES, narrowest_type_index
from starhaul.ingest.staging import rename_headers

log = logging.getLogger(__name__)

DATE_COLUMNS = ("order_date", "shipping_date")


def profile_schema(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each string column, and count its empty values."""
    cells = raw_df.selectExpr(
        "posexplode(array(*)) AS (index, text)", "true AS is_cell"
    )
    inferred_type = get(lit(list(NUMERIC_TYPES)), F.max(narrowest_type_index("text")))
    return (
        union_all(
            [cells, index_rows(raw_df.sparkSession, len(raw_df.columns), "index")]
        )
        .groupBy("index")
        .agg(
            (col("index") + 1).alias("position"),
            get(lit(raw_df.columns), "index").alias("column_name"),
            coalesce(inferred_type, lit("string")).alias("data_type"),
            count("is_cell").alias("row_count"),
            (count("is_cell") - count_if(col("text") != "")).alias("empty_count"),
        )
        .drop("index")
        .orderBy("position")
    )


def profile_dates(raw_df: DataFrame) -> DataFrame:
    """Return the parsed, unparseable and empty counts and the date range for the order and shipping dates."""
    date_strings = rename_headers(raw_df).select(
        *(nullif(name, lit("")).alias(name) for name in DATE_COLUMNS)
    )
    parsed = date_strings.withColumns(
        {f"{name}_day": parse_date(name) for name in DATE_COLUMNS}
    )
    summary = parsed.agg(*(_date_summary(name).alias(name) for name in DATE_COLUMNS))
    return summary.select(explode_structs(map(col, DATE_COLUMNS)))


def preview_dates(raw_df: DataFrame, num_rows: int = 5) -> None:
    """Log the first few raw order and shipping dates, untruncated, so their format can be inspected."""
    for order_date, shipping_date in (
        rename_headers(raw_df).select(*DATE_COLUMNS).take(num_rows)
    ):
        log.info("ordered %r, shipped %r", order_date, shipping_date)


def _date_summary(name: str) -> Column:
    parsed_col = f"{name}_day"
    return make_struct(
        column_name=lit(name),
        parsed=count(parsed_col),
        unparsed=count(name) - count(parsed_col),
        nulls=count("*") - count(name),
        min_date=F.min(parsed_col),
        max_date=F.max(parsed_col),
    )
