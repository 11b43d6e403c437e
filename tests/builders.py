"""Builders for small test tables. All names, addresses and amounts are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starhaul.schema import (
    DATA_FOLDER_NAMES,
    EXTRACT_HEADERS,
    STAGING_COLUMNS,
    TABLE_SCHEMAS,
)
from starhaul.sources.tables import Star

Rows = Sequence[Mapping[str, Any]]

HEADER = ",".join(EXTRACT_HEADERS)
FEED_START = datetime(2025, 1, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | Sequence]
) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    column_names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        column_names
    )
    assert not unknown_columns, f"No such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the schema of the named data folder table."""
    return make_df(spark, TABLE_SCHEMAS[name], rows)


def make_staging_df(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame with the ``staged_lines`` schema."""
    return table(spark, "staged_lines", rows)


def facts(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame with the ``stored_facts`` schema."""
    return table(spark, "stored_facts", rows)


def feed(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame with the ``line_changes`` schema."""
    return table(spark, "line_changes", rows)


def change(
    change_id: int, op: str, line: int, offset_minutes: float, **values: Any
) -> dict[str, Any]:
    """Build a change event ``offset_minutes`` after ``FEED_START``. Arrival time defaults to the event time."""
    event_time = FEED_START + timedelta(minutes=offset_minutes)
    return {
        "change_id": change_id,
        "op": op,
        "order_item_id": line,
        "changed_at": event_time,
        "arrived_at": event_time,
    } | values


class _InMemoryTables:
    def __init__(self, spark: SparkSession, tables: Mapping[str, Rows]) -> None:
        self.spark = spark
        self._tables = tables

    def read(self, name: str) -> DataFrame:
        return table(self.spark, name, self._tables.get(name, []))


def make_star(spark: SparkSession, **tables: Rows) -> Star:
    """Create an in-memory star schema. Omitted tables are empty."""
    return Star(_InMemoryTables(spark, tables), DATA_FOLDER_NAMES)


def write_data_folder(folder: Path, **tables: Rows) -> str:
    """Write the tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def csv_line(fields: Iterable[Any]) -> str:
    """Format fields as one CSV record, quoting where necessary."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_extract_line(**values: Any) -> str:
    """Build one extract record from values keyed by staging column name. Omitted fields are empty."""
    assert set(values) <= set(STAGING_COLUMNS)
    return csv_line(values.get(name) for name in STAGING_COLUMNS)


def make_extract_rows(files: Mapping[str, Sequence[str]]) -> list[dict[str, Any]]:
    """Build ``extract_lines`` rows from each file's lines, prepending the standard header."""
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate([HEADER, *file_lines], 1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(lines, 1)
    ]
