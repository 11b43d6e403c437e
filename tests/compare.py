"""Helpers for comparing Spark results with reference SQL queries."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from starhaul.definitions import sql_definition
from starhaul.schema import TABLE_SCHEMAS


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in a data folder and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    result: DataFrame, name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``result`` has the same columns and rows as the reference SQL query ``name``."""
    expected_columns, expected_rows = run_sql(data_dir, sql_definition(name))
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected_rows, ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
