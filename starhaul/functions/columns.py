"""Helpers for aliasing, sorting and stacking columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, isnotnull, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*alias_columns(fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct."""
    return inline(array(*structs))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark does not inline it into filters and lambdas."""
    return explode(array(expression))


def nulls_last_key(*columns: ColumnOrName) -> Column:
    """Build a sort key that orders rows by ``columns`` ascending, with nulls last.

    The key is a struct that exposes the original columns as ``value_0``, ``value_1`` and so on.
    """
    fields = {}
    for index, column in enumerate(map(as_column, columns)):
        fields[f"missing_{index}"] = column.isNull()
        fields[f"value_{index}"] = column
    return make_struct(**fields)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return reduce(operator.and_, map(isnotnull, columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def index_rows(spark: SparkSession, count: int, name: str) -> DataFrame:
    """Return one row per index from 0 to ``count - 1``. Union these in before grouping to preserve empty groups."""
    return spark.range(0, count, 1, 1).selectExpr(f"int(id) AS {name}")


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, usable in another DataFrame without a join."""
    return df.agg(aggregate).scalar()
