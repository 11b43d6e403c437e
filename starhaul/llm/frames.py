"""Helpers for joining results to documents and materializing an operator's intermediate tables."""

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from starhaul.session import new_work_folder, overridden

# Composite key that identifies a document in an operator's tables.
DOCUMENT_KEY = ("id", "variant")

# A step's shuffle files are no longer needed once its output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Scratch = Callable[[DataFrame], DataFrame]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(column(name).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct to ``df`` as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter reads one of its fields.
    """
    fields = inline(array(struct_col))
    return df.select(*_other_columns(df, df.select(fields).columns), fields)


def document_key(id_column: str, text_column: str, *context: Column) -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY`` columns.

    Rows that share an id are the same document only if their text and any ``context`` columns also match.
    A null id is replaced with a surrogate id above 2^62, derived from a hash of the text.
    """
    text = text_or_empty(text_column)
    surrogate_id = shiftrightunsigned(xxhash64(text), 2) + 2**62
    return [
        coalesce(column(id_column).cast("long"), surrogate_id).alias("id"),
        F.hash(text, *context).alias("variant"),
    ]


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    key: list[Column],
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``documents`` with ``results`` and add the struct fields returned by ``build_output``.

    ``build_output`` receives the matching row of ``results`` as a struct, or null if there is no match.
    ``results`` must have at most one row per ``DOCUMENT_KEY``, so that the join preserves the row count.
    """
    temp_name = f"found_{uuid.uuid4().hex}"
    result_col = col(temp_name)
    join_conditions = [
        key_col == result_col[field]
        for key_col, field in zip(key, DOCUMENT_KEY, strict=True)
    ]
    joined = documents.join(
        results.select(struct("*").alias(temp_name)), join_conditions, "left"
    )
    return with_struct_fields(joined, build_output(result_col)).drop(temp_name)


def select_documents_by_key(
    documents: DataFrame, keys_df: DataFrame, key: list[Column]
) -> DataFrame:
    """Return one row of ``documents`` for each ``DOCUMENT_KEY`` in ``keys_df``."""
    names = [f"{field}_{uuid.uuid4().hex}" for field in DOCUMENT_KEY]
    keyed = documents.withColumns(dict(zip(names, key, strict=True)))
    return (
        keyed.join(keys_df.select(*DOCUMENT_KEY).toDF(*names), names, "left_semi")
        .dropDuplicates(names)
        .drop(*names)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _write_and_reload(df, new_work_folder(df.sparkSession, "corpus"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a function like :func:`materialize` that writes to a temporary folder, which is deleted on exit."""
    folder = new_work_folder(spark, "scratch")
    try:
        with overridden(spark, _SHUFFLE_CLEANUP_CONF):
            yield lambda df: _write_and_reload(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` to the executors, including the definitions of any classes it uses from this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _other_columns(df: DataFrame, names: list[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]
