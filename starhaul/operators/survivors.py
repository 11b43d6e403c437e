"""Deterministic deduplication by key.

Both strategies use aggregates, so each task reduces a hot key to one row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starhaul.functions.columns import alias_columns, nulls_last_key


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], prefer: Column | None = None
) -> DataFrame:
    """Keep the row with the smallest ``prefer`` per key, breaking ties by the other columns in order, nulls last."""
    value_cols = [name for name in df.columns if name not in keys]
    priority_cols = [] if prefer is None else [prefer]
    # The sort key contains every value column, so extracting them from it avoids shuffling them twice.
    min_per_key = df.groupBy(*keys).agg(
        F.min(nulls_last_key(*priority_cols, *value_cols)).alias("_rank")
    )
    fields = {
        name: f"_rank.value_{index}"
        for index, name in enumerate(value_cols, len(priority_cols))
    }
    return min_per_key.select(*keys, *alias_columns(fields))


def deduplicate_by_frequency(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the most frequent row per key, so that an occasional null or misspelling is not selected."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return deduplicate_by_min(row_counts, keys, prefer=-col("_copies")).drop("_copies")
