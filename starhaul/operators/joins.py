"""Equi-joins from a large, possibly skewed table to a table keyed by the join columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from starhaul.functions.columns import scalar_aggregate
from starhaul.session import checkpoint, estimated_bytes, shuffle_partitions, work_table

# Safety factor applied to Spark's size estimate to approximate a table's in-memory size.
ESTIMATE_MARGIN = 16

# Count keys by hash bucket so the aggregate stays small regardless of key cardinality.
KEY_BUCKETS = 2**16

# Salts are hash-partitioned, so one salt per task would give some tasks several and others none.
SALTS_PER_TASK = 8
MAX_SALTS = 8192

IDS_PER_BLOCK = 2**16
MAX_BLOCKS = 2**20


class LookupTable(NamedTuple):
    """A lookup table and whether it fits within the session's broadcast threshold."""

    rows: DataFrame
    is_small: bool


def lookup(
    df: DataFrame,
    table: DataFrame | LookupTable,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Return the same result as ``df.join(table, on, how)``, without sending a hot key to a single task.

    A table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, so ``df`` is not shuffled.
    Otherwise, an initial pass over ``df`` detects hot keys. These are salted in proportion to their
    frequency, and only their lookup rows are replicated for each salt. Pass a scan or a checkpoint as
    ``df`` to keep that pass cheap.

    Spark's skew join optimisation is not a substitute: it skips joins where the table comes directly from
    an aggregate on the join key, as a deduplicated dimension does.
    """
    return lookup_each(df, {on if isinstance(on, str) else tuple(on): table}, how)


def lookup_each(
    df: DataFrame,
    tables: Mapping[str | tuple[str, ...], DataFrame | LookupTable],
    how: str = "left",
) -> DataFrame:
    """Apply :func:`lookup` to several tables, keyed by their join columns, all of which must exist in ``df``.

    Hot keys are detected on the original ``df``, so earlier joins are not recomputed to prepare later ones.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps or filters its left side, so it cannot be a {how!r} join"
        )
    joined = df
    for on, table in tables.items():
        keys = [on] if isinstance(on, str) else list(on)
        lookup_df, can_broadcast = (
            table if isinstance(table, LookupTable) else prepare_lookup_table(table)
        )
        if can_broadcast:
            joined = joined.join(broadcast(lookup_df), keys, how)
        else:
            joined = _salted_join(
                joined, lookup_df, keys, how, _find_hot_buckets(df, keys)
            )
    return joined


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the single-column ``ids``, using a min/max filter to enable file skipping."""
    (key,) = ids.columns
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    in_range = df.filter(col(key).between(min_id, max_id))
    return lookup(in_range, ids.distinct(), key, "left_semi").select(*df.columns)


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` with the single-column ``ids``, shuffling as few rows as possible.

    Ids that change together are mostly recent and therefore clustered. If there are too many to
    broadcast, their block numbers (at most ``MAX_BLOCKS``) are broadcast instead.
    Rows in all other blocks bypass the shuffle.
    """
    (key,) = ids.columns
    ids, can_broadcast = prepare_lookup_table(ids.distinct())
    if can_broadcast:
        return df.join(broadcast(ids), key, "left_anti").select(*df.columns)
    block = expr(f"pmod({key} div {IDS_PER_BLOCK}, {MAX_BLOCKS})")
    blocks = broadcast(ids.select(block.alias("_block")).distinct())
    unaffected, candidates = (
        df.join(blocks, block == col("_block"), how)
        for how in ("left_anti", "left_semi")
    )
    return unaffected.unionByName(
        _salted_join(
            candidates, ids, [key], "left_anti", _find_hot_buckets(candidates, [key])
        )
    )


def prepare_lookup_table(table: DataFrame) -> LookupTable:
    """Determine whether a table can be broadcast. Reuse the result when several lookups share the table.

    Spark's estimate can be too low (it counts compressed bytes) or too high (it assumes filters and aggregates
    do not shrink their input). Unless it is far below the threshold, the table is materialised and measured.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    if threshold < 0:
        return LookupTable(table, False)
    if estimated_bytes(table) * ESTIMATE_MARGIN <= threshold:
        return LookupTable(table, True)
    df = work_table(table)
    varlen_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    ]
    varlen_bytes = sum(
        (zeroifnull(octet_length(col(name).cast("string"))) for name in varlen_cols),
        lit(0),
    )
    size_bytes = df.agg(zeroifnull(F.sum(varlen_bytes + 8 * len(df.columns)))).first()[
        0
    ]
    return LookupTable(df, size_bytes <= threshold)


def _key_bucket(keys: list[str]) -> Column:
    """Return the hash bucket of the keys, cast to strings so equal int and bigint values share a bucket."""
    return pmod(xxhash64(*(col(key).cast("string") for key in keys)), lit(KEY_BUCKETS))


def _find_hot_buckets(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the salt count of each bucket that needs multiple salts (fewer than ``MAX_SALTS`` buckets)."""
    total_salts = min(SALTS_PER_TASK * shuffle_partitions(df.sparkSession), MAX_SALTS)
    counts = df.groupBy(_key_bucket(keys).alias("_bucket")).count()
    num_salts = ceil(
        total_salts * col("count") / scalar_aggregate(counts, F.sum("count"))
    ).cast("int")
    return broadcast(
        checkpoint(
            counts.select("_bucket", num_salts.alias("_salts")).filter("_salts > 1")
        )
    )


def _salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, hot_buckets: DataFrame
) -> DataFrame:
    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(
            hot_buckets, _key_bucket(keys) == col("_bucket"), "left"
        ).select(*side.columns, salt.alias("_salt"))

    num_salts = coalesce("_salts", lit(1))
    # Hashing the partition id spreads even identical rows, while keeping salts deterministic across task retries.
    salted = add_salt(df, pmod(F.hash(spark_partition_id(), *df.columns), num_salts))
    replicated = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
