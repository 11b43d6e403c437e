"""Hot key isolation, so that only skewed rows incur the cost of being spread across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starhaul.operators.joins import KEY_BUCKETS
from starhaul.session import shuffle_partitions

# A key shares its task with other keys, so it counts as hot above this fraction of the average rows per task.
HOT_SHARE_OF_TASK = 0.5

# High enough that cold keys do not add up to a hot bucket, and low enough to keep counting cheap.
BUCKETS_PER_TASK = 32


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(cold, hot)`` rows, where cold keys easily fit in a single shuffle task.

    All rows of a key, including a null key, go to the same side. Keys are counted in at most ``KEY_BUCKETS``
    hash buckets, so cold keys that collide with a hot key are treated as hot. The count and each output re-read
    ``df``, so pass a scan or a checkpoint. If there are no hot keys, the hot side reads no data.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    bucket = pmod(
        xxhash64(*keys), lit(min(BUCKETS_PER_TASK * num_partitions, KEY_BUCKETS))
    )
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    threshold = HOT_SHARE_OF_TASK * sum(bucket_counts.values()) / num_partitions
    is_hot = bucket.isin(
        [bucket_id for bucket_id, count in bucket_counts.items() if count > threshold]
    )
    return df.filter(~is_hot), df.filter(is_hot)
