"""Deterministic, size-limited samples for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from starhaul.llm.frames import materialize, text_or_empty


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return a materialized ``(text, label)`` table of at most ``max_rows`` documents, sampled by ``doc_id`` hash.

    Labels other than 0 and 1 and labels with no matching document are dropped. An id with multiple texts or labels
    is deduplicated to one row, taking the maximum of each.
    """
    label = col(label_column).cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    joined = documents.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return materialize(
        joined.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
