"""Find pairs and groups of near-duplicate documents by the Jaccard similarity of their word shingles."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from starhaul.functions.columns import make_struct
from starhaul.llm import blocks
from starhaul.llm.blocks import Texts, blockwise_udf
from starhaul.llm.frames import (
    DOCUMENT_KEY,
    Scratch,
    column,
    document_key,
    select_documents_by_key,
    scratch_tables,
    materialize,
    text_or_empty,
)
from starhaul.llm.jaccard_join import cluster_similar_sets, find_similar_pairs

_WORD_BYTES = blocks.byte_class(rb"[^\x20\x09-\x0D]")

# Sketches are sized to include at least 1 / _SKETCH_STRIDE of the shingles that two similar sets must share.
_SKETCH_STRIDE = 8


class NearDuplicateLinks(NamedTuple):
    """Links between equivalence classes (documents with identical shingle sets), and each document's class."""

    pairs: DataFrame
    members: DataFrame


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_light_size: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning each input row's id, ``n_shingles``, ``component_id`` and ``component_size``.

    Each document is represented as a set of 64-bit hashes of its ``shingle_words``-word shingles, with A-Z
    lowercased. Two documents are linked if their Jaccard similarity is at least ``percent`` per cent, and
    ``component_id`` is the smallest id in the connected component. ``max_light_size`` overrides the join's
    cost-based size boundary.

    A text shorter than ``shingle_words`` is a single shingle. A null or blank text has no shingles or links. Rows
    with duplicate ids are each grouped by their own text, and null ids get a surrogate id above 2^62.
    """
    members = _assign_groups(
        documents, shingle_words, percent, max_light_size, id_column, text_column
    )
    return members.select(
        col("given_id").alias(id_column), "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group in :func:`near_duplicate_groups`."""
    representatives = _assign_groups(
        documents, shingle_words, percent, None, id_column, text_column
    ).filter("is_first")
    return select_documents_by_key(
        documents, representatives, document_key(id_column, text_column)
    )


def near_duplicate_links(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_light_size: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> NearDuplicateLinks:
    """Return all pairwise links underlying :func:`near_duplicate_groups`, with the same edge case handling.

    Documents with identical shingle sets form an equivalence class, identified by its smallest id, so exact
    duplicates never produce pairs. ``pairs`` has ``class_id``, ``other_class_id`` (>= ``class_id``), ``n_shared``
    (the number of shared shingles) and ``similarity``. ``members`` has one row per input row: its id,
    ``n_shingles``, ``class_id`` and ``n_links`` (the number of other rows linked to it). A null or blank text
    forms its own class and has no links.

    A group of n distinct, mutually similar texts has n * (n - 1) / 2 links, so use :func:`near_duplicate_groups`
    for deduplication.
    """
    with scratch_tables(documents.sparkSession) as scratch:
        sketches, sets = _build_sketches_and_sets(
            documents, shingle_words, percent, id_column, text_column, scratch
        )
        classes = scratch(_equivalence_classes(sketches))
        nodes = classes.select("node", struct("first.id", "size", "copies"))
        links = find_similar_pairs(sets, percent, max_light_size, scratch)
        links = scratch(
            links.join(nodes.toDF("high", "one"), "high").join(
                nodes.toDF("low", "other"), "low"
            )
        )
        pairs = links.select(
            least("one.id", "other.id").alias("class_id"),
            greatest("one.id", "other.id").alias("other_class_id"),
            col("overlap").cast("long").alias("n_shared"),
            expr("overlap / (one.size + other.size - overlap)").alias("similarity"),
        )
        members = _with_link_counts(
            sketches, classes, links, scratch
        ).withColumnRenamed("given_id", id_column)
        return NearDuplicateLinks(materialize(pairs), materialize(members))


def _assign_groups(
    documents: DataFrame,
    words: int,
    percent: int,
    max_light_size: int | None,
    id_column: str,
    text_column: str,
) -> DataFrame:
    with scratch_tables(documents.sparkSession) as scratch:
        sketches, sets = _build_sketches_and_sets(
            documents, words, percent, id_column, text_column, scratch
        )
        return materialize(
            _with_components(
                sketches,
                cluster_similar_sets(sets, percent, max_light_size, scratch),
                scratch,
            )
        )


def _build_sketches_and_sets(
    documents: DataFrame,
    words: int,
    percent: int,
    id_column: str,
    text_column: str,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return a sketch and node id for every row, and the full shingle sets of the near-duplicate candidates.

    Identical sets collapse to one node, so the join processes each group of exact duplicates only once.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("A shingle needs a word, and percent must be from 1 to 100")
    input_id = column(id_column).alias("given_id")
    texts = documents.select(
        input_id,
        *document_key(id_column, text_column),
        text_or_empty(text_column).alias("text"),
    )
    schema = "size long, digest binary, max_unique long, sketch array<long>"
    sketch_udf = blockwise_udf(
        partial(_compute_sketches, words=words, percent=percent), schema
    )
    shingle_udf = blockwise_udf(
        lambda batch: [_sets_to_list_array(_shingle_sets(batch, words))],
        "elements array<long>",
    )
    sketched = texts.select(
        "given_id", *DOCUMENT_KEY, inline(array(sketch_udf("text")))
    )
    sketches = scratch(sketched.withColumn("node", monotonically_increasing_id()))
    candidates = texts.join(
        _candidate_sets(sketches), list(DOCUMENT_KEY)
    ).dropDuplicates(list(DOCUMENT_KEY))
    return sketches, scratch(
        candidates.select("node", shingle_udf("text")["elements"].alias("elements"))
    )


def _equivalence_classes(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set's node, size, ``first`` document and number of ``copies``."""
    min_columns = {"node": "node", "size": "size", "first": struct(*DOCUMENT_KEY)}
    by_set = sketches.filter("size > 0").groupBy("digest")
    return by_set.agg(
        *(F.min(value).alias(name) for name, value in min_columns.items()),
        count("*").alias("copies"),
    )


def _with_link_counts(
    sketches: DataFrame, classes: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count each row's links: the other members of its class plus all members of linked classes."""
    directed_links = array(
        make_struct(node="high", copies="other.copies"),
        make_struct(node="low", copies="one.copies"),
    )
    neighbor_counts = (
        links.select(inline(directed_links))
        .groupBy("node")
        .agg(F.sum("copies").alias("partners"))
    )
    counts = classes.join(neighbor_counts, "node", "left").withColumn(
        "links", expr("copies - 1 + nvl(partners, 0)")
    )
    linked_classes = scratch(
        counts.filter("links > 0").select("digest", "first", "links")
    )
    return sketches.join(linked_classes, "digest", "left").select(
        "given_id",
        col("size").alias("n_shingles"),
        coalesce("first.id", "id").alias("class_id"),
        zeroifnull("links").alias("n_links"),
    )


def _candidate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct set with enough sketch overlap to be a candidate. Few qualify in most corpora."""
    deduped = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), first("sketch").alias("of"))
    )
    # Append the node id as a sentinel shingle so that nodes with no unique shingles still appear in the counts.
    by_shingle = deduped.selectExpr(
        "node", "explode(array_append(of, node)) AS shingle"
    ).groupBy("shingle")
    unique = by_shingle.agg(
        count("*").alias("holders"), F.min("node").alias("node")
    ).filter("holders = 1")
    unique_counts = sketches.select("node", "max_unique", *DOCUMENT_KEY).join(
        unique.groupBy("node").count(), "node"
    )
    return unique_counts.filter("count - 1 <= max_unique").select("node", *DOCUMENT_KEY)


def _with_components(
    sketches: DataFrame, clusters: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign each row its component. Joins on a group read materialized tables so Spark can split skewed partitions."""
    doc_key = struct(*DOCUMENT_KEY)
    nodes = _equivalence_classes(sketches).drop("size").join(clusters, "node", "left")
    nodes = scratch(nodes.withColumn("cluster", coalesce("cluster", "node")))
    totals = nodes.groupBy("cluster").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("total")
    )
    groups = nodes.join(scratch(totals.filter("total > 1")), "cluster").select(
        "digest", "leader", "total"
    )
    representative = coalesce("leader", doc_key)
    return sketches.join(groups, "digest", "left").select(
        "given_id",
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        representative["id"].alias("component_id"),
        coalesce("total", lit(1)).alias("component_size"),
        (representative == doc_key).alias("is_first"),
    )


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    tokens, text_offsets = Texts.of(texts).lower_ascii().words(_WORD_BYTES)
    counts = np.diff(text_offsets)
    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    starts = blocks.lengths_to_offsets(counts + words)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[blocks.concat_ranges(starts[:-1], counts)] = tokens.hashes()
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(words):
        shingles = (
            shingles * blocks.GOLDEN_RATIO_64 + padded[offset : offset + len(shingles)]
        )
    shingles = blocks.mix64(shingles).view(np.int64)
    sizes = np.maximum(counts - words + 1, counts > 0)
    return [
        _deduplicate_sorted(shingles[start : start + size])
        for start, size in zip(starts[:-1], sizes, strict=True)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return blocks.to_list_array(
        blocks.lengths_to_offsets([len(shingles) for shingles in sets]),
        np.concatenate(sets),
    )


def _compute_sketches(texts: pa.Array, words: int, percent: int) -> list:
    """Compute each set's size, digest, ``max_unique`` and sketch (its smallest hashes).

    ``max_unique`` is the most sketch hashes that can be unique to a set that has a near duplicate. Such a set shares
    at least ``min_overlap`` shingles, so its first ``size - min_overlap + j`` hashes include the first ``j`` shared
    ones. The other set has at least ``min_overlap`` shingles, which gives a lower bound on the sketch overlap.
    """
    sets = _shingle_sets(texts, words)
    sizes = np.array([len(shingles) for shingles in sets])
    min_overlap = -(-sizes * percent // 100)
    other_min_overlap = -(-min_overlap * percent // 100)
    lengths = sizes - min_overlap - (-min_overlap // _SKETCH_STRIDE)
    min_sketch_overlap = -(-other_min_overlap // _SKETCH_STRIDE)
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    sketches = [
        shingles[:length] for shingles, length in zip(sets, lengths, strict=True)
    ]
    return [sizes, digests, lengths - min_sketch_overlap, _sets_to_list_array(sketches)]
