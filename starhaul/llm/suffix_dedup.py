"""Substring deduplication of long passages using longest previous factor (LPF) arrays.

In a suffix array, the longest earlier match of a suffix is with one of two neighbours: the nearest suffix before
it and the nearest after it that start earlier in the corpus (Crochemore and Ilie, "Computing Longest Previous
Factor in linear time and applications", 2008). A window is a duplicate if that match covers it.

The suffix array of a corpus does not fit on one machine, so it is built in shards. Each window is keyed by its
anchor (minimizer), the smallest hash among its fixed-length substrings. Identical windows have the same anchor
and land in the same shard. Adjacent windows usually share an anchor, so they are shuffled as a single snippet.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from starhaul.functions.columns import union_all
from starhaul.llm import blocks
from starhaul.llm.blocks import Texts, blockwise_udf
from starhaul.llm.frames import (
    DOCUMENT_KEY,
    Scratch,
    document_key,
    scratch_tables,
    materialize,
    text_or_empty,
    join_document_results,
)

# Hashing makes a dozen passes over a block, so the block should fit in the CPU cache.
_HASH_BATCH_BYTES = 2**16
_SORT_BATCH_BYTES = 2**16
_MAX_SNIPPET_WINDOWS = 2**12
_MIN_ANCHOR_BYTES = 8

# Each row is a byte range to remove if snippet is null, or otherwise a snippet that needs another pass.
_SHARD_RESULT_SCHEMA = "id long, variant int, start long, end long, snippet binary"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 2**18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings are matched
    against the original input and never span documents. Adds ``removed_spans`` (maximal removed byte ranges, end
    exclusive) and ``kept_bytes`` (the remaining UTF-8, which may contain partial characters at span boundaries).

    An anchor whose snippets exceed ``shard_bytes`` is salted across several tasks.

    Null text is treated as empty, and text shorter than ``min_bytes`` is kept. Null ids sort last. Different texts
    with the same id are ordered by hash; rows with the same id and text are one document and get the same result.
    """
    if min_bytes < _MIN_ANCHOR_BYTES or shard_bytes < 4 * min_bytes:
        raise ValueError(
            f"min_bytes must be at least {_MIN_ANCHOR_BYTES}, and shard_bytes four times that"
        )
    key = document_key(id_column, text_column)
    text = text_or_empty(text_column)
    with scratch_tables(documents.sparkSession) as scratch:
        duplicates = _find_duplicate_ranges(
            documents.select(*key, text.alias("text")), min_bytes, shard_bytes, scratch
        )
        removals = materialize(
            _collect_per_document(duplicates, struct("start", "end"), "spans")
        )
    remove_spans_udf = blockwise_udf(
        _remove_spans,
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary",
    )
    return join_document_results(
        documents, removals, key, lambda result: remove_spans_udf(text, result["spans"])
    )


def _find_duplicate_ranges(
    texts: DataFrame, window: int, shard_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the byte ranges of all windows that also occur earlier in the corpus.

    An anchor too frequent for one shard is salted across several. The first occurrence in a salted shard may still
    be a duplicate, so it is resharded by longer anchors. The longest anchor is the whole window, at which point
    each shard keeps only one occurrence per anchor.
    """
    anchor_lengths = chain(
        (max(window // 3, _MIN_ANCHOR_BYTES), max(3 * window // 4, _MIN_ANCHOR_BYTES)),
        repeat(window),
    )
    snippets = scratch(
        _find_candidate_snippets(texts, window, next(anchor_lengths), scratch)
    )
    duplicates = []
    for anchor_bytes in anchor_lengths:
        num_shards = ceil(F.sum(F.length("snippet")) / shard_bytes).alias("shards")
        frequent = scratch(
            snippets.groupBy("anchor").agg(num_shards).filter("shards > 1")
        )
        results = scratch(
            _shard_snippets(snippets, frequent).mapInArrow(
                partial(_find_duplicates_in_shards, window=window), _SHARD_RESULT_SCHEMA
            )
        )
        duplicates.append(results.filter("snippet IS NULL").drop("snippet"))
        if frequent.isEmpty():
            break
        unresolved = results.filter("snippet IS NOT NULL").withColumnRenamed(
            "snippet", "text"
        )
        snippets = scratch(
            _extract_snippets(
                unresolved,
                window,
                anchor_bytes,
                col("start"),
                lit(None).cast("array<int>"),
            )
        )
    return union_all(duplicates)


def _find_candidate_snippets(
    texts: DataFrame, window: int, anchor_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the snippets whose anchor occurs more than once. The rest are filtered out by hash and never shuffled."""
    schema = "anchors array<struct<anchor: long, occurrences: int>>"
    anchors_udf = blockwise_udf(
        partial(_build_anchor_lists, window=window, anchor_bytes=anchor_bytes),
        schema,
        _HASH_BATCH_BYTES,
    )
    anchors = texts.select(
        *DOCUMENT_KEY,
        posexplode(anchors_udf("text")["anchors"]).alias("number", "found"),
    )
    location_aggs = (F.min(name).alias(name) for name in (*DOCUMENT_KEY, "number"))
    anchor_counts = anchors.groupBy("found.anchor").agg(
        F.sum("found.occurrences").alias("occurrences"), *location_aggs
    )
    unique = scratch(
        _collect_per_document(
            anchor_counts.filter("occurrences = 1"), col("number"), "unique"
        )
    )
    return _extract_snippets(
        texts.join(unique, list(DOCUMENT_KEY), "left"),
        window,
        anchor_bytes,
        lit(0),
        col("unique"),
    )


def _extract_snippets(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    base_offset: Column,
    left_out: Column,
) -> DataFrame:
    schema = "snippets array<struct<anchor: long, offset: long, snippet: binary>>"
    snippets_udf = blockwise_udf(
        partial(_build_snippet_lists, window=window, anchor_bytes=anchor_bytes),
        schema,
        _HASH_BATCH_BYTES,
    )
    snippets = texts.select(
        *DOCUMENT_KEY,
        base_offset.alias("origin"),
        inline(snippets_udf("text", left_out)["snippets"]),
    )
    return snippets.selectExpr(
        *DOCUMENT_KEY, "origin + offset AS start", "anchor", "snippet"
    )


def _shard_snippets(snippets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Partition and sort snippets by shard, salting the ``frequent`` anchors.

    Both inputs are materialized, so Spark can broadcast the join or split its skewed partitions.
    """
    salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), col("shards"))
    sharded = snippets.join(frequent, "anchor", "left").select(
        xxhash64("anchor", salt).alias("shard"),
        isnotnull("shards").alias("is_salted"),
        *DOCUMENT_KEY,
        "start",
        "snippet",
    )
    return sharded.repartition("shard").sortWithinPartitions("shard")


def _collect_per_document(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Collect each document's values into a sorted array, whose size is bounded by the document's byte length."""
    return (
        df.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(value)).alias(name))
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor: first and last window start, anchor, and its occurrences in the run."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def _find_anchor_runs(texts: Texts, window: int, anchor_bytes: int) -> _AnchorRuns:
    starts = _window_starts(texts.bounds, window)
    if not len(starts):
        return _AnchorRuns(starts, starts, starts, starts)
    hashes = blocks.mix64(texts.eights().copy())
    for step in _doubling_steps(8, anchor_bytes):
        hashes = blocks.mix64(hashes[:-step]) + hashes[step:]
    # Pack the position into the low 32 bits so the minimum also gives the argmin, with ties going to the leftmost.
    position_mask = np.uint64(2**32 - 1)
    sliding_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - anchor_bytes + 1):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
    anchor_positions = (sliding_min.take(starts) & position_mask).view(np.int64)
    anchors = hashes.take(anchor_positions).view(np.int64)

    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    window_offsets = np.searchsorted(starts, texts.bounds)
    chunk_counts = -(-np.diff(window_offsets) // _MAX_SNIPPET_WINDOWS)
    is_run_start[
        np.repeat(window_offsets[:-1], chunk_counts)
        + _MAX_SNIPPET_WINDOWS * blocks.concat_ranges(0 * chunk_counts, chunk_counts)
    ] = True
    run_starts = np.flatnonzero(is_run_start)
    position_changes = np.flatnonzero(
        is_run_start | np.append(True, anchor_positions[1:] != anchor_positions[:-1])
    )
    run_bounds = np.append(run_starts, len(starts))
    return _AnchorRuns(
        starts[run_starts],
        starts[run_bounds[1:] - 1],
        anchors[run_starts],
        np.diff(np.searchsorted(position_changes, run_bounds)),
    )


def _window_starts(bounds: np.ndarray, window: int) -> np.ndarray:
    return blocks.concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0)
    )


def _doubling_steps(length: int, target: int) -> Iterator[int]:
    """Yield the increments that grow a range from ``length`` to ``target``, at most doubling it each time."""
    while length < target:
        yield min(length, target - length)
        length *= 2


def _build_anchor_lists(
    column: pa.Array, window: int, anchor_bytes: int
) -> list[pa.Array]:
    texts = Texts.of(column)
    runs = _find_anchor_runs(texts, window, anchor_bytes)
    anchors = pa.StructArray.from_arrays(
        [runs.anchor, runs.occurrences], ["anchor", "occurrences"]
    )
    return [blocks.to_list_array(np.searchsorted(runs.first, texts.bounds), anchors)]


def _build_snippet_lists(
    column: pa.Array, left_out: pa.Array, window: int, anchor_bytes: int
) -> list[pa.Array]:
    texts = Texts.of(column)
    runs = _find_anchor_runs(texts, window, anchor_bytes)
    local_indices, list_offsets = blocks.flatten_lists(left_out)
    excluded_runs = (
        np.searchsorted(runs.first, texts.bounds)[blocks.segment_ids(list_offsets)]
        + local_indices.to_numpy()
    )
    first, last, anchor, _ = (np.delete(values, excluded_runs) for values in runs)
    list_offsets = np.searchsorted(first, texts.bounds)
    fields = [
        anchor,
        first - texts.bounds[blocks.segment_ids(list_offsets)],
        texts.pieces(first, last + window).to_arrow(),
    ]
    return [
        blocks.to_list_array(
            list_offsets,
            pa.StructArray.from_arrays(fields, ["anchor", "offset", "snippet"]),
        )
    ]


def _find_duplicates_in_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows, processing a few complete shards at a time.

    The last chunk of each batch is buffered because its final shard may continue in the next batch.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        shard_ids = rows["shard"].to_numpy()
        shard_bounds = np.flatnonzero(
            np.concatenate(([True], shard_ids[1:] != shard_ids[:-1], [True]))
        )
        shard_sizes = np.diff(Texts.of(rows["snippet"]).bounds[shard_bounds])
        chunks = [
            rows[shard_bounds[chunk.start] : shard_bounds[chunk.stop]]
            for chunk in blocks.block_slices(shard_sizes, _SORT_BATCH_BYTES)
        ]
        pending = chunks[-1:]
        yield from (_find_duplicate_windows(chunk, window) for chunk in chunks[:-1])
    yield from (_find_duplicate_windows(chunk, window) for chunk in pending)


def _find_duplicate_windows(snippets: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the duplicate byte ranges in ``snippets``, plus the unresolved windows from salted shards."""
    snippets = _sort_and_deduplicate_snippets(snippets)
    texts = Texts.of(snippets["snippet"])
    starts = _window_starts(texts.bounds, window)
    window_offsets = np.searchsorted(starts, texts.bounds)
    snippet_ids = blocks.segment_ids(window_offsets)
    shift = snippets["start"].to_numpy() - texts.bounds[:-1]
    is_duplicate = longest_previous_factors(texts.data, starts, window) == window
    is_unresolved = (
        snippets["is_salted"].to_numpy(zero_copy_only=False)[snippet_ids]
        & ~is_duplicate
    )

    results = []
    for mask, include_text in ((is_duplicate, False), (is_unresolved, True)):
        run_starts, run_ends = blocks.find_runs(mask, window_offsets)
        row_indices, byte_starts, byte_ends = (
            snippet_ids[run_starts],
            starts[run_starts],
            starts[run_ends - 1] + window,
        )
        text = (
            texts.pieces(byte_starts, byte_ends).to_arrow()
            if include_text
            else pa.nulls(len(row_indices))
        )
        columns = {
            "start": byte_starts + shift[row_indices],
            "end": byte_ends + shift[row_indices],
            "snippet": text.cast(pa.binary()),
        }
        results.append(
            pa.record_batch(
                {name: snippets[name].take(row_indices) for name in DOCUMENT_KEY}
                | columns
            )
        )
    return pa.concat_batches(results)


def _sort_and_deduplicate_snippets(snippets: pa.RecordBatch) -> pa.RecordBatch:
    """Sort snippets by document and start offset, dropping duplicates caused by repeated input rows."""
    sort_keys = np.stack(
        [snippets[name].to_numpy() for name in (*DOCUMENT_KEY, "start")]
    )
    order = np.lexsort(sort_keys[::-1])
    is_new_key = np.append(True, np.diff(sort_keys[:, order]).any(axis=0))
    return snippets.take(order[is_new_key])


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """For each of the ascending ``starts``, the longest match, up to ``depth``, with the text at an earlier one."""
    suffixes = sliding_window_view(data, max_length)[starts]
    sort_keys = pa.Array.from_buffers(
        pa.binary(max_length), len(starts), [None, pa.py_buffer(suffixes)]
    )
    suffix_array = pc.sort_indices(sort_keys).to_numpy().astype(np.int32)
    suffixes = suffixes.take(suffix_array, axis=0)
    mismatches = np.ones((len(starts) - 1, max_length + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[:, :max_length])
    lcp = mismatches.argmax(axis=1).astype(np.int32)

    factors = np.empty(len(starts), np.int32)
    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous smaller suffix array entry.

    This is the minimum of ``lcp`` between the two. The search is vectorized over all suffixes, using binary lifting
    on sparse tables of range minima. A leading sentinel with position -1 and LCP 0 terminates every search.
    """
    min_start, min_lcp = np.insert(suffix_array, 0, -1), np.insert(lcp, 0, [0, 0])
    match_lengths = min_lcp[1:].copy()
    probe = np.arange(len(suffix_array))
    levels, jump = [], 1
    while jump <= len(suffix_array):
        levels.append((jump, min_start, min_lcp))
        min_start, min_lcp = (
            np.concatenate((table[:jump], np.minimum(table[jump:], table[:-jump])))
            for table in (min_start, min_lcp)
        )
        jump *= 2
    for jump, min_start, min_lcp in reversed(levels):
        active = np.flatnonzero(min_start.take(probe) > suffix_array)
        match_lengths[active] = np.minimum(
            match_lengths[active], min_lcp[probe[active]]
        )
        probe[active] -= jump
    return match_lengths


def _remove_spans(column: pa.Array, span_lists: pa.Array) -> list[pa.Array]:
    texts = Texts.of(column)
    spans, list_offsets = blocks.flatten_lists(span_lists)
    base_offsets = texts.bounds[blocks.segment_ids(list_offsets)]
    is_removed = blocks.coverage_mask(
        len(texts.data),
        *(base_offsets + spans.field(name).to_numpy() for name in ("start", "end")),
    )
    starts, ends = blocks.find_runs(is_removed, texts.bounds)
    cumulative_removed = blocks.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.bounds)
    ]
    deduplicated = Texts(texts.data[~is_removed], texts.bounds - cumulative_removed)
    return [blocks.to_span_lists(starts, ends, texts.bounds), deduplicated.to_arrow()]
