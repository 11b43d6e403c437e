"""Detect evaluation benchmark passages in documents using word-level Wu-Manber search."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    collect_set,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from starhaul.functions.columns import make_struct, union_all
from starhaul.llm import blocks
from starhaul.llm.blocks import Texts, blockwise_udf
from starhaul.llm.frames import (
    DOCUMENT_KEY,
    broadcast,
    document_key,
    scratch_tables,
    materialize,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)
from starhaul.llm.wu_manber import Matcher

_WORD_BYTES = blocks.byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MATCH_FIELDS = ("hit_words", "item_ids")


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    pass_bytes: int = 8 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Search each document for all n-grams of ``window_words`` words from ``benchmark`` (item_id, text).

    Adds ``n_words``, ``hit_words`` (the zero-based positions of all matched words) and ``item_ids`` (the matched
    items, as sorted strings). Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. An item shorter than ``window_words`` is treated as a single n-gram.

    The benchmark is split into chunks of about ``pass_bytes`` of text, each requiring one pass over the documents.
    If it fits in a single chunk, the documents are not shuffled.

    Null document and benchmark texts have no words. A null item id is reported as the empty string, and rows that
    share an item id count as one item. Documents with null or duplicate ids are searched normally.
    """
    if window_words < 1:
        raise ValueError("A window needs a word")
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty("text").alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()[0]
    num_passes = math.ceil((total_bytes or 1) / pass_bytes)
    key = document_key(id_column, text_column)
    text = text_or_empty(text_column)

    def broadcast_index(chunk_id: int) -> Broadcast:
        chunk = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == chunk_id
        )
        return broadcast(
            documents.sparkSession, _Index.of(chunk.toArrow(), window_words)
        )

    if num_passes == 1:
        return with_struct_fields(documents, _search_index(text, broadcast_index(0)))
    with scratch_tables(documents.sparkSession) as scratch:
        chunk_matches = []
        for index in map(broadcast_index, range(1, num_passes)):
            results = documents.select(*key, inline(array(_search_index(text, index))))
            chunk_matches.append(scratch(results.filter(is_contaminated())))
            index.destroy()
        agg_exprs = (flatten(collect_set(name)).alias(name) for name in _MATCH_FIELDS)
        prior_matches = materialize(
            union_all(chunk_matches).groupBy(*DOCUMENT_KEY).agg(*agg_exprs)
        )
    last_matches = _search_index(text, broadcast_index(0))
    return join_document_results(
        documents, prior_matches, key, lambda prior: _merge_matches(last_matches, prior)
    )


def is_contaminated() -> Column:
    """Return whether a row from :func:`find_benchmark_passages` contains a benchmark passage."""
    return size("hit_words") > 0


def _search_index(text: Column, index: Broadcast) -> Column:
    schema = "n_words long, hit_words array<long>, item_ids array<string>"
    return blockwise_udf(lambda texts: index.value.search(texts), schema)(text)


def _merge_matches(last: Column, prior: Column) -> Column:
    merged = {
        name: sort_array(array_union(last[name], coalesce(prior[name], array())))
        for name in _MATCH_FIELDS
    }
    return make_struct(n_words=last["n_words"], **merged)


class _NgramIndex(NamedTuple):
    """A matcher for the distinct n-grams of one length, and the items containing each n-gram."""

    matcher: Matcher
    items: pa.Array


class _Index(NamedTuple):
    """An index of dictionary-encoded benchmark items. Each n-gram length has its own tables and shift distances."""

    item_ids: pa.Array
    vocabulary: pa.Array
    by_length: dict[int, _NgramIndex]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Index":
        item_ids = items["item_id"].combine_chunks().unique().sort()
        item_indices = pc.index_in(items["item_id"], item_ids).to_numpy()
        words, offsets = (
            Texts.of(items["text"].combine_chunks()).lower_ascii().words(_WORD_BYTES)
        )
        symbols = words.to_arrow().dictionary_encode()
        lengths = np.minimum(np.diff(offsets), window_words)
        by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            counts = np.diff(offsets)[rows] - length + 1
            ngrams = symbols.indices.to_numpy()[
                blocks.concat_ranges(offsets[rows], counts)[:, None] + np.arange(length)
            ]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            postings = _distinct_values_by_key(
                pattern_ids.ravel(),
                np.repeat(item_indices[rows], counts),
                len(patterns),
            )
            by_length[length] = _NgramIndex(Matcher.of(patterns), postings)
        return cls(item_ids, symbols.dictionary, by_length)

    def search(self, texts: pa.Array) -> list:
        words, text_offsets = Texts.of(texts).lower_ascii().words(_WORD_BYTES)
        symbols = (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(symbols), bool)
        matches = [np.empty((2, 0), np.int64)]
        for length, ngram_index in self.by_length.items():
            starts, patterns = ngram_index.matcher.search(symbols)
            rows = np.searchsorted(text_offsets, starts, "right") - 1
            valid = starts + length <= text_offsets[rows + 1]
            is_hit |= blocks.coverage_mask(
                len(symbols), starts[valid], starts[valid] + length
            )
            patterns, row_offsets = blocks.flatten_lists(
                _distinct_values_by_key(rows[valid], patterns[valid], len(texts))
            )
            items, posting_offsets = blocks.flatten_lists(
                ngram_index.items.take(patterns)
            )
            matches.append(
                np.stack(
                    (blocks.segment_ids(posting_offsets[row_offsets]), items.to_numpy())
                )
            )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, text_offsets)
        items, item_offsets = blocks.flatten_lists(
            _distinct_values_by_key(*np.concatenate(matches, axis=1), len(texts))
        )
        hit_words = blocks.to_list_array(
            hit_offsets, hits - text_offsets[blocks.segment_ids(hit_offsets)]
        )
        return [
            np.diff(text_offsets),
            hit_words,
            blocks.to_list_array(item_offsets, self.item_ids.take(items)),
        ]


def _distinct_values_by_key(
    keys: np.ndarray, values: np.ndarray, num_keys: int
) -> pa.Array:
    """Return the distinct values for each key in ``range(num_keys)``, in ascending order."""
    keys, values = np.divmod(np.unique(keys.astype(np.int64) << 32 | values), 2**32)
    return blocks.to_list_array(np.searchsorted(keys, np.arange(num_keys + 1)), values)
