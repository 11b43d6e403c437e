"""Byte-level byte-pair encoding (BPE) of a corpus, encoding each distinct word only once.

Texts are split into pre-tokens, called words here. One shuffle deduplicates the words, which are then encoded in
their shuffle partitions. Their token ids are joined back and ordered by position. Word frequencies are extremely
skewed, so the join is split in two: the most frequent words are broadcast, up to a size limit, and occurrences of
all other words are exploded with their positions and shuffled.
"""

import base64
import hashlib
import heapq
from collections.abc import Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    length,
    log2,
    posexplode,
    sort_array,
    struct,
)

from starhaul.llm import blocks
from starhaul.llm.blocks import Texts, blockwise_udf
from starhaul.llm.frames import (
    DOCUMENT_KEY,
    column,
    document_key,
    scratch_tables,
    materialize,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)

# The pre-tokenisation pattern used to build the public 50k rank files. ``split_words`` is its vectorised equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPLIT_CLASSES = (r"\p{White_Space}", r"\p{L}", r"\p{N}")
_WHITE_SPACE = 1
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Overhead per broadcast word on top of its bytes and token ids: a hash, a row index and two offsets.
_ENTRY_BYTES = 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file into a token-to-id mapping. Each line holds a base64-encoded token and its id."""
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def encode_texts(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    audit: bool = False,
    broadcast_bytes: int = 32 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` by BPE-encoding each match of ``SPLIT_PATTERN`` with ``ranks``, without special tokens.

    With ``audit``, the same tasks also add ``decoded`` (see :func:`decode_ids`) and ``ids_sha256``, the digest
    of the ids as little-endian 32-bit integers. ``broadcast_bytes`` caps the size of the broadcast word table and
    does not affect the result. The text column is shuffled only if it is selected downstream.

    Null and empty texts produce no tokens. Rows with a null or duplicate document id are encoded normally.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    sc = documents.sparkSession.sparkContext
    classes = sc.broadcast(blocks.character_classes(*SPLIT_CLASSES))
    key_columns = document_key(id_column, text_column)
    text = text_or_empty(text_column)
    texts = documents.select(*key_columns, text.alias("text"))
    with scratch_tables(documents.sparkSession) as save_scratch:
        vocabulary = save_scratch(
            _encode_vocabulary(texts, classes, sc.broadcast(dict(ranks)))
        )
        frequent = sc.broadcast(
            tuple(_build_frequent_word_table(vocabulary, broadcast_bytes))
        )
        index_udf = blockwise_udf(
            partial(_index_words, classes=classes, frequent=frequent),
            "numbers binary, rare array<binary>",
        )
        occurrences = texts.select(
            *DOCUMENT_KEY,
            posexplode(index_udf("text")["rare"]).alias("position", "word"),
        )
        by_document = (
            occurrences.join(vocabulary, "word")
            .repartition(*DOCUMENT_KEY)
            .groupBy(*DOCUMENT_KEY)
        )
        rare_df = materialize(
            by_document.agg(
                sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare")
            )
        )

    schema = (
        "token_ids array<int>, ids_sha256 string, decoded binary"
        if audit
        else "token_ids array<int>"
    )
    tokens = sc.broadcast(_token_table(ranks)) if audit else None
    assemble_udf = blockwise_udf(
        partial(_assemble_token_ids, frequent=frequent, tokens=tokens),
        schema,
        blocks.BLOCK_BYTES // 4,
    )
    index_col = col("token_ids")
    indexed_df = documents.withColumn(
        "token_ids", struct(*key_columns, index_udf(text)["numbers"].alias("numbers"))
    )
    join_keys = [index_col[name] for name in DOCUMENT_KEY]
    return join_document_results(
        indexed_df,
        rare_df,
        join_keys,
        lambda match: assemble_udf(index_col["numbers"], match["rare"]),
    )


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of each row's tokens, using a broadcast lookup to avoid a shuffle.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    tokens = df.sparkSession.sparkContext.broadcast(_token_table(ranks))
    return with_struct_fields(
        df,
        blockwise_udf(
            lambda ids: [_decode_id_lists(ids, tokens.value)], "decoded binary"
        )(column(ids_column)),
    )


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    if word in ranks:
        return [ranks[word]]
    get_rank, size = ranks.get, len(word)
    # Linked list of parts, indexed by start offset: each part's end (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start : ends[start]]] for start in range(size) if ends[start]]


def split_words(texts: Texts, classes: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Split texts into matches of ``SPLIT_PATTERN``, returning the words and per-text word offsets."""
    code_points, char_offsets = texts.characters()
    num_chars = len(code_points)
    class_ids = classes.take(code_points)
    is_text_boundary = np.zeros(num_chars + 3, bool)
    is_text_boundary[np.searchsorted(char_offsets, texts.bounds)] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[1:num_chars] |= class_ids[1:] != class_ids[:-1]

    # Split off the last character of a whitespace run. If it is a plain space, it becomes the next word's prefix.
    is_whitespace = class_ids == _WHITE_SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:num_chars]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:num_chars])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    byte_offsets = char_offsets[is_word_start[: num_chars + 1]]
    return Texts(texts.data, byte_offsets), np.searchsorted(byte_offsets, texts.bounds)


class _WordTable(NamedTuple):
    """Lookup table of encoded words, most frequent first, with a sorted hash-to-row index."""

    words: pa.Array
    ids: pa.Array
    hashes: np.ndarray
    rows: np.ndarray

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return the 1-based row index of each word, or 0 if it is not in the table."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int32)
        encoded = words.dictionary_encode()
        hashes = Texts.of(encoded.dictionary).hashes()
        order = np.argsort(hashes)
        rows = np.empty(len(order), np.int32)
        rows[order] = self.rows[np.searchsorted(self.hashes[:-1], hashes[order])]
        is_found = pc.equal(self.words.take(rows), encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
        return ((rows + 1) * is_found).take(encoded.indices.to_numpy())


def _encode_vocabulary(
    texts: DataFrame, classes: Broadcast, ranks: Broadcast
) -> DataFrame:
    """Return each distinct word with its count and token ids, pre-aggregating counts per block before the shuffle."""

    def count_words(batches):
        for batch in batches:
            for row_slice in blocks.block_slices(
                np.diff(Texts.of(batch["text"]).bounds), 2 * blocks.BLOCK_BYTES
            ):
                words, _ = split_words(
                    Texts.of(batch["text"][row_slice]), classes.value
                )
                distinct_words, counts = words.to_arrow().value_counts().flatten()
                yield pa.record_batch(
                    {"word": distinct_words.cast(pa.binary()), "count": counts}
                )

    counts_df = texts.select("text").mapInArrow(count_words, "word binary, count long")
    merge_udf = blockwise_udf(
        lambda words: [[merge_word(word, ranks.value) for word in words.to_pylist()]],
        "ids array<int>",
    )
    return (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", merge_udf("word")["ids"])
    )


def _build_frequent_word_table(vocabulary: DataFrame, budget_bytes: int) -> _WordTable:
    """Build a lookup table of the most frequent words that fit in ``budget_bytes``, excluding words seen only once."""
    repeated_df = vocabulary.filter("count > 1").withColumn(
        "level", floor(4 * log2("count"))
    )
    sizes_df = repeated_df.groupBy("level").agg(
        F.sum(length("word") + 4 * F.size("ids") + _ENTRY_BYTES)
    )
    cutoff_level = 0
    for level, size in sorted(sizes_df.collect(), reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            cutoff_level = level
            break
    table = (
        repeated_df.filter(col("level") > cutoff_level)
        .select("word", "ids", "level")
        .toArrow()
    )
    table = table.sort_by([("level", "descending")])
    words = table["word"].combine_chunks()
    ids = table["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    hashes = Texts.of(words).hashes()
    return _WordTable(words, ids, np.sort(hashes), np.argsort(hashes).astype(np.int32))


def _index_words(
    texts: pa.Array, classes: Broadcast, frequent: Broadcast
) -> list[pa.Array]:
    """Return each text's varint-packed indices into the frequent-word table, and its unmatched words in order.

    The packed indices are about a third of the size of the text.
    """
    words, word_offsets = split_words(Texts.of(texts), classes.value)
    word_indices = _WordTable(*frequent.value).numbers(words.to_arrow())
    packed = _pack_varints(word_indices)
    rare_positions = np.flatnonzero(word_indices == 0)
    rare_lists = blocks.to_list_array(
        np.searchsorted(rare_positions, word_offsets),
        words.to_arrow().take(rare_positions),
    )
    return [Texts(packed.data, packed.bounds[word_offsets]).to_arrow(), rare_lists]


def _pack_varints(values: np.ndarray) -> Texts:
    """Encode each value as a little-endian base-128 varint, with the high bit set on every byte except the first."""
    lengths = 1 + np.searchsorted([2**7, 2**14, 2**21, 2**28], values, "right")
    byte_positions = blocks.concat_ranges(0 * lengths, lengths)
    data = (
        np.repeat(values, lengths) >> 7 * byte_positions & 127
        | (byte_positions > 0) << 7
    )
    return Texts(data.astype(np.uint8), blocks.lengths_to_offsets(lengths))


def _unpack_varints(packed: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed varints into a flat array of values and per-text offsets into that array."""
    offsets = np.flatnonzero(np.append(packed.data < 128, True))
    shifted_bits = (packed.data & 127) << 7 * blocks.concat_ranges(
        0 * offsets[1:], np.diff(offsets)
    )
    return np.diff(blocks.lengths_to_offsets(shifted_bits)[offsets]), np.searchsorted(
        offsets, packed.bounds
    )


def _assemble_token_ids(
    packed: pa.Array,
    rare_lists: pa.Array,
    frequent: Broadcast,
    tokens: Broadcast | None,
) -> list:
    word_indices, word_offsets = _unpack_varints(Texts.of(packed))
    is_rare = word_indices == 0
    frequent_ids = _WordTable(*frequent.value).ids.take(word_indices[~is_rare] - 1)
    order = (
        np.where(is_rare, len(frequent_ids) + np.cumsum(is_rare), np.cumsum(~is_rare))
        - 1
    )
    ids, id_offsets = blocks.flatten_lists(
        pa.concat_arrays(
            [frequent_ids, rare_lists.flatten().cast(frequent_ids.type)]
        ).take(order)
    )
    id_lists = blocks.to_list_array(id_offsets[word_offsets], ids)
    if tokens is None:
        return [id_lists]
    ids_uint32 = ids.to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(ids_uint32[start:end]).hexdigest()
        for start, end in pairwise(id_offsets[word_offsets])
    ]
    return [id_lists, digests, _decode_id_lists(id_lists, tokens.value)]


def _token_table(ranks: Mapping[bytes, int]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": pa.array(ranks.values(), pa.int64()),
            "bytes": pa.array(ranks, pa.binary()),
        }
    )


def _decode_id_lists(id_lists: pa.Array, tokens: pa.RecordBatch) -> pa.Array:
    ids, offsets = blocks.flatten_lists(id_lists)
    token_bytes = tokens["bytes"].take(pc.index_in(ids.cast(pa.int64()), tokens["id"]))
    return pc.binary_join(blocks.to_list_array(offsets, token_bytes), b"")
