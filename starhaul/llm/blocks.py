"""Vectorised operations on texts stored in one contiguous byte array, avoiding per-word Python loops."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target block size, which limits task memory. A longer text is never split across blocks.
BLOCK_BYTES = 2**20

# By default Spark sends Arrow batches of up to 64 MB, and the JVM and Python each hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * BLOCK_BYTES

_LOWER_ASCII = bytes(range(256)).lower()
_NUM_CODE_POINTS = 0x110000
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

# 2^64 divided by the golden ratio: an odd multiplier that spreads its input over all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Texts(NamedTuple):
    """A batch of texts stored as a byte buffer and offsets. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array without copying."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.bounds, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower_ascii(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(_LOWER_ASCII), np.uint8),
            self.bounds,
        )

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and their byte offsets. The final offset is the total byte length."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return code_points, np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))

    def words(self, is_word_byte: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Return the words (runs of bytes flagged in the ``is_word_byte`` table) and per-text word offsets."""
        mask = is_word_byte.take(self.data)
        starts, ends = find_runs(mask, self.bounds)
        return Texts(
            self.data[mask], lengths_to_offsets(ends - starts)
        ), np.searchsorted(starts, self.bounds)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges of ``data`` into a new batch. Ranges may overlap."""
        return Texts(
            self.data.take(concat_ranges(starts, ends - starts)),
            lengths_to_offsets(ends - starts),
        )

    def eights(self) -> np.ndarray:
        """Return a zero-padded 8-byte window at every offset, including the end, as little-endian uint64 values."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each text."""
        windows = self.eights()
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        first_chunks = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(first_chunks + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        long_rows = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_rows] - 1) // 8
        rows = np.repeat(long_rows, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = windows[starts[rows] + offsets] & _LOW_BYTE_MASKS.take(
            lengths[rows] - offsets, mode="clip"
        )
        np.add.at(hashes, rows, mix64(mix64(tail_chunks) + offsets.astype(np.uint64)))
        return hashes


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [bool(regex.fullmatch(pattern, bytes([byte]))) for byte in range(256)]
    )


def character_classes(*patterns: str) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of its matching pattern, or 0 if none matches."""
    all_chars = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(_NUM_CODE_POINTS, np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", all_chars):
            classes[match.start() : match.end()] = class_id
    return classes


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of size ``length`` that is true at positions covered by at least one range."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Group sorted ranges into one list of ``(start, end)`` spans per text, relative to the start of that text."""
    span_offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[segment_ids(span_offsets)]
    return to_list_array(
        span_offsets,
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
    )


def block_slices(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most the size of their last row."""
    block_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def blockwise_udf(
    func: Callable[..., Sequence], schema: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` block by block and returns a struct with the DDL ``schema``.

    ``func`` receives the input columns as Arrow arrays and returns one array per field. The first column (texts or
    lists) determines the block boundaries. As a side effect, this caps the session's Arrow batch size at a few
    blocks, unless a limit is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        is_list = pa.types.is_list(columns[0].type)
        sizes = np.diff(
            flatten_lists(columns[0])[1] if is_list else Texts.of(columns[0]).bounds
        )
        blocks = []
        for row_slice in block_slices(sizes, block_bytes):
            results = func(*(column[row_slice] for column in columns))
            arrays = [
                to_arrow_array(result, field.type)
                for result, field in zip(results, arrow_type, strict=True)
            ]
            blocks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(blocks)

    return arrow_udf(process_batch, spark_type)


def to_arrow_array(
    values: pa.Array | np.ndarray | Sequence, dtype: pa.DataType
) -> pa.Array:
    """Convert ``values`` to an Arrow array of type ``dtype``."""
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
