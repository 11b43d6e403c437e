"""Wu-Manber multi-pattern matching of equal-length patterns in a symbol sequence.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The last few symbols up to the cursor
form a block. A shift table gives how far the cursor can advance before a pattern could end there. When the shift
is zero, the patterns that end in the block are compared with the text.
"""

from typing import NamedTuple

import numpy as np

from starhaul.llm import blocks

_BLOCK_SYMBOLS = 3

# Each segment of this many symbols has its own cursor, and all cursors advance in one vectorized step.
_STRETCH = 64


class Matcher(NamedTuple):
    """Distinct patterns, one per row, with a shift table and pattern buckets indexed by block hash."""

    patterns: np.ndarray
    shifts: np.ndarray
    bucket_bounds: np.ndarray
    bucket_patterns: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> "Matcher":
        """Build the shift table and hash buckets for a matrix of patterns."""
        num_patterns, pattern_length = patterns.shape
        block_size = min(_BLOCK_SYMBOLS, pattern_length)
        table_size = 2 ** min(max(num_patterns.bit_length() + 4, 10), 22)
        shifts = np.full(
            table_size, min(pattern_length - block_size + 1, 255), np.uint8
        )
        pattern_ends = np.arange(1, num_patterns + 1) * pattern_length - 1
        for distance in reversed(range(shifts[0])):
            shifts[
                _block_hashes(
                    patterns.ravel(), pattern_ends - distance, block_size, table_size
                )
            ] = distance
        suffix_hashes = _block_hashes(
            patterns.ravel(), pattern_ends, block_size, table_size
        )
        bounds = blocks.lengths_to_offsets(
            np.bincount(suffix_hashes, minlength=table_size)
        )
        return cls(
            patterns,
            shifts,
            bounds.astype(np.int32),
            np.argsort(suffix_hashes).astype(np.int32),
        )

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        pattern_length = self.patterns.shape[1]
        cursors = np.arange(pattern_length - 1, len(symbols), _STRETCH)
        limits = np.minimum(cursors + _STRETCH, len(symbols))
        matches = [np.empty((2, 0), np.int64)]
        while len(cursors):
            hashes = _block_hashes(
                symbols, cursors, min(_BLOCK_SYMBOLS, pattern_length), len(self.shifts)
            )
            shifts = self.shifts[hashes]
            if not shifts.all():
                matches.append(
                    self._confirmed(
                        symbols,
                        cursors[shifts == 0] - pattern_length + 1,
                        hashes[shifts == 0],
                    )
                )
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _confirmed(
        self, symbols: np.ndarray, starts: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Verify each candidate start against the patterns in its bucket: by first symbol, then in full."""
        bucket_sizes = self.bucket_bounds[buckets + 1] - self.bucket_bounds[buckets]
        pattern_ids = self.bucket_patterns[
            blocks.concat_ranges(self.bucket_bounds[buckets], bucket_sizes)
        ]
        starts = np.repeat(starts, bucket_sizes)
        is_prefix_match = self.patterns[pattern_ids, 0] == symbols[starts]
        starts = starts[is_prefix_match]
        pattern_ids = pattern_ids[is_prefix_match]
        is_match = (
            self.patterns[pattern_ids]
            == symbols[starts[:, None] + np.arange(self.patterns.shape[1])]
        ).all(axis=1)
        return np.stack((starts[is_match], pattern_ids[is_match]))


def _block_hashes(
    symbols: np.ndarray, ends: np.ndarray, block_size: int, table_size: int
) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(block_size):
        hashes = (
            hashes + symbols[ends - offset].astype(np.uint64)
        ) * blocks.GOLDEN_RATIO_64
    return (hashes >> np.uint64(65 - table_size.bit_length())).view(np.int64)
