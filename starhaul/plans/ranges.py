"""Range partitioning by id, with balanced row counts regardless of the id distribution.

Each range is named by its lower bound, so the partition folder names fully describe the layout. Range count and size
both grow with the square root of the row count, which keeps the folder list short and a single change cheap.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, get, isnotnull, lit, split, when

# A table with n ranges targets n times this many rows per range.
_ROWS_PER_RANGE_FACTOR = 64
_MIN_ROWS = 1024

_LOWEST_ID = -(2**63)
_QUANTILES = 128


@dataclass(frozen=True)
class IdRanges:
    """Id range boundaries: the lower bound of every range except the first, which is unbounded below."""

    cuts: frozenset[int] = frozenset()

    @classmethod
    def of_folders(cls, folders: Iterable[str]) -> "IdRanges":
        """Parse range boundaries from partition folder names, ignoring the null partition."""
        partition_values = (folder.rpartition("=")[2] for folder in folders)
        return cls(
            frozenset(
                int(value) for value in partition_values if value.lstrip("-").isdigit()
            )
        )

    def range_of(self, column: str) -> Column:
        """Return the lower bound of each id's range using binary search, or null for a null id."""
        lower_bounds = sorted(self.cuts | {_LOWEST_ID})
        bounds_array = split(lit(",".join(map(str, lower_bounds))), ",").cast(
            "array<bigint>"
        )
        steps = lit(
            [2**power for power in reversed(range(len(lower_bounds).bit_length()))]
        )

        def advance_index(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step) <= col(column), index + step
            ).otherwise(index)

        return when(
            isnotnull(column), bounds_array[aggregate(steps, lit(0), advance_index)]
        )

    def split_for(self, ids: DataFrame) -> "IdRanges":
        """Return new ranges, splitting any where the single-column ``ids`` has at least twice the target row count."""
        (column,) = ids.columns
        quantiles = expr(
            f"approx_percentile({column}, array{tuple(n / _QUANTILES for n in range(_QUANTILES))})"
        )
        stats = (
            ids.dropna()
            .groupBy(self.range_of(column))
            .agg(F.count("*"), quantiles)
            .collect()
        )
        num_ranges = max(
            len(self.cuts),
            math.isqrt(sum(count for _, count, _ in stats) // _ROWS_PER_RANGE_FACTOR),
        )
        target_rows = max(num_ranges * _ROWS_PER_RANGE_FACTOR, _MIN_ROWS)
        bounds = set(self.cuts)
        for _, count, quantile_values in stats:
            num_splits = min(count // target_rows, _QUANTILES)
            bounds.update(
                quantile_values[i * _QUANTILES // num_splits]
                for i in range(1, num_splits)
            )
        new_ranges = IdRanges(frozenset(bounds))
        needs_resplit = bounds != self.cuts and any(
            count > 2 * target_rows * _QUANTILES for _, count, _ in stats
        )
        return new_ranges.split_for(ids) if needs_resplit else new_ranges
