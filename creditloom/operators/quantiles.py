"""Order statistics for many columns at once, without a global sort or shuffle of the input rows.

Doubles are mapped to order-preserving integer keys and bucketed by their leading bits. The counts identify the bucket
containing each target rank, and only those buckets are split in the next pass. Counts, minima and maxima merge to the
same result in any order, so unlike a quantile sketch, the output does not depend on file layout or parallelism.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arrays import to_matrix

# The first pass keeps the sign, the exponent and 7 mantissa bits, so a bucket's relative width is under 1%.
_INITIAL_SHIFT = 45
# Later passes split a column's unresolved buckets into about 2 ** 13 sub-buckets in total, and at least 2 ** 4 each.
_BITS_PER_PASS, _BITS_PER_CELL = 13, 4


class _KeyRanges(NamedTuple):
    """Key ranges to count, in ascending order, each with the number of low bits to drop when bucketing."""

    low: np.ndarray
    high: np.ndarray
    shift: np.ndarray


_FULL_KEY_RANGE = _KeyRanges(
    np.array([-(2**63)]), np.array([2**63 - 1]), np.array([_INITIAL_SHIFT])
)


def values_at_ranks(
    vectors_df: DataFrame,
    ranks_fn: Callable[[int], np.ndarray],
    relative_error: float = 0.0,
) -> tuple[int, list[np.ndarray]]:
    """Return the row count n and, for each vector position, the values at the 0-based ranks `ranks_fn(n)`.

    `vectors_df` must have one column of equal-length double arrays with no nulls or NaNs. Results are exact by
    default. A positive `relative_error` saves passes by allowing a value's rank to be up to that fraction of n too low.
    """
    buckets = _count(vectors_df, None)
    n_rows = int(buckets[0][2].sum()) if buckets else 0
    while True:
        targets = {
            pos: np.searchsorted(counts.cumsum(), ranks_fn(n_rows), "right")
            for pos, (_, _, counts) in buckets.items()
        }
        split_ranges = {}
        for position, (low, high, counts) in buckets.items():
            to_split = np.intersect1d(
                targets[position],
                np.flatnonzero((low < high) & (counts > relative_error * n_rows)),
            )
            if len(to_split):
                bits = max(
                    _BITS_PER_CELL, _BITS_PER_PASS - (len(to_split) - 1).bit_length()
                )
                shift = np.maximum(
                    np.frexp(high[to_split] - low[to_split])[1] - bits, 0
                )
                split_ranges[position] = _KeyRanges(
                    low[to_split], high[to_split], shift
                )
                buckets[position] = np.delete(buckets[position], to_split, axis=1)
        if not split_ranges:
            return n_rows, [
                _to_sortable_bits(buckets[pos][0][targets[pos]]).view(np.float64)
                for pos in sorted(buckets)
            ]
        for position, sub_buckets in _count(vectors_df, split_ranges).items():
            merged = np.hstack([buckets[position], sub_buckets])
            buckets[position] = merged[:, np.argsort(merged[0])]


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ (bits >> 63 & 2**63 - 1)


def _count(
    vectors_df: DataFrame, ranges: Mapping[int, _KeyRanges] | None
) -> dict[int, np.ndarray]:
    """Run one pass and return, for each position, the min key, max key and row count of its buckets, in key order."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = np.ascontiguousarray(to_matrix(batch[0]).T + 0.0).view(np.int64)
            target_ranges = ranges or dict.fromkeys(
                range(len(columns)), _FULL_KEY_RANGE
            )
            buckets = [
                _count_key_buckets(pos, _to_sortable_bits(columns[pos]), col_ranges)
                for pos, col_ranges in target_ranges.items()
            ]
            if buckets:
                yield pa.record_batch(
                    list(np.hstack(buckets)), ["position", "cell", "low", "high", "n"]
                )

    buckets_df = vectors_df.mapInArrow(
        count_partition,
        "position bigint, cell bigint, low bigint, high bigint, n bigint",
    )
    merged = (
        buckets_df.groupBy("position", "cell")
        .agg(F.min("low"), F.max("high"), F.sum("n"))
        .toArrow()
    )
    position, bucket_ids, *stats = (column.to_numpy() for column in merged.columns)
    order = np.lexsort([bucket_ids, position])
    unique_positions, starts = np.unique(position[order], return_index=True)
    return dict(
        zip(
            unique_positions.tolist(),
            np.split(np.array(stats)[:, order], starts[1:], axis=1),
            strict=False,
        )
    )


def _count_key_buckets(
    position: int, keys: np.ndarray, ranges: _KeyRanges
) -> np.ndarray:
    keys = np.sort(keys)
    range_idx = np.searchsorted(ranges.low, keys, "right") - 1
    in_range = (range_idx >= 0) & (keys <= ranges.high[range_idx])
    keys = keys[in_range]
    shift = ranges.shift[range_idx[in_range]]
    bucket_ids, starts, counts = np.unique(
        keys >> shift << shift, return_index=True, return_counts=True
    )
    return np.array(
        [
            np.full(len(bucket_ids), position),
            bucket_ids,
            keys[starts],
            keys[starts + counts - 1],
            counts,
        ],
        np.int64,
    )
