"""Isotonic calibration of scores to observed default rates, without reversing their rank order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ISOTONIC_BLOCK_SCHEMA = (
    "lowest double, highest double, n_rows bigint, n_default bigint"
)


class IsotonicBlock(NamedTuple):
    """A range of adjacent scores that share one calibrated value, their default rate."""

    lowest: float
    highest: float
    n_rows: int
    n_default: int


def fit_isotonic(
    scored_df: DataFrame, score_col: str, label_col: str
) -> list[IsotonicBlock]:
    """Fit a least-squares isotonic regression on the unbinned scores and return its blocks in ascending order.

    Each range partition runs the pool adjacent violators algorithm, and the driver runs it again on the results.
    Block rates within a partition are distinct fractions, so n rows yield at most about n ** (2 / 3) blocks.
    """
    score_counts = scored_df.dropna(subset=[score_col, label_col]).groupBy(
        F.col(score_col).alias("lowest")
    )
    score_counts = score_counts.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(label_col) == 1).alias("n_default"),
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        if blocks := _pool_adjacent_violators(
            IsotonicBlock(score, score, n_rows, n_default)
            for score, n_rows, n_default in rows
        ):
            yield pa.record_batch(
                list(zip(*blocks, strict=True)), IsotonicBlock._fields
            )

    blocks_df = (
        score_counts.repartitionByRange("lowest")
        .sortWithinPartitions("lowest")
        .mapInArrow(fit_partition, _ISOTONIC_BLOCK_SCHEMA)
    )
    return _pool_adjacent_violators(
        sorted(IsotonicBlock(*row) for row in blocks_df.collect())
    )


def calibrate_score(blocks: list[IsotonicBlock], score: Column) -> Column:
    """Calibrate `score` by linear interpolation between blocks, clamped at both ends. Return null if `blocks` is empty."""
    if not blocks:
        return F.lit(None).cast("double")
    boundaries = np.array(
        [boundary for block in blocks for boundary in (block.lowest, block.highest)]
    )
    rates = np.repeat([block.n_default / block.n_rows for block in blocks], 2)

    def interpolate(scores: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(scores.to_numpy(zero_copy_only=False), boundaries, rates),
            from_pandas=True,
        )

    return F.arrow_udf(interpolate, "double")(score)


def _pool_adjacent_violators(
    sorted_blocks: Iterable[IsotonicBlock],
) -> list[IsotonicBlock]:
    merged: list[IsotonicBlock] = []
    for block in sorted_blocks:
        while (
            merged
            and merged[-1].n_default * block.n_rows
            >= block.n_default * merged[-1].n_rows
        ):
            previous = merged.pop()
            block = IsotonicBlock(
                previous.lowest,
                block.highest,
                previous.n_rows + block.n_rows,
                previous.n_default + block.n_default,
            )
        merged.append(block)
    return merged
