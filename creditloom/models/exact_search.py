"""Exact best-split search over all values of all numeric columns, without sorting the rows.

Low-cardinality columns get one histogram bin per distinct value, so a single pass finds their best split.
High-cardinality columns use quantile buckets instead, and the pass computes an upper bound on the gain in each bucket.
Only buckets whose bound reaches the best gain are subdivided, in further passes over the same blocks,
until each subrange holds one value or is pruned. The result is exact, and aggregate sizes do not grow with the data.

The task that merges a pass's aggregates also searches them, so the driver receives only the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.constants import constant_array
from creditloom.models.blocks import Block, CachedBlocks, Sums
from creditloom.models.objective import MIN_GAIN, Objective
from creditloom.operators.cells import melt_zero_filled
from creditloom.operators.splits import TIE_TOLERANCE

# Returns each row's zero-based node index, each row's gradient and hessian as g + ih, and the block's total loss.
GradientFn = Callable[[Block], tuple[np.ndarray | int, np.ndarray, float]]

# Maximum number of subranges per value range in one refinement pass.
_REFINEMENT_PARTS = 1024


class GridLimits(NamedTuple):
    """Limits on total single-value bins, buckets per high-cardinality column, and bins per refinement pass."""

    exact_cells: int = 2**18
    buckets: int = 1024
    refined_cells: int = 2**16


class SplitCandidate(NamedTuple):
    """A split on the column at `position`, with its gain and the left child's g + ih sum."""

    position: int
    value: float | str
    gain: float
    left: complex

    @classmethod
    def of(cls, row: Row) -> SplitCandidate:
        """Build a candidate from a row returned by `select_best_splits`."""
        return cls(
            row.position, row.value, row.gain, complex(row.g_before, row.h_before)
        )


# Split candidates, indexed by node.
_CandidatesByNode = list[list[SplitCandidate]]


def winner(candidates: Sequence[SplitCandidate]) -> SplitCandidate | None:
    """Return the highest-gain split above `MIN_GAIN`, if any. Ties go to the earliest column, then the lowest value."""
    best_gain = max((split.gain for split in candidates), default=0)
    if best_gain <= MIN_GAIN:
        return None
    return min(
        (
            split
            for split in candidates
            if split.gain >= best_gain * (1 - TIE_TOLERANCE)
        ),
        key=lambda split: split[:2],
    )


@dataclass(frozen=True)
class HistogramGrid:
    """The lower edges of each column's histogram bins.

    Each bin holds a single value. In `bucketed` columns this applies only to the quantiles, which include every
    frequent value; the values between two consecutive quantiles share a bucket.
    """

    edges: Sequence[np.ndarray]
    bucketed: Sequence[int]
    limits: GridLimits

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], limits: GridLimits
    ) -> HistogramGrid:
        """Give exact bins to the columns with the lowest estimated cardinality, up to the limit, and bucket the rest."""
        approx_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64("value"))
        ).alias("n_values")
        cardinalities = (
            melt_zero_filled(df, columns)
            .groupBy("position")
            .agg(approx_distinct)
            .collect()
        )
        cardinalities.sort(key=lambda row: (row.n_values, row.position))
        n_exact = sum(
            n_bins <= limits.exact_cells
            for n_bins in accumulate(row.n_values for row in cardinalities)
        )
        exact, bucketed = (
            sorted(row.position for row in rows)
            for rows in (cardinalities[:n_exact], cardinalities[n_exact:])
        )

        edges = [np.zeros(1)] * len(columns)
        if exact:
            distinct_values = (
                melt_zero_filled(df, [columns[position] for position in exact])
                .distinct()
                .toArrow()
            )
            indices = distinct_values["position"].to_numpy()
            values = distinct_values["value"].to_numpy()
            for index, position in enumerate(exact):
                edges[position] = np.sort(values[indices == index])
        if bucketed:
            melted_df = melt_zero_filled(
                df, [columns[position] for position in bucketed]
            )
            probabilities = constant_array(
                np.linspace(0, 1, limits.buckets + 1).tolist(), "double"
            )
            approx_quantiles = F.array_distinct(
                F.percentile_approx("value", probabilities, limits.buckets)
            )
            for index, quantiles in (
                melted_df.groupBy("position").agg(approx_quantiles).collect()
            ):
                edges[bucketed[index]] = np.union1d(
                    quantiles, np.nextafter(quantiles[:-1], np.inf)
                )
        return cls(edges, bucketed, limits)

    def block(self, features: np.ndarray) -> Block:
        """Encode features as bin indices in `cells`, one row per column; bucketed columns also keep their raw `values`."""
        bins = np.empty(
            features.shape[::-1], np.min_scalar_type(max(map(len, self.edges)))
        )
        for position, edges in enumerate(self.edges):
            bins[position] = (
                np.searchsorted(edges, features[:, position], side="right") - 1
            )
        return {"cells": bins, "values": features.T[list(self.bucketed)]}

    def locate(self, position: int, value: float) -> tuple[str, int, float]:
        """Return the block key, row index and threshold used to test whether a column is below `value`."""
        if position in self.bucketed:
            return "values", self.bucketed.index(position), value
        return "cells", position, int(np.searchsorted(self.edges[position], value))

    def is_bucket(self, position: int) -> np.ndarray:
        """Return a mask of the column's bins that may hold multiple values."""
        edges = self.edges[position]
        is_multi_value = np.append(edges[1:] > np.nextafter(edges[:-1], np.inf), False)
        return is_multi_value & (position in self.bucketed)


class _ValueRange(NamedTuple):
    """A node's range `low` to `high` in one column, with the g + ih sum below it and an upper bound on its split gain."""

    bound: float
    position: int
    node: int
    low: float
    high: float
    before: complex


class LevelHistograms:
    """Gradient histograms for a set of nodes, built in one pass over binned blocks, and their best splits."""

    def __init__(
        self,
        grid: HistogramGrid,
        blocks: CachedBlocks,
        n_nodes: int,
        gradient_fn: GradientFn,
        objective: Objective,
    ) -> None:
        self.grid = grid
        self.blocks = blocks
        self.weigh = gradient_fn
        self.objective = objective
        bin_counts = [len(edges) for edges in grid.edges]
        aggregate = partial(
            _build_histograms, bin_counts, grid.bucketed, n_nodes, gradient_fn
        )
        search = partial(
            _search_histogram,
            bin_counts,
            {position: grid.is_bucket(position) for position in grid.bucketed},
            objective,
        )
        self.mean_loss, self.totals, self._cuts, self._buckets = blocks.total(
            aggregate, (), search
        )

    def best_cuts(self) -> list[SplitCandidate | None]:
        """Return the best split for each node. Values below the threshold go left."""
        edges = self.grid.edges
        candidates = [
            [
                split._replace(value=float(edges[split.position][split.value]))
                for split in splits
            ]
            for splits in self._cuts
        ]
        pending = [
            _ValueRange(
                bound,
                position,
                node,
                edges[position][bin_index],
                np.nextafter(edges[position][bin_index + 1], -np.inf),
                left_sum,
            )
            for bound, position, node, bin_index, left_sum in self._buckets
        ]
        batch_size = max(1, self.grid.limits.refined_cells // 16)
        while pending:
            pending.sort(key=lambda value_range: value_range.bound)
            candidates, pending[-batch_size:] = self._refine(
                pending[-batch_size:], candidates
            )
            thresholds = _compute_gain_thresholds(candidates)
            pending = [
                value_range
                for value_range in pending
                if value_range.bound >= thresholds[value_range.node]
            ]
        return list(map(winner, candidates))

    def _refine(
        self, stretches: list[_ValueRange], candidates: _CandidatesByNode
    ) -> tuple[_CandidatesByNode, list[_ValueRange]]:
        """Subdivide the ranges in one pass; return the updated candidates and the subranges that could beat them."""
        stretches = sorted(stretches, key=lambda value_range: value_range[1:4])
        n_subranges = min(
            _REFINEMENT_PARTS, max(2, self.grid.limits.refined_cells // len(stretches))
        )
        aggregate = partial(
            _build_subrange_histograms,
            stretches,
            n_subranges,
            self.grid.bucketed,
            self.weigh,
        )
        search = partial(
            _search_subranges, stretches, candidates, self.totals, self.objective
        )
        return self.blocks.total(aggregate, [np.minimum, np.maximum], search)


def _search_histogram(
    bin_counts: Sequence[int],
    bucket_masks: Mapping[int, np.ndarray],
    objective: Objective,
    figures: Sums,
) -> tuple[float, np.ndarray, _CandidatesByNode, list[tuple]]:
    """Return the mean loss, node totals, best splits and unpruned buckets from the output of `_build_histograms`.

    Splits and buckets hold a bin index instead of a value, which avoids shipping the grid's edges with every pass.
    """
    (n_rows, loss), histograms, *positive_histograms = figures
    # Indexed by column, then by node and bin. `positive_histograms` sum only the positive gradients.
    column_histograms = np.split(histograms, np.cumsum(bin_counts)[:-1], axis=1)
    totals = column_histograms[0].sum(axis=1)
    candidates: _CandidatesByNode = [[] for _ in totals]
    for position, sums in enumerate(column_histograms):
        is_single_value = ~bucket_masks.get(
            position, np.zeros(bin_counts[position], bool)
        )
        for node, splits in enumerate(candidates):
            [nonempty_bins] = np.nonzero(sums[node])
            left_sums, is_candidate = (
                _exclusive_cumsum(sums[node, nonempty_bins]),
                is_single_value[nonempty_bins],
            )
            splits += _find_best_split(
                objective,
                totals[node],
                position,
                nonempty_bins[is_candidate],
                left_sums[is_candidate],
            )

    thresholds = _compute_gain_thresholds(candidates)
    buckets = []
    for position, positive_sums in zip(bucket_masks, positive_histograms, strict=True):
        sums, left_sums = column_histograms[position], _exclusive_cumsum(
            column_histograms[position]
        )
        bounds = _compute_gain_bounds(
            objective, totals[:, None], left_sums, sums, positive_sums
        )
        indices = np.argwhere(
            (bounds >= thresholds[:, None]) & bucket_masks[position] & (sums != 0)
        ).tolist()
        buckets += [
            (
                bounds.item(node, bin_index),
                position,
                node,
                bin_index,
                left_sums.item(node, bin_index),
            )
            for node, bin_index in indices
        ]
    return loss / max(n_rows, 1), totals, _keep_best_candidates(candidates), buckets


def _search_subranges(
    stretches: Sequence[_ValueRange],
    earlier: _CandidatesByNode,
    totals: np.ndarray,
    objective: Objective,
    figures: Sums,
) -> tuple[_CandidatesByNode, list[_ValueRange]]:
    """Return the best splits, including `earlier` ones, and the unpruned subranges from `_build_subrange_histograms`."""
    candidates, subranges = [list(splits) for splits in earlier], []
    for value_range, *bin_stats in zip(stretches, *figures, strict=True):
        lows, highs, sums, positive_sums = (
            stat[bin_stats[0] <= bin_stats[1]] for stat in bin_stats
        )
        _, position, node, *_, left_sums = value_range
        left_sums = left_sums + _exclusive_cumsum(sums)
        best_splits = _find_best_split(
            objective, totals[node], position, lows, left_sums
        )
        candidates[node] += best_splits
        bounds = _compute_gain_bounds(
            objective, totals[node], left_sums, sums, positive_sums
        )
        needs_refinement = (lows < highs) & (
            bounds
            >= max((split.gain for split in best_splits), default=0)
            * (1 - TIE_TOLERANCE)
        )
        unpruned = zip(
            *(
                stat[needs_refinement].tolist()
                for stat in (bounds, lows, highs, left_sums)
            ),
            strict=True,
        )
        subranges += [
            _ValueRange(bound, position, node, *rest) for bound, *rest in unpruned
        ]
    thresholds = _compute_gain_thresholds(candidates)
    return _keep_best_candidates(candidates), [
        value_range
        for value_range in subranges
        if value_range.bound >= thresholds[value_range.node]
    ]


def _compute_gain_thresholds(candidates: _CandidatesByNode) -> np.ndarray:
    """Return, for each node, the gain below which a split can be pruned."""
    return np.array(
        [max([MIN_GAIN, *(split.gain for split in splits)]) for splits in candidates]
    ) * (1 - TIE_TOLERANCE)


def _keep_best_candidates(candidates: _CandidatesByNode) -> _CandidatesByNode:
    """Keep each node's best split and any that tie with it."""
    return [
        [split for split in splits if split.gain >= threshold]
        for splits, threshold in zip(
            candidates, _compute_gain_thresholds(candidates), strict=True
        )
    ]


def _find_best_split(
    objective: Objective,
    total: complex,
    position: int,
    values: np.ndarray,
    left_sums: np.ndarray,
) -> list[SplitCandidate]:
    """Return the best split among the ascending `values` as a one-element list, or an empty list if there are none."""
    if not len(values):
        return []
    gain = objective.gain(left_sums, total)
    best_index = np.argmax(gain >= gain.max() - TIE_TOLERANCE * abs(gain.max()))
    return [
        SplitCandidate(
            position,
            values[best_index].item(),
            float(gain[best_index]),
            left_sums[best_index],
        )
    ]


def _compute_gain_bounds(
    objective: Objective,
    total: np.ndarray,
    left_sums: np.ndarray,
    sums: np.ndarray,
    positive_sums: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the gain of any split inside each bin.

    The gain is convex in the left-side sums, so within a bin its maximum is at a corner of their range.
    """
    corners = [
        left_sums + g + 1j * h
        for g in (positive_sums, sums.real - positive_sums)
        for h in (0, sums.imag)
    ]
    return np.max([objective.raw_gain(corner, total) for corner in corners], axis=0)


def _exclusive_cumsum(sums: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum along the last axis."""
    return sums.cumsum(axis=-1) - sums


def _build_histograms(
    bin_counts: Sequence[int],
    bucketed: Sequence[int],
    n_nodes: int,
    gradient_fn: GradientFn,
    blocks: Iterator[Block],
) -> Sums:
    totals, n_bins = np.zeros(2), sum(bin_counts)
    sums = np.zeros(n_nodes * n_bins, complex)
    positive_histograms = [
        np.zeros((n_nodes, bin_counts[position])) for position in bucketed
    ]
    for block in blocks:
        node, derivatives, loss = gradient_fn(block)
        node = np.asarray(node, np.intp)
        totals += len(derivatives), loss
        for offset, bins in zip(
            accumulate(bin_counts, initial=0), block["cells"], strict=False
        ):
            np.add.at(sums[offset:], node * n_bins + bins, derivatives)
        for positive_sums, position in zip(positive_histograms, bucketed, strict=True):
            bins = node * bin_counts[position] + block["cells"][position]
            np.add.at(positive_sums.reshape(-1), bins, np.maximum(derivatives.real, 0))
    return [totals, sums.reshape(n_nodes, n_bins), *positive_histograms]


def _build_subrange_histograms(
    stretches: Sequence[_ValueRange],
    parts: int,
    bucketed: Sequence[int],
    gradient_fn: GradientFn,
    blocks: Iterator[Block],
) -> Sums:
    """Divide each sorted range into equal subranges and return their min, max, g + ih sum and positive-gradient sum."""
    accumulators = [
        np.full(len(stretches) * parts, initial)
        for initial in (np.inf, -np.inf, 0j, 0.0)
    ]
    lows, highs = (
        _ranks(np.array([value_range[field] for value_range in stretches], float))
        for field in (3, 4)
    )
    widths = (highs - lows) // np.uint64(parts) + np.uint64(1)
    groups = [
        (key, list(group))
        for key, group in groupby(range(len(stretches)), lambda i: stretches[i][1:3])
    ]
    for block in blocks:
        nodes, derivatives, _ = gradient_fn(block)
        for (position, node), indices in groups:
            values = block["values"][bucketed.index(position)]
            first = indices[0]
            last = indices[-1]
            [rows] = np.nonzero(
                (nodes == node)
                & (values >= stretches[first].low)
                & (values <= stretches[last].high)
            )
            ranks = _ranks(values[rows])
            range_index = (
                first + np.searchsorted(lows[first : last + 1], ranks, side="right") - 1
            )
            in_range = ranks <= highs[range_index]
            rows = rows[in_range]
            ranks = ranks[in_range]
            range_index = range_index[in_range]
            bins = range_index * parts + (
                (ranks - lows[range_index]) // widths[range_index]
            ).astype(np.intp)
            updates = (
                values[rows],
                values[rows],
                derivatives[rows],
                np.maximum(derivatives[rows].real, 0),
            )
            for merge, acc, update in zip(
                (np.minimum, np.maximum, np.add, np.add),
                accumulators,
                updates,
                strict=True,
            ):
                merge.at(acc, bins, update)
    return [acc.reshape(len(stretches), parts) for acc in accumulators]


def _ranks(values: np.ndarray) -> np.ndarray:
    """Map doubles to order-preserving unsigned integers, so that any range can be divided evenly."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> 63, ~bits, bits | np.uint64(1 << 63))
