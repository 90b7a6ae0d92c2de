"""Distributed design matrix for logistic regression, and the aggregations needed to fit it.

Vectors use the feature vector's order, with the intercept last. Every row belongs to a numbered fold, and each
fit specifies the folds it uses, so several fits can share one cache and one pass.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from creditloom.functions.arrays import to_matrix
from creditloom.models.blocks import Block, CachedBlocks, Sums
from creditloom.models.curvature import StructuredHessian
from creditloom.models.objective import log_losses, probability
from creditloom.models.training_set import TrainingSet
from creditloom.operators.encoding import INPUTS, Encoding

# Clip probabilities this far from 0 and 1 when evaluating a fold, so one confident error cannot make the loss infinite.
PROBABILITY_FLOOR = 1e-15

# Maximum number of categories in the dense Hessian block. This affects the training passes, not the fitted model.
MAX_PAIRED_CATEGORIES = 1000


class EvaluationPoint(NamedTuple):
    """Model weights to evaluate on the given folds, with defaults (positive rows) weighted by `positive_weight`."""

    weights: np.ndarray
    folds: Sequence[int]
    positive_weight: float


class Derivatives(NamedTuple):
    """Weighted row count, total log loss, gradient, Hessian and full Hessian intercept row at an evaluation point."""

    rows: float
    loss: float
    gradient: np.ndarray
    hessian: StructuredHessian
    intercept_row: np.ndarray


def select_dense_indices(
    encoding: Encoding, paired_categories: int = MAX_PAIRED_CATEGORIES
) -> np.ndarray:
    """Return the feature indices of the dense Hessian block.

    These cover each column's leading categories (at most `paired_categories` in total), the numeric features and
    the intercept.
    """
    sizes = np.array(encoding.sizes, int)
    max_per_column = (
        bisect_right(
            range(paired_categories + 1),
            paired_categories,
            key=lambda n: sizes.clip(max=n).sum(),
        )
        - 1
    )
    offsets = np.append(0, sizes.cumsum())
    category_indices = (
        offset + np.arange(min(size, max_per_column))
        for offset, size in zip(offsets, sizes, strict=False)
    )
    return np.concatenate(
        [*category_indices, offsets[-1] + np.arange(len(encoding.numeric) + 1)]
    )


class Design:
    """Context manager that caches a training set as design matrix blocks.

    `fold` is a SQL expression that assigns each row a fold index below `n_folds`.
    """

    def __init__(
        self,
        training: TrainingSet,
        fold: str = "0",
        n_folds: int = 1,
        paired_categories: int = MAX_PAIRED_CATEGORIES,
    ) -> None:
        self.n_folds = n_folds
        self.paired = select_dense_indices(training.encoding, paired_categories)
        layout = self._layout = _DesignLayout(
            training.encoding.sizes, len(training.encoding.numeric) + 1
        )
        self.width = layout.width
        dense_sizes = [
            int(((span.start <= self.paired) & (self.paired < span.stop)).sum())
            for span in layout.places
        ]
        self._paired_layout = _DesignLayout(
            dense_sizes, layout.width - layout.n_indicators
        )
        self.partly_paired_columns = [
            span
            for span, n_dense in zip(layout.places, dense_sizes, strict=True)
            if n_dense < span.stop - span.start
        ]
        training_df = training.rows.select(INPUTS, "label", F.expr(fold).alias("fold"))
        self._blocks = CachedBlocks(
            training_df, partial(layout.pack, dense_sizes), many_passes=False
        )

    def __enter__(self) -> Design:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.close()

    def counts(self, folds: Sequence[int] = (0,)) -> tuple[int, int]:
        """Return the row count and default count across the given folds."""
        positives, sums = self._sums
        return int(sums[list(folds), -1].sum()), int(positives[list(folds)].sum())

    def means(self, folds: Sequence[int] = (0,)) -> np.ndarray:
        """Return the mean of each feature across the given folds."""
        sums = self._sums[1][list(folds)].sum(axis=0)
        return sums / max(sums[-1], 1)

    def variances(self, folds: Sequence[int] = (0,)) -> np.ndarray:
        """Return the sample variance of each feature across the given folds."""
        mean = self.means(folds)
        between_fold_squares = sum(
            self.counts([fold])[0] * (self.means([fold]) - mean) ** 2 for fold in folds
        )
        return (self._squares[list(folds)].sum(axis=0) + between_fold_squares) / max(
            self.counts(folds)[0] - 1, 1
        )

    def losses(self, weights: Sequence[np.ndarray], folds: Sequence[int]) -> np.ndarray:
        """Compute the total log loss of each weight vector on its corresponding fold in one pass."""
        return self._blocks.total(partial(_sum_losses, self._layout, weights, folds))[0]

    def derivatives(self, points: Sequence[EvaluationPoint]) -> list[Derivatives]:
        """Compute the derivatives at all evaluation points in one pass."""
        sums = self._blocks.total(
            partial(_sum_derivatives, self._layout, self._paired_layout, points)
        )
        # A one-hot indicator equals its own square, so its diagonal entry equals its entry in the intercept row.
        return [
            Derivatives(
                row_count,
                loss,
                gradient,
                self.diagonal(intercept_row)._replace(
                    dense=np.triu(upper) + np.triu(upper, 1).T
                ),
                intercept_row,
            )
            for row_count, loss, gradient, upper, intercept_row in zip(
                *sums, strict=True
            )
        ]

    def hessian_times(self, point: EvaluationPoint, vector: np.ndarray) -> np.ndarray:
        """Compute the full Hessian-vector product at `point` in one pass."""
        return self._blocks.total(
            partial(_sum_hessian_vector_products, self._layout, point, vector)
        )[0]

    def number_cells(self, point: EvaluationPoint) -> np.ndarray:
        """Compute the Hessian columns for the numeric features and the intercept at `point` in one pass."""
        return self._blocks.total(
            partial(_sum_numeric_hessian_entries, self._layout, point)
        )[0]

    def diagonal(self, values: np.ndarray) -> StructuredHessian:
        """Build a diagonal matrix with the same structure as this design's Hessians."""
        return StructuredHessian.of_diagonal(self.paired, values)

    @cached_property
    def _sums(self) -> Sums:
        """The default count and feature sums for each fold."""
        return self._blocks.total(partial(_sum_inputs, self._layout, self.n_folds))

    @cached_property
    def _squares(self) -> np.ndarray:
        """The sum of squared deviations from the mean for each fold and feature.

        Numeric features use a second pass to avoid catastrophic cancellation.
        """
        means = np.array([self.means([fold]) for fold in range(self.n_folds)])
        numeric_offset = self._layout.n_indicators
        [numeric_squares] = self._blocks.total(
            partial(_sum_squares, means[:, numeric_offset:])
        )
        return np.hstack(
            [(self._sums[1] * (1 - means))[:, :numeric_offset], numeric_squares]
        )


class _DesignLayout:
    """Matrix products with a block's design matrix X, which stores category indices instead of one-hot indicators.

    The index after a column's last category represents unseen categories and has no position in the feature vector.
    A block accesses only the positions of the categories it contains, so its cost does not grow with vocabulary size.
    """

    def __init__(self, sizes: Sequence[int], n_numeric: int) -> None:
        self.sizes, self.n_indicators = sizes, sum(sizes)
        self.places = [
            slice(end - size, end)
            for size, end in zip(sizes, accumulate(sizes), strict=True)
        ]
        self.width = self.n_indicators + n_numeric

    def pack(
        self, dense_sizes: Sequence[int], batch: pa.RecordBatch
    ) -> Iterator[Block]:
        """Yield one block per fold in the batch. The last column of `numbers` is a constant 1 for the intercept.

        `places` lists the feature positions the block uses, and `cells` indexes into it, with `len(places)` marking an
        unseen category. `indexes` follows the `dense_sizes` layout, which treats all other categories as unseen.
        Infinite values are treated as missing because no finite weight can fit them. All matrices are stored in
        columnar order, which compresses best.
        """
        inputs = np.nan_to_num(to_matrix(batch[INPUTS]), posinf=0, neginf=0)
        labels = batch["label"].to_numpy()
        fold_ids = batch["fold"].to_numpy()
        sizes = np.array(self.sizes, np.int64)
        index_type = np.min_scalar_type(max(dense_sizes, default=0))
        for fold in np.unique(fold_ids):
            fold_inputs = inputs[fold_ids == fold]
            indexes = fold_inputs[:, : len(sizes)].astype(np.int64)
            positions = np.where(
                indexes < sizes, sizes.cumsum() - sizes + indexes, self.n_indicators
            )
            unique_positions, local_indices = np.unique(positions, return_inverse=True)
            yield {
                "places": unique_positions[unique_positions < self.n_indicators],
                "cells": local_indices.reshape(indexes.shape).T.astype(
                    np.min_scalar_type(len(unique_positions)), order="C"
                ),
                "indexes": np.minimum(indexes, dense_sizes).T.astype(
                    index_type, order="C"
                ),
                "numbers": np.asfortranarray(
                    np.column_stack(
                        [fold_inputs[:, len(sizes) :], np.ones(len(fold_inputs))]
                    )
                ),
                "label": labels[fold_ids == fold],
                "fold": fold,
            }

    def margins(self, block: Block, weights: np.ndarray) -> np.ndarray:
        """Compute the margins X w."""
        margins = block["numbers"] @ weights[self.n_indicators :]
        local_weights = np.append(weights[block["places"]], 0)
        for local_indices in block["cells"]:
            margins += local_weights.take(local_indices)
        return margins

    def add_column_sums(
        self, sums: np.ndarray, block: Block, row_weights: np.ndarray
    ) -> None:
        """Add X' v to `sums` in place, where v is `row_weights`."""
        positions = block["places"]
        local_indices = block["cells"]
        sums[positions] += np.bincount(
            local_indices.ravel(),
            np.tile(row_weights, len(local_indices)),
            len(positions) + 1,
        )[:-1]
        sums[self.n_indicators :] += row_weights @ block["numbers"]

    def indicators(self, block: Block) -> np.ndarray:
        """Return the one-hot columns of X, transposed to one row per indicator."""
        indicators = np.empty((self.n_indicators, len(block["label"])))
        for span, size, index in self._categoricals(block):
            indicators[span] = np.arange(size)[:, None] == index
        return indicators

    def add_products(
        self,
        upper: np.ndarray,
        block: Block,
        indicators: np.ndarray,
        row_weights: np.ndarray,
    ) -> None:
        """Add X' diag(v) X to the upper triangle of `upper` in place, where v is `row_weights`."""
        offset = self.n_indicators
        numeric = block["numbers"]
        weighted = numeric * row_weights[:, None]
        upper[offset:, offset:] += numeric.T @ weighted
        cross_block = indicators @ weighted
        upper[:offset, offset:] += cross_block
        upper[range(offset), range(offset)] += cross_block[:, -1]
        # The block for a pair of categorical columns is a weighted contingency table.
        for (rows, height, row_index), (columns, width, column_index) in combinations(
            self._categoricals(block), 2
        ):
            counts = np.bincount(
                row_index * (width + 1) + column_index,
                row_weights,
                (height + 1) * (width + 1),
            )
            upper[rows, columns] += counts.reshape(height + 1, width + 1)[
                :height, :width
            ]

    def _categoricals(self, block: Block) -> Iterator[tuple[slice, int, np.ndarray]]:
        return zip(
            self.places, self.sizes, block["indexes"].astype(np.int32), strict=True
        )


def _sum_inputs(layout: _DesignLayout, n_folds: int, blocks: Iterator[Block]) -> Sums:
    positives = np.zeros(n_folds)
    sums = np.zeros((n_folds, layout.width))
    for block in blocks:
        positives[block["fold"]] += block["label"].sum()
        layout.add_column_sums(sums[block["fold"]], block, np.ones(len(block["label"])))
    return [positives, sums]


def _sum_squares(means: np.ndarray, blocks: Iterator[Block]) -> Sums:
    squares = np.zeros_like(means)
    for block in blocks:
        squares[block["fold"]] += ((block["numbers"] - means[block["fold"]]) ** 2).sum(
            axis=0
        )
    return [squares]


def _sum_losses(
    layout: _DesignLayout,
    weights: Sequence[np.ndarray],
    folds: Sequence[int],
    blocks: Iterator[Block],
) -> Sums:
    losses = np.zeros(len(folds))
    max_margin = np.log((1 - PROBABILITY_FLOOR) / PROBABILITY_FLOOR)
    for block in blocks:
        for i in np.flatnonzero(np.equal(folds, block["fold"])):
            margins = layout.margins(block, weights[i]).clip(-max_margin, max_margin)
            losses[i] += log_losses(margins, block["label"]).sum()
    return [losses]


def _sum_derivatives(
    layout: _DesignLayout,
    dense_layout: _DesignLayout,
    points: Sequence[EvaluationPoint],
    blocks: Iterator[Block],
) -> Sums:
    shapes = (
        (),
        (),
        (layout.width,),
        (dense_layout.width, dense_layout.width),
        (layout.width,),
    )
    row_counts, losses, gradients, upper, intercept_rows = (
        np.zeros((len(points), *shape)) for shape in shapes
    )
    for block in blocks:
        labels = block["label"]
        indicators = dense_layout.indicators(block)
        for i, point in enumerate(points):
            if block["fold"] not in point.folds:
                continue
            margins = layout.margins(block, point.weights)
            row_weights = np.where(labels == 1, point.positive_weight, 1)
            p = probability(margins)
            row_counts[i] += row_weights.sum()
            losses[i] += row_weights @ log_losses(margins, labels)
            layout.add_column_sums(gradients[i], block, row_weights * (p - labels))
            layout.add_column_sums(intercept_rows[i], block, row_weights * p * (1 - p))
            dense_layout.add_products(
                upper[i], block, indicators, row_weights * p * (1 - p)
            )
    return [row_counts, losses, gradients, upper, intercept_rows]


def _sum_hessian_vector_products(
    layout: _DesignLayout,
    point: EvaluationPoint,
    vector: np.ndarray,
    blocks: Iterator[Block],
) -> Sums:
    product = np.zeros(layout.width)
    for block in blocks:
        if block["fold"] in point.folds:
            weighted_margins = _compute_hessian_weights(
                layout, point, block
            ) * layout.margins(block, vector)
            layout.add_column_sums(product, block, weighted_margins)
    return [product]


def _sum_numeric_hessian_entries(
    layout: _DesignLayout, point: EvaluationPoint, blocks: Iterator[Block]
) -> Sums:
    entries = np.zeros((layout.width - layout.n_indicators, layout.width))
    for block in blocks:
        if block["fold"] in point.folds:
            hessian_weights = _compute_hessian_weights(layout, point, block)
            for sums, feature_values in zip(entries, block["numbers"].T, strict=True):
                layout.add_column_sums(sums, block, hessian_weights * feature_values)
    return [entries.T]


def _compute_hessian_weights(
    layout: _DesignLayout, point: EvaluationPoint, block: Block
) -> np.ndarray:
    p = probability(layout.margins(block, point.weights))
    return np.where(block["label"] == 1, point.positive_weight, 1) * p * (1 - p)
