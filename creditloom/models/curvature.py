"""Hessian representations for logistic regression whose size grows linearly with the number of features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Eigenvalues of the standardised numeric block at or below this threshold are treated as zero.
_MIN_CURVATURE = 1e-10


class StructuredHessian(NamedTuple):
    """A symmetric matrix stored as a `dense` block at the `paired` indices and a diagonal, `single`, elsewhere.

    The dense block covers the numeric features, the intercept (last) and the frequent categories; `single` is 0 at
    those indices. Any remaining entries are represented implicitly by the matrix-vector product functions in `others`.
    """

    paired: np.ndarray
    dense: np.ndarray
    single: np.ndarray
    others: tuple[Callable[[np.ndarray], np.ndarray], ...] = ()

    @classmethod
    def of_diagonal(
        cls, dense_indices: np.ndarray, diagonal: np.ndarray
    ) -> StructuredHessian:
        """Build a diagonal matrix."""
        remaining_diagonal = diagonal.astype(float)
        remaining_diagonal[dense_indices] = 0
        return cls(dense_indices, np.diag(diagonal[dense_indices]), remaining_diagonal)

    @property
    def is_whole(self) -> bool:
        """Whether the dense block covers all features, so no entry is omitted."""
        return len(self.paired) == len(self.single)

    def diagonal(self) -> np.ndarray:
        """Return the diagonal across all features."""
        diagonal = self.single.copy()
        diagonal[self.paired] = np.diag(self.dense)
        return diagonal

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        product = self.single * vector
        product[self.paired] = self.dense @ vector[self.paired]
        return sum((matvec(vector) for matvec in self.others), product)

    def plus(self, other: StructuredHessian) -> StructuredHessian:
        """Return the sum of this matrix and `other`."""
        return StructuredHessian(
            self.paired,
            self.dense + other.dense,
            self.single + other.single,
            self.others + other.others,
        )


class FisherInformation(NamedTuple):
    """Summary of past training rows: `cells` holds the Hessian columns for the numeric features and the intercept.

    These also determine all entries within a categorical column. Categorical columns come first in the feature vector,
    with cardinalities `sizes`, and are assumed to be correlated with each other only through the numeric features. The
    same approximation applies at any feature count, so learning behaviour does not depend on the number of categories.
    """

    sizes: Sequence[int]
    cells: np.ndarray

    def plus(self, entries: np.ndarray) -> FisherInformation:
        """Return a copy with the Hessian entries of additional rows added."""
        return self._replace(cells=self.cells + entries)

    def scaled(self, factor: float) -> FisherInformation:
        """Return a copy with every row's weight multiplied by `factor`."""
        return self._replace(cells=factor * self.cells)

    def without(self, entries: np.ndarray) -> FisherInformation:
        """Return a copy with the Hessian entries of some rows subtracted, clipped to stay positive semidefinite."""
        _, factors = self.plus(-entries)._factors()
        return self._replace(cells=factors @ factors[sum(self.sizes) :].T)

    def curvature(self, dense_indices: np.ndarray) -> StructuredHessian:
        """Return the full matrix. `dense_indices` affects only how it is stored, not its values."""
        diagonal, factors = self._factors()
        explicit = StructuredHessian.of_diagonal(
            dense_indices, np.pad(diagonal, (0, len(factors) - len(diagonal)))
        )
        column_ids = np.searchsorted(
            list(accumulate(self.sizes)), dense_indices, "right"
        )
        is_same_column = (column_ids[:, None] == column_ids) & (
            column_ids < len(self.sizes)
        )
        explicit = explicit._replace(
            dense=np.where(
                is_same_column,
                explicit.dense,
                factors[dense_indices] @ factors[dense_indices].T,
            )
        )

        def residual_matvec(vector: np.ndarray) -> np.ndarray:
            product = factors @ (vector @ factors) - explicit.times(vector)
            for block in self._blocks():
                product[block] += diagonal[block] * vector[block] - factors[block] @ (
                    vector[block] @ factors[block]
                )
            return product

        return explicit._replace(others=(residual_matvec,))

    def _blocks(self) -> list[slice]:
        return [
            slice(*bounds) for bounds in pairwise(accumulate(self.sizes, initial=0))
        ]

    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the categorical diagonal and a factor F, where F F' gives all entries outside the per-column blocks."""
        cross_block, numeric_block = np.split(self.cells, [sum(self.sizes)])
        scale = np.sqrt(
            np.where(np.diag(numeric_block) > 0, np.diag(numeric_block), np.inf)
        )
        eigvals, eigvecs = np.linalg.eigh(numeric_block / np.outer(scale, scale))
        factors = (
            (self.cells / scale)
            @ eigvecs[:, eigvals > _MIN_CURVATURE]
            / np.sqrt(eigvals[eigvals > _MIN_CURVATURE])
        )
        factors[len(cross_block) :][np.isinf(scale)] = 0

        # Cap the curvature explained by the numeric features at the column's total, which it can exceed after a subtraction.
        diagonal = cross_block[:, -1].clip(0)
        for block in self._blocks():
            sqrt_diagonal = np.sqrt(diagonal[block, None])
            normalised = factors[block] / np.where(
                sqrt_diagonal > 0, sqrt_diagonal, np.inf
            )
            explained_ratios, axes = np.linalg.eigh(normalised.T @ normalised)
            factors[block] = (
                sqrt_diagonal
                * normalised
                @ (axes / np.sqrt(explained_ratios.clip(1)))
                @ axes.T
            )
        return diagonal, factors
