"""The logistic loss and the second-order boosting objective (Chen and Guestrin, KDD 2016).

A row's gradient g and hessian h are held as one complex number g + ih, so that a single scatter-add
sums both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A split has to gain more than this.
MIN_GAIN = 1e-6


def probability(margin: np.ndarray) -> np.ndarray:
    """The sigmoid, without overflow."""
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def log_losses(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Each row's log loss, without overflow."""
    return np.logaddexp(0, np.where(label == 1, -margin, margin))


def derivatives(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Each row's g + ih."""
    p = probability(margin)
    sums = np.empty(p.shape, complex)
    np.subtract(p, label, out=sums.real)
    np.multiply(p, 1 - p, out=sums.imag)
    return sums


@dataclass(frozen=True)
class Objective:
    """What a leaf adds to the margin, and what a split is worth."""

    rate: float = 0.01
    l2: float = 1.0
    min_child_hessian: float = 1.0

    @property
    def min_child_rows(self) -> float:
        """The rows that a child needs at least, since no row's hessian exceeds a quarter."""
        return 4 * self.min_child_hessian

    def step(self, sums: complex) -> float:
        """The Newton step of a node with these sums, shrunk by the rate."""
        return float(-self.rate * sums.real / (sums.imag + self.l2))

    def raw_gain(self, side: np.ndarray, total: np.ndarray) -> np.ndarray:
        """The gain of splitting a node with the sums `total` into `side` and the rest."""
        return self._worth(side) + self._worth(total - side) - self._worth(total)

    def gain(self, side: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Like `raw_gain`, but 0 where a child would be too light."""
        heavy_enough = (
            np.minimum(side.imag, total.imag - side.imag) >= self.min_child_hessian
        )
        return np.where(heavy_enough, self.raw_gain(side, total), 0)

    def gain_column(self) -> Column:
        """`gain` over the columns `g_before`, `h_before`, `g_total` and `h_total`."""
        g, h, g_total, h_total = map(
            F.col, ("g_before", "h_before", "g_total", "h_total")
        )

        def worth(g: Column, h: Column) -> Column:
            return g * g / (h + self.l2)

        gain = worth(g, h) + worth(g_total - g, h_total - h) - worth(g_total, h_total)
        return (
            F.when(F.least(h, h_total - h) >= self.min_child_hessian, gain)
            .otherwise(0.0)
            .alias("gain")
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + self.l2)
