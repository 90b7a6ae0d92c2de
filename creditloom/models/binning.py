"""Bin model inputs into small integer codes for histogram-based tree learners."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import functions as F

from creditloom.models.training_set import TrainingSet
from creditloom.operators.encoding import INPUTS, Encoding
from creditloom.operators.quantiles import values_at_ranks

# Number of candidate quantiles computed per bin before downsampling.
POINTS_PER_BIN = 16

Test = tuple[str, str | None, float]


@dataclass(frozen=True)
class Binning:
    """Mapping from model inputs to bin codes.

    A category's code is its index; categories after the first `n_separate` of a column share one code. A numeric
    value's code is the number of its column's `cuts` that are less than or equal to it. The mapping stores no strings,
    so it is small enough to send to every task. `n_rows` is the number of rows it was fitted on.
    """

    n_categories: Sequence[int]
    n_separate: Sequence[int]
    cuts: Sequence[np.ndarray]
    n_rows: int

    @classmethod
    def fit(cls, training: TrainingSet, max_bins: int, min_rows: float = 1) -> Binning:
        """Compute quantile cut points for each numeric column over all training rows, independent of row order.

        Quantiles are computed on a fine grid, with a rank error of at most one step, then deduplicated and downsampled.
        A value in half the rows therefore takes one bin instead of half the bins, and a rare flag still gets its own.

        A split needs at least `min_rows` rows, so the rarer tail of a high-cardinality column needs no separate bins.
        """
        encoding = training.encoding
        n_points = POINTS_PER_BIN * max_bins
        if encoding.numeric:
            numeric_df = training.rows.selectExpr(
                f"slice({INPUTS}, {len(encoding.sizes) + 1}, {len(encoding.numeric)})"
            )
            n_rows, quantiles = values_at_ranks(
                numeric_df,
                lambda n: np.arange(n_points + 1) * (n - 1) // n_points,
                1 / n_points,
            )
        else:
            n_rows, quantiles = training.rows.count(), []
        if not n_rows:
            raise ValueError("there are no rows to train on")
        cuts = [_downsample_cuts(np.unique(values), max_bins) for values in quantiles]
        return cls(
            encoding.sizes,
            _count_separable_categories(training, min_rows),
            cuts,
            n_rows,
        )

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(self.n_categories) + len(self.cuts)

    @property
    def n_categorical(self) -> int:
        """The number of categorical columns, which precede the numeric columns."""
        return len(self.n_categories)

    @cached_property
    def sizes(self) -> list[int]:
        """The number of possible bin codes per column for training rows."""
        categorical_sizes = (
            min(n_separate + 1, n)
            for n_separate, n in zip(self.n_separate, self.n_categories, strict=True)
        )
        return [*categorical_sizes, *(len(cuts) + 1 for cuts in self.cuts)]

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that fits every bin code, including the code for unseen categories."""
        return np.min_scalar_type(max(self.sizes, default=0))

    def codes(self, inputs: np.ndarray) -> np.ndarray:
        """Convert an input matrix with one row per application to a matrix of bin codes of the same shape."""
        codes = np.empty(inputs.shape, self.code_type)
        codes[:, : self.n_categorical] = np.minimum(
            inputs[:, : self.n_categorical], self.n_separate
        )
        for slot, cuts in enumerate(self.cuts, start=self.n_categorical):
            codes[:, slot] = np.searchsorted(cuts, inputs[:, slot], side="right")
        return codes

    def tests(
        self, encoding: Encoding, splits: Collection[tuple[int, int]]
    ) -> dict[tuple[int, int], Test]:
        """Map each (slot, code) split to the (column, category, split value) that sends the same rows right."""
        columns = encoding.columns
        numeric_offset = self.n_categorical
        categories = encoding.categories_at(
            {(columns[slot], code) for slot, code in splits if slot < numeric_offset}
        )

        def decode_split(slot: int, code: int) -> Test:
            if slot < numeric_offset:
                return columns[slot], categories[columns[slot], code], 0.5
            return (
                columns[slot],
                None,
                float(self.cuts[slot - numeric_offset][code - 1]),
            )

        return {split: decode_split(*split) for split in splits}


def _count_separable_categories(training: TrainingSet, min_rows: float) -> list[int]:
    """Return a cutoff per categorical column such that no category from that index on has `min_rows` or more rows."""
    encoding = training.encoding
    wide_slots = [encoding.categorical.index(name) for name in encoding.indexes.wide]
    if not wide_slots or min_rows <= 1:
        return encoding.sizes
    exploded_df = training.rows.select(
        F.posexplode(F.slice(INPUTS, 1, max(wide_slots) + 1)).alias("slot", "index")
    )
    counts_df = (
        exploded_df.where(F.col("slot").isin(wide_slots))
        .groupBy("slot", "index")
        .count()
    )
    max_index = dict(
        counts_df.where(F.col("count") >= min_rows)
        .groupBy("slot")
        .max("index")
        .collect()
    )
    return [
        int(max_index.get(slot, -1)) + 1 if slot in wide_slots else size
        for slot, size in enumerate(encoding.sizes)
    ]


def _downsample_cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    indices = np.unique(
        np.ceil(np.arange(1, max_bins) * len(values) / max_bins).astype(int)
    )
    return values[indices[indices < len(values)]]
