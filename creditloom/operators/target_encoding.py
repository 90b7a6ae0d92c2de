"""Target encoding: replace each category with its smoothed default rate (Micci-Barreca, 2001).

A column of any cardinality then needs one model input instead of a one-hot vector. To prevent target leakage,
labelled rows are assigned to folds and each fold is encoded from the others. A single scan counts all folds, and
the out-of-fold rates are derived by subtracting each fold's counts from the totals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.cleaning import filled_category, quoted
from creditloom.functions.constants import constant_array
from creditloom.functions.hashing import hash_bucket
from creditloom.operators.cells import melt_categorical, column_name
from creditloom.operators.lookups import CategoryLookup
from creditloom.operators.roles import ColumnRoles
from creditloom.session import reliable_checkpoint

FOLD = "fold"


@dataclass(frozen=True)
class TargetEncoding:
    """A fitted target encoding.

    `rates` is computed from all labelled rows; `fold_rates` holds the out-of-fold rates, keyed by '<fold>:<category>'.
    `prior` and `fold_priors` are the overall default rates of the same rows, or None where there are no such rows.
    """

    roles: ColumnRoles
    rates: CategoryLookup
    prior: float | None
    fold_rates: CategoryLookup
    fold_priors: Sequence[float | None]

    def encode(self, df: DataFrame, keep_cols: Sequence[Column | str]) -> DataFrame:
        """Encode new rows, returning `keep_cols` and `<column>_encoded` for each categorical column.

        Unseen categories fall back to the prior, which is null if there were no labelled rows to fit on.
        """
        prior = F.lit(self.prior).cast("double")
        return self.rates.prepared(df, self.roles.key).select(
            *keep_cols, *self._encoded(self.rates, prior)
        )

    def encode_out_of_fold(
        self, df: DataFrame, keep_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Like `encode`, but for the training rows: add each row's `fold` and use only labels from the other folds."""
        with_fold_df = df.withColumns(
            {
                "_kept": F.struct(*keep_cols),
                "_fold": _assign_fold(self.roles, len(self.fold_priors)),
            }
        )
        lookup_keys = {
            name: _fold_category_key(F.col("_fold"), F.expr(filled_category(name)))
            for name in self.roles.categorical
        }
        prepared_df = self.fold_rates.prepared(
            with_fold_df.withColumns(lookup_keys), self.roles.key
        )
        prior = constant_array(self.fold_priors, "double")[F.col("_fold")]
        return prepared_df.select(
            "_kept.*",
            F.col("_fold").alias(FOLD),
            *self._encoded(self.fold_rates, prior),
        )

    def _encoded(self, lookup: CategoryLookup, prior: Column) -> list[Column]:
        return [
            F.nanvl(lookup.value(name, math.nan), prior).alias(f"{name}_encoded")
            for name in self.roles.categorical
        ]


def fit_target_encoding(
    df: DataFrame, roles: ColumnRoles, folds: int = 5, smoothing: float = 20.0
) -> TargetEncoding:
    """Fit each category's rate on the labelled rows as (defaults + `smoothing` * prior) / (rows + `smoothing`)."""
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    labelled_df = df.dropna(subset=[quoted(roles.key), quoted(roles.label)]).withColumn(
        "_fold", _assign_fold(roles, folds)
    )
    melted_df = melt_categorical(labelled_df, roles.categorical, ["_fold", roles.label])
    by_fold = melted_df.groupBy("position", F.col("value").alias("category"), "_fold")
    counts_df = reliable_checkpoint(
        by_fold.agg(
            F.count("*").alias("n"), F.sum(roles.as_label().cast("int")).alias("d")
        )
    )

    fold_totals = (
        counts_df.where("position = 0")
        .groupBy("_fold")
        .agg(F.sum("n"), F.sum("d"))
        .collect()
    )
    counts_by_fold = {
        fold: (n_rows, n_defaults) for fold, n_rows, n_defaults in fold_totals
    }
    prior, *fold_priors = (
        _default_rate(counts_by_fold, excluded_fold)
        for excluded_fold in (None, *range(folds))
    )

    def build_lookup(
        stats_df: DataFrame,
        category: Column,
        n_rows: Column,
        n_defaults: Column,
        prior: Column,
    ) -> CategoryLookup:
        smoothed_rate = (
            (n_defaults + smoothing * prior.cast("double")) / (n_rows + smoothing)
        ).alias("value")
        rates_df = stats_df.select(
            column_name(roles.categorical),
            category.alias("category"),
            smoothed_rate,
            F.expr("-n AS rank"),
        )
        return CategoryLookup.of(rates_df.dropna())

    n_rows, n_defaults, fold, category = map(F.col, ("n", "d", "_fold", "category"))
    totals_df = counts_df.groupBy("position", "category").agg(
        F.sum(n_rows).alias("n"), F.sum(n_defaults).alias("d")
    )
    oof_rows, oof_defaults = (
        F.sum(count).over(Window.partitionBy("position", "category")) - count
        for count in (n_rows, n_defaults)
    )
    fold_prior = constant_array(fold_priors, "double")[fold]
    fold_rates = build_lookup(
        counts_df,
        _fold_category_key(fold, category),
        oof_rows,
        oof_defaults,
        fold_prior,
    )
    return TargetEncoding(
        roles,
        build_lookup(totals_df, category, n_rows, n_defaults, F.lit(prior)),
        prior,
        fold_rates,
        fold_priors,
    )


def _assign_fold(roles: ColumnRoles, folds: int) -> Column:
    return hash_bucket(roles.key, FOLD, buckets=folds).cast("int")


def _fold_category_key(fold: Column, category: Column) -> Column:
    return F.concat_ws(":", fold.cast("string"), category)


def _default_rate(
    counts_by_fold: Mapping[int, tuple[int, int]], excluded_fold: int | None
) -> float | None:
    included = [
        counts for fold, counts in counts_by_fold.items() if fold != excluded_fold
    ]
    return (
        sum(n_defaults for _, n_defaults in included)
        / sum(n_rows for n_rows, _ in included)
        if included
        else None
    )
