"""Exact split search that evaluates every distinct value of every feature as a threshold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.cells import column_name, melt_zero_filled
from creditloom.operators.running import with_running_totals

# Gains within this relative tolerance are treated as tied, since the difference may be only rounding error.
TIE_TOLERANCE = 1e-9


def numeric_split_candidates(
    melted_df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one candidate split per distinct `value` in each group, where lower values go left.

    Each entry in `aggregates` is summed for the left side, as `<name>_before`, and for the whole
    group, as `<name>_total`.
    """
    value_stats_df = melted_df.groupBy(*group_cols, "value").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return with_running_totals(value_stats_df, group_cols, ["value"], list(aggregates))


def select_best_splits(
    candidates_df: DataFrame, group_col: str, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `gain` in each group, breaking ties by the lowest `tiebreak_cols`.

    `group_col` must have low cardinality, because the per-group maximums are broadcast.
    """
    max_gain_df = candidates_df.groupBy(group_col).agg(F.max("gain").alias("_highest"))
    tied_df = candidates_df.join(F.broadcast(max_gain_df), group_col).where(
        f"gain >= _highest - {TIE_TOLERANCE} * abs(_highest)"
    )
    other_cols = [name for name in candidates_df.columns if name != group_col]
    return (
        tied_df.groupBy(group_col)
        .agg(F.min_by(F.struct(*other_cols), F.struct(*tiebreak_cols)).alias("best"))
        .select(group_col, "best.*")
    )


def best_gini_splits(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return the split with the largest Gini impurity decrease for each column with two or more distinct values."""
    aggregates = {"n": F.count("*"), "bad": F.count_if(F.col(label_col) == 1)}
    candidates_df = numeric_split_candidates(
        melt_zero_filled(df, columns, [label_col]), ["position"], aggregates
    )
    split_stats_df = candidates_df.where("n_before > 0").selectExpr(
        "position",
        "value AS split_value",
        "n_before AS n_left",
        "n_total - n_before AS n_right",
        "bad_before / n_before AS default_rate_left",
        "(bad_total - bad_before) / (n_total - n_before) AS default_rate_right",
    )
    # The impurity decrease, rearranged to avoid floating-point cancellation and to stay non-negative.
    gain_sql = "2D * n_left * n_right / pow(n_left + n_right, 2) * pow(default_rate_left - default_rate_right, 2)"
    best_df = select_best_splits(
        split_stats_df.withColumn("gain", F.expr(gain_sql)), "position", ["split_value"]
    )
    return best_df.select(
        column_name(columns),
        "split_value",
        "gain",
        "n_left",
        "n_right",
        "default_rate_left",
        "default_rate_right",
    )
