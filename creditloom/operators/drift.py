"""Per-feature distribution drift between two populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import quoted
from creditloom.operators.cells import (
    melt_categorical,
    column_name,
    melt_finite,
    join_column_names,
)
from creditloom.operators.histograms import (
    DEFAULT_NUM_BINS,
    compute_value_ranges,
    with_bin,
)
from creditloom.operators.roles import ColumnRoles

# Added to every count, so that a bin that is empty in one population does not make the PSI infinite.
SMOOTHING = 0.5


def compute_psi(
    bin_counts: DataFrame,
    group_cols: Sequence[str],
    left_col: str,
    right_col: str,
    output_col: str,
) -> DataFrame:
    """Return `n_groups` and the sum of (p - q) ln(p / q), where p and q are each bin's shares of the two count columns.

    This is the population stability index (PSI) for two tables and the information value for two classes. It
    is computed as the difference between the two sides' weighted mean log count ratios, which needs no
    precomputed totals and so takes a single aggregation for any number of bins.
    """
    a = F.col(left_col) + SMOOTHING
    b = F.col(right_col) + SMOOTHING
    psi = F.sum(a * F.log(a / b)) / F.sum(a) - F.sum(b * F.log(a / b)) / F.sum(b)
    return bin_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_groups"),
        F.when(F.count("*") > 1, F.greatest(psi, F.lit(0.0)))
        .otherwise(0.0)
        .alias(output_col),
    )


def feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    roles: ColumnRoles,
    num_bins: int = DEFAULT_NUM_BINS,
) -> DataFrame:
    """Compute the population stability index of every feature.

    Categorical features are compared by category. Numeric features use equal-width bins over the baseline's
    range, plus one bin for missing values; a constant baseline has a single bin.
    """
    value_ranges = [
        bounds if bounds and bounds[0] < bounds[1] else None
        for bounds in compute_value_ranges(baseline_df, roles.numeric)
    ]
    count_exprs = [
        F.count_if("is_baseline").alias("before"),
        F.count_if(~F.col("is_baseline")).alias("now"),
    ]
    features = [quoted(name) for name in roles.features]
    combined_df = baseline_df.selectExpr(*features, "true AS is_baseline").union(
        current_df.selectExpr(*features, "false")
    )

    numeric_df = with_bin(
        melt_finite(combined_df, roles.numeric, ["is_baseline"]), value_ranges, num_bins
    )
    categorical_df = melt_categorical(combined_df, roles.categorical, ["is_baseline"])
    psi_dfs = [
        join_column_names(
            compute_psi(
                long_df.groupBy("position", bin_col).agg(*count_exprs),
                ["position"],
                "before",
                "now",
                "psi",
            ),
            columns,
            ["n_groups", "psi"],
        )
        for long_df, bin_col, columns in (
            (numeric_df, "bin_no", roles.numeric),
            (categorical_df, "value", roles.categorical),
        )
    ]
    return psi_dfs[0].unionByName(psi_dfs[1])


def find_unseen_categories(
    baseline_df: DataFrame, current_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return the categories in `current_df` that are absent from `baseline_df`, which a model would encode as all zeros."""
    category_counts = (
        melt_categorical(current_df, roles.categorical, [roles.key])
        .groupBy("position", "value")
        .agg(F.count("*").alias("n_rows"), F.min(roles.key).alias("first_id"))
    )
    unseen_df = category_counts.join(
        melt_categorical(baseline_df, roles.categorical).distinct(),
        ["position", "value"],
        "anti",
    )
    return unseen_df.select(
        column_name(roles.categorical),
        F.col("value").alias("category"),
        "n_rows",
        F.try_divide("n_rows", F.lit(current_df.count())).alias("row_share"),
        "first_id",
    )
