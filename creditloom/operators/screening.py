"""Feature screening: missing values, predictive power and pairwise correlation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arrays import to_matrix
from creditloom.functions.cleaning import (
    UNKNOWN_CATEGORY,
    typed_array_sql,
    number,
    quoted,
)
from creditloom.operators.cells import (
    melt_categorical,
    column_name,
    join_column_names,
    melt,
    number_cells,
)
from creditloom.operators.drift import compute_psi
from creditloom.operators.roles import ColumnRoles
from creditloom.operators.running import with_running_totals
from creditloom.session import create_local_df


def missing_value_stats(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return per-feature counts of missing values and of values that already equal the fill value.

    Also reports the missing share and the default rates of rows with and without a value.
    """
    label = F.col(roles.label)

    def aggregate_by_column(
        melted_df: DataFrame,
        columns: Sequence[str],
        is_missing: Column,
        fill_value: object,
    ) -> DataFrame:
        stats_df = melted_df.groupBy("position").agg(
            F.count_if(is_missing).alias("n_missing"),
            F.avg(is_missing.cast("int")).alias("missing_share"),
            F.count_if(F.col("value") == fill_value).alias("n_like_fill"),
            F.avg(F.when(is_missing, label)).alias("default_rate_missing"),
            F.avg(F.when(~is_missing, label)).alias("default_rate_present"),
        )
        return join_column_names(stats_df, columns, ["n_missing", "n_like_fill"])

    numeric_df = number_cells(df, roles.numeric, [roles.label])
    categorical_df = melt(
        df, list(map(quoted, roles.categorical)), "STRING", [roles.label]
    )
    return aggregate_by_column(
        numeric_df, roles.numeric, F.expr("value IS NULL OR isnan(value)"), 0
    ).union(
        aggregate_by_column(
            categorical_df,
            roles.categorical,
            F.expr("value IS NULL OR value = ''"),
            UNKNOWN_CATEGORY,
        )
    )


def category_default_rates(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return each category's default rate and its lift over the overall default rate."""
    overall_rate = df.agg(F.avg(roles.label)).first()[0]
    counts_df = categorical_bin_counts(df, roles)
    default_rate = F.col("n_default") / F.col("n_rows")
    return counts_df.select(
        column_name(roles.categorical),
        F.col("value").alias("category"),
        "n_rows",
        "n_default",
        default_rate.alias("default_rate"),
        F.try_divide(default_rate, F.lit(overall_rate).cast("double")).alias("lift"),
    )


def numeric_bin_counts(
    df: DataFrame, roles: ColumnRoles, num_bins: int = 10
) -> DataFrame:
    """Count rows and defaults in `num_bins` exact quantile bins of each numeric feature (`position`).

    Equal values share a bin. Missing values go into an extra bin, whose `least_value` is null.
    """
    value_counts_df = (
        number_cells(df, roles.numeric, [roles.label])
        .groupBy(
            "position", F.nanvl("value", F.lit(None).cast("double")).alias("value")
        )
        .agg(*_label_counts(roles.label))
        .withColumn("present", F.expr("IF(value IS NULL, 0, n_rows)"))
    )
    return (
        with_running_totals(value_counts_df, ["position"], ["value"], ["present"])
        .groupBy(
            "position",
            F.expr(
                f"IF(value IS NULL, -1, {num_bins} * present_before DIV present_total) AS part"
            ),
        )
        .agg(
            F.min("value").alias("least_value"),
            *(F.sum(name).alias(name) for name in ("n_rows", "n_default")),
        )
    )


def categorical_bin_counts(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Count rows and defaults for each category (`value`) of each categorical feature (`position`)."""
    melted_df = melt_categorical(df, roles.categorical, [roles.label])
    return melted_df.groupBy("position", "value").agg(*_label_counts(roles.label))


def information_values(
    df: DataFrame, roles: ColumnRoles, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's information value (IV) from `numeric_bin_counts` or `categorical_bin_counts`."""
    numeric_bins_df = numeric_bin_counts(df, roles, num_bins)
    categorical_bins_df = categorical_bin_counts(df, roles)

    def compute_iv(bins_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        class_counts_df = bins_df.withColumn(
            "n_repaid", F.col("n_rows") - F.col("n_default")
        )
        iv_df = compute_psi(
            class_counts_df, ["position"], "n_default", "n_repaid", "information_value"
        )
        return join_column_names(iv_df, columns, ["n_groups", "information_value"])

    return compute_iv(numeric_bins_df, roles.numeric).unionByName(
        compute_iv(categorical_bins_df, roles.categorical)
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns, treating missing values as 0.

    The correlation is null if either column is constant or contains an infinity. Each task computes a small
    partial Gram matrix, and Spark sums them. Values are shifted by one row of the table, which avoids
    catastrophic cancellation and gives a constant column a variance of exactly 0.
    """
    vectors_df = df.selectExpr(
        f"{typed_array_sql(map(number, columns), 'DOUBLE')} AS values"
    )
    num_cols = len(columns)
    first_row = vectors_df.first()
    shift = np.nan_to_num(
        np.array(first_row[0] if first_row else [0] * num_cols, dtype=float),
        posinf=0,
        neginf=0,
    )

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_cols + 1, num_cols + 1))
        for batch in batches:
            values = to_matrix(batch["values"])
            shifted = np.column_stack(
                [np.where(np.isnan(values), 0, values) - shift, np.ones(len(values))]
            )
            with np.errstate(invalid="ignore", over="ignore"):
                gram += shifted.T @ shifted
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    sums = (
        vectors_df.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    gram = np.zeros((num_cols + 1, num_cols + 1))
    gram.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    with np.errstate(all="ignore"):
        scatter = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / gram[-1, -1]
        norms = np.sqrt(np.diag(scatter))
        corr_matrix = np.clip(scatter / np.outer(norms, norms), -1, 1)
    is_defined = np.isfinite(norms) & (norms > 0)
    pairs = [
        (
            columns[i],
            columns[j],
            corr_matrix[i, j] if is_defined[i] and is_defined[j] else None,
        )
        for i, j in zip(*np.triu_indices(num_cols, 1), strict=True)
    ]
    return create_local_df(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )


def _label_counts(label_col: str) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count_if(F.col(label_col) == 1).alias("n_default"),
    ]
