"""Approximate column statistics from mergeable sketches, using one scan and a few kilobytes per column and task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import quoted
from creditloom.functions.constants import constant_array
from creditloom.operators.cells import column_name, melt_finite, join_column_names, melt

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate percentiles of each column's finite values.

    Each result is an observed value with a rank error of at most n / `accuracy`.
    """
    stats_df = (
        melt_finite(df, columns)
        .where("value IS NOT NULL")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                "value", [pct / 100 for pct in percentiles], accuracy
            ).alias("found"),
        )
    )
    return (
        join_column_names(stats_df, columns, ["n_values"])
        .select(
            "*", F.posexplode(constant_array(percentiles, "int")).alias("place", "pct")
        )
        .selectExpr("column_name", "pct", "n_values", "found[place] AS quantile_value")
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's value count and HyperLogLog distinct count estimate, excluding null and NaN."""

    def hash_sql(name: str, data_type: str) -> str:
        quoted_name = quoted(name)
        if data_type in ("double", "float"):
            return f"IF({quoted_name} IS NULL OR isnan({quoted_name}), NULL, xxhash64({quoted_name} + 0D))"
        return f"IF({quoted_name} IS NULL, NULL, xxhash64({quoted_name}))"

    hashes_df = melt(df, [hash_sql(*column) for column in df.dtypes], "BIGINT")
    distinct_estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value", HLL_PRECISION))
    stats_df = (
        hashes_df.where("value IS NOT NULL")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.least(distinct_estimate, F.count("*")).alias("n_distinct"),
        )
    )
    return join_column_names(stats_df, df.columns, ["n_values", "n_distinct"])


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.05
) -> DataFrame:
    """Find the values that make up at least `min_support` of a column's finite values, with estimated counts.

    The frequency error is below a tenth of `min_support`, and the threshold is lowered by the same amount,
    so no frequent value is missed and none below 0.8 * `min_support` is reported.
    """
    top_k = int(1 / (0.8 * min_support)) + 1
    max_items_tracked = int(100 / min_support)
    stats_df = (
        melt_finite(df, columns)
        .where("value IS NOT NULL")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.expr(f"approx_top_k(value + 0D, {top_k}, {max_items_tracked}) AS found"),
        )
    )
    return (
        stats_df.select("position", "n_values", F.inline("found"))
        .where(F.col("count") >= 0.9 * min_support * F.col("n_values"))
        .select(
            column_name(columns),
            F.expr("item AS dominant_value"),
            "n_values",
            F.expr("count AS est_count"),
        )
    )
