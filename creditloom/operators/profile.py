"""Data profiling: schema reports, summary statistics and class counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from creditloom.catalog import LABEL_COL
from creditloom.functions.cleaning import typed_array_sql, finite_or_null_sql, quoted
from creditloom.operators.cells import column_name, melt_finite, join_column_names
from creditloom.session import create_local_df


def preview(df: DataFrame, n_rows: int = 20, order_by: str | None = None) -> DataFrame:
    """Return the first `n_rows` rows. Without `order_by` this costs one small task; with it, the result is deterministic."""
    return (df if order_by is None else df.orderBy(order_by)).limit(n_rows)


def schema_report(df: DataFrame) -> DataFrame:
    """Return the name, 1-based ordinal, data type and nullability of each column."""
    rows = [
        (f.name, ordinal, f.dataType.simpleString(), f.nullable)
        for ordinal, f in enumerate(df.schema, start=1)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, ordinal int, data_type string, nullable boolean",
    )


def label_distribution(df: DataFrame, label: str = LABEL_COL) -> DataFrame:
    """Count the rows per class, treating null labels as a separate class."""
    return df.groupBy(label).agg(F.count("*").alias("n_rows"))


def numeric_column_names(df: DataFrame) -> list[str]:
    """Return the names of the columns with a numeric data type."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def null_count_per_row(columns: Sequence[str]) -> Column:
    """Count the null values across `columns` in each row."""
    is_null = typed_array_sql(
        (f"{quoted(name)} IS NULL" for name in columns), "BOOLEAN"
    )
    return F.size(F.array_remove(F.expr(is_null), False))


def reconciliation_stats(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Compute one row of control totals for reconciling a copy of a table with its source."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.coalesce(F.sum(null_count_per_row(df.columns)), F.lit(0)).alias(
            "n_null_cells"
        ),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        F.sum(F.expr(finite_or_null_sql(amount_col))).alias("total"),
    )


def summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's finite values, per group."""
    stats_df = (
        melt_finite(df, columns, by)
        .groupBy("position", *by)
        .agg(
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    if by:
        return _correct_constant_stats(
            stats_df.select(column_name(columns), *stats_df.columns[1:])
        )
    return _correct_constant_stats(join_column_names(stats_df, columns, ["n_values"]))


def summarize_string_columns(df: DataFrame) -> DataFrame:
    """Compute the count, min and max of each string column, comparing by code point."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    stat_exprs = [
        f"struct({p}, count({c}), min({c}), max({c}))"
        for p, c in enumerate(map(quoted, columns))
    ]
    element_type = (
        "STRUCT<position INT, n_values BIGINT, min_text STRING, max_text STRING>"
    )
    summary_df = df.selectExpr(
        f"{typed_array_sql(stat_exprs, element_type)} AS figures"
    ).select(F.inline("figures"))
    return summary_df.select(column_name(columns), "n_values", "min_text", "max_text")


def summarize(df: DataFrame) -> DataFrame:
    """Return one row of typed summary statistics for each numeric and string column."""
    numeric_stats_df = summarize_numeric_columns(df, numeric_column_names(df))
    return numeric_stats_df.unionByName(
        summarize_string_columns(df), allowMissingColumns=True
    )


def cumulative_summaries(summary_df: DataFrame, period_col: str) -> DataFrame:
    """Convert per-period `summarize_numeric_columns` output into cumulative statistics through each period.

    Sums of squares are centered on each column's first mean, which keeps them small and prevents later
    periods from changing earlier rows. Each window partition contains one row per period.
    """
    window = (
        Window.partitionBy("column_name")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_origin_df = summary_df.withColumn(
        "origin", F.first("mean_value", ignorenulls=True).over(window)
    )
    offset = F.col("mean_value") - F.col("origin")
    within_sum_sq = F.coalesce(
        F.pow("stddev_value", 2) * (F.col("n_values") - 1), F.lit(0.0)
    )
    cumulative_df = with_origin_df.select(
        period_col,
        "column_name",
        "origin",
        F.sum("n_values").over(window).alias("n_values"),
        F.sum(F.col("n_values") * offset).over(window).alias("offsets"),
        F.sum(within_sum_sq + F.col("n_values") * offset * offset)
        .over(window)
        .alias("squares"),
        F.min("min_value").over(window).alias("min_value"),
        F.max("max_value").over(window).alias("max_value"),
    )
    variance = "greatest(squares - offsets * offsets / n_values, 0D) / (n_values - 1)"
    return _correct_constant_stats(
        cumulative_df.selectExpr(
            period_col,
            "column_name",
            "n_values",
            "origin + try_divide(offsets, n_values) AS mean_value",
            f"IF(n_values > 1, sqrt({variance}), NULL) AS stddev_value",
            "min_value",
            "max_value",
        )
    )


def _correct_constant_stats(summary_df: DataFrame) -> DataFrame:
    """Remove floating-point error from the mean and standard deviation when all values are equal."""
    return summary_df.withColumns(
        {
            "mean_value": F.expr("IF(min_value = max_value, min_value, mean_value)"),
            "stddev_value": F.expr(
                "IF(min_value = max_value AND n_values > 1, 0D, stddev_value)"
            ),
        }
    )
