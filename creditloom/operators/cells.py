"""Unpivot wide tables to long format: one row per cell, with its column's `position` and its `value`.

One small aggregation grouped by `position` then covers any number of columns in a single scan. The
unpivoted rows are aggregated map-side, so they are never shuffled or materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import (
    typed_array_sql,
    filled_category,
    filled_number,
    finite_or_null_sql,
    number,
    quoted,
)
from creditloom.functions.constants import constant_array
from creditloom.session import create_local_df

# The JVM does not JIT-compile methods over 8,000 bytes, so they run ten times slower. Generated code
# reaches that limit at about 80 columns.
COLUMNS_PER_SCAN = 24


def melt(
    df: DataFrame,
    value_exprs: Sequence[str],
    value_type: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each row into one row per SQL expression in `value_exprs`, retaining `id_cols`.

    Columns are read in chunks. Each chunk is pruned to its own columns, so a Parquet table is still read once.
    """
    quoted_id_cols = [quoted(name) for name in id_cols]
    chunks = []
    for start in range(0, max(len(value_exprs), 1), COLUMNS_PER_SCAN):
        array_sql = typed_array_sql(
            value_exprs[start : start + COLUMNS_PER_SCAN], value_type
        )
        chunks.append(
            df.selectExpr(
                *quoted_id_cols, f"{start} AS _start", f"{array_sql} AS _values"
            )
        )
    # posexplode_outer keeps Spark from building every array twice, once just to check that it is not empty.
    explode_fn = "posexplode_outer" if value_exprs else "posexplode"
    long_df = reduce(DataFrame.union, chunks).selectExpr(
        *quoted_id_cols, "_start", f"{explode_fn}(_values) AS (position, value)"
    )
    return long_df.selectExpr(*quoted_id_cols, "_start + position AS position", "value")


def number_cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as doubles, preserving nulls and NaN."""
    return melt(df, list(map(number, columns)), "DOUBLE", id_cols)


def melt_finite(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as doubles, replacing non-finite values with null."""
    return number_cells(df, columns, id_cols).withColumn(
        "value", F.expr(finite_or_null_sql("value"))
    )


def melt_zero_filled(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as doubles, replacing nulls and NaN with 0."""
    return number_cells(df, columns, id_cols).withColumn(
        "value", F.expr(filled_number("value"))
    )


def melt_categorical(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as strings, replacing null and empty values with 'unknown'."""
    long_df = melt(df, list(map(quoted, columns)), "STRING", id_cols)
    return long_df.withColumn("value", F.expr(filled_category("value")))


def column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps `position` to its name in `columns`."""
    return constant_array(columns, "string")[F.col("position")].alias("column_name")


def join_column_names(
    stats_df: DataFrame, columns: Sequence[str], zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace `position` with `column_name` in `stats_df`, which must have a bounded number of rows per position.

    A column with no statistics still gets a row, with 0 for the counts in `zero_fill_cols` and null elsewhere.
    """
    names_df = create_local_df(
        stats_df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        names_df.join(F.broadcast(stats_df), "position", "left")
        .drop("position")
        .fillna(0, list(zero_fill_cols))
    )
