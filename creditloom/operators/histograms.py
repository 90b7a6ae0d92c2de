"""Equal-width histograms whose bin assignments match NumPy's."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.constants import constant_array
from creditloom.operators.cells import melt_finite
from creditloom.session import create_local_df

DEFAULT_NUM_BINS = 50

# The (min, max) of a column's finite values, or None if it has none.
ValueRange = tuple[float, float] | None


def with_bisect_index(
    df: DataFrame, output_col: str, size: int, predicate: Callable[[str], str]
) -> DataFrame:
    """Add `output_col`: the largest index below `size` for which the SQL `predicate(index)` is true, or 0.

    The predicate must be true up to some index and false after it. Binary search on the bin edges is
    exact, whereas dividing by the bin width can be off by one for values on an edge.
    """
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range((size - 1).bit_length())):
        candidate = f"({output_col} + {2**power})"
        df = df.withColumn(
            output_col,
            F.expr(
                f"IF({candidate} < {size} AND {predicate(candidate)}, {candidate}, {output_col})"
            ),
        )
    return df


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> list[ValueRange]:
    """Compute the range of each column's finite values in a single scan."""
    min_max_df = (
        melt_finite(df, columns)
        .dropna()
        .groupBy("position")
        .agg(F.min("value"), F.max("value"))
    )
    ranges = {position: (low, high) for position, low, high in min_max_df.collect()}
    return [ranges.get(position) for position in range(len(columns))]


def with_bin(
    melted_df: DataFrame, ranges: Sequence[ValueRange], bins: int = DEFAULT_NUM_BINS
) -> DataFrame:
    """Add `bin_no`: the last bin whose lower edge is at or below `value`, or -1 for nulls.

    Values below the range, and all values of a column without a range, go to bin 0.
    """
    position = F.col("position")
    lower_bound = constant_array([bounds and bounds[0] for bounds in ranges], "double")[
        position
    ]
    bin_width = constant_array(
        [bounds and (bounds[1] - bounds[0]) / bins for bounds in ranges], "double"
    )[position]
    bin_params_df = melted_df.withColumns({"_lowest": lower_bound, "_width": bin_width})
    binned_df = with_bisect_index(
        bin_params_df,
        "bin_no",
        bins,
        lambda index: f"_lowest + {index} * _width <= value",
    )
    return binned_df.withColumn("bin_no", F.expr("IF(value IS NULL, -1, bin_no)")).drop(
        "_lowest", "_width"
    )


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = DEFAULT_NUM_BINS,
    label: str | None = None,
    ranges: Sequence[ValueRange] | None = None,
) -> DataFrame:
    """Compute the bin edges and row counts of each column, including empty bins.

    Only finite values are counted. A constant column uses the range value +/- 0.5, and a column with no
    values has no bins. If `label` is given, each bin also gets its default count and default rate. Passing
    precomputed `ranges` skips one of the two scans.
    """
    ranges = compute_value_ranges(df, columns) if ranges is None else ranges
    ranges = [
        (
            (bounds[0] - 0.5, bounds[1] + 0.5)
            if bounds and bounds[0] == bounds[1]
            else bounds
        )
        for bounds in ranges
    ]

    melted_df = melt_finite(df, columns, [label] if label else []).where(
        "value IS NOT NULL"
    )
    aggs = {"n_rows": F.count("*")} | (
        {"n_default": F.count_if(F.col(label) == 1)} if label else {}
    )
    counts = (
        with_bin(melted_df, ranges, bins)
        .groupBy("position", "bin_no")
        .agg(*(v.alias(k) for k, v in aggs.items()))
    )

    bin_rows = []
    for position, (name, bounds) in enumerate(zip(columns, ranges, strict=True)):
        if bounds:
            edges = [
                bounds[0] + index * ((bounds[1] - bounds[0]) / bins)
                for index in range(bins)
            ] + [bounds[1]]
            bin_rows += [
                (position, name, index, edges[index], edges[index + 1])
                for index in range(bins)
            ]
    schema = "position int, column_name string, bin_no int, lower_edge double, upper_edge double"
    histogram_df = (
        create_local_df(df.sparkSession, bin_rows, schema)
        .join(F.broadcast(counts), ["position", "bin_no"], "left")
        .select("column_name", "bin_no", "lower_edge", "upper_edge", *aggs)
        .fillna(0, list(aggs))
    )
    return (
        histogram_df.withColumn("default_rate", F.try_divide("n_default", "n_rows"))
        if label
        else histogram_df
    )
