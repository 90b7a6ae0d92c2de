import numpy as np
import pyarrow as pa
import pytest

from creditloom.operators.quantiles import values_at_ranks

N_ROWS = 6000


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(0)
    wide_range = rng.normal(size=N_ROWS) * 10.0 ** rng.integers(-300, 300, N_ROWS)
    with_hot_value = np.where(rng.random(N_ROWS) < 1 / 3, 0.25, rng.random(N_ROWS))
    adjacent_doubles = 1.7e9 + rng.integers(-500, 500, N_ROWS) * np.spacing(1.7e9)
    extremes = rng.choice([-np.inf, -0.0, 0.0, 5e-324, np.inf], N_ROWS)
    return np.array(
        [wide_range, with_hot_value, adjacent_doubles, -adjacent_doubles, extremes]
    )


def vectors(spark, columns, n_partitions):
    return spark.createDataFrame(pa.table({"numbers": list(columns.T)})).repartition(
        n_partitions
    )


def percentiles(n):
    return np.arange(101) * (n - 1) // 100


def test_values_at_ranks_match_sorted_columns(spark, columns):
    n_rows, actual = values_at_ranks(vectors(spark, columns, 3), percentiles)
    assert n_rows == N_ROWS and np.array_equal(
        actual, np.sort(columns)[:, percentiles(N_ROWS)]
    )


def test_approx_values_are_within_rank_error_and_independent_of_partitioning(
    spark, columns
):
    (_, single), (_, multi) = (
        values_at_ranks(vectors(spark, columns, n_partitions), percentiles, 0.01)
        for n_partitions in (1, 7)
    )
    sorted_columns = np.sort(columns)
    ranks = percentiles(N_ROWS)
    assert np.array_equal(single, multi)
    assert (sorted_columns[:, (ranks - N_ROWS // 100).clip(0)] <= single).all() and (
        single <= sorted_columns[:, ranks]
    ).all()


def test_empty_table_returns_no_values(spark, columns):
    assert values_at_ranks(vectors(spark, columns, 1).limit(0), percentiles) == (0, [])
