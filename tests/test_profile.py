import numpy as np
import pandas as pd
import pytest

from creditloom.jobs.profiling import profile_table
from creditloom.operators import sketches
from creditloom.operators.histograms import compute_histograms
from creditloom.operators.profile import (
    label_distribution,
    schema_report,
    summarize,
    reconciliation_stats,
)
from creditloom.operators.screening import compute_correlations
from creditloom.sources.tables import read_table
from tests.datasets import to_spark
from tests.support import collect_tuples

SERIES = {
    "steps": np.arange(101) / 100,
    "outlier": [0, 1, 2, 3, 4, 10],
    "constant": [7, 7, 7],
    "negative": np.random.default_rng(0).normal(-1e6, 3, 500).round(1),
    "thirds": np.arange(151) / 3,
}


@pytest.mark.parametrize("bins", [1, 5, 50, 64])
def test_histograms_match_numpy(spark, bins):
    pdf = pd.DataFrame(
        {name: pd.Series(values, dtype=float) for name, values in SERIES.items()}
    )
    pdf.loc[len(pdf)] = np.inf
    pdf["nothing"] = np.nan
    actual = (
        compute_histograms(to_spark(spark, pdf), list(pdf), bins)
        .toPandas()
        .sort_values("bin_no")
    )
    assert set(actual["column_name"]) == set(SERIES)
    for name, histogram in actual.groupby("column_name"):
        counts, edges = np.histogram(SERIES[name], bins)
        assert histogram["n_rows"].tolist() == counts.tolist()
        assert [
            *histogram["lower_edge"],
            histogram["upper_edge"].iloc[-1],
        ] == edges.tolist()


def test_summary_schema_and_label_distribution(spark):
    rows = [
        (1, 0.1, "b", True, 1),
        (None, 0.1, "", None, None),
        (3, 0.1, None, False, 1),
    ]
    df = spark.createDataFrame(
        rows, "i int, same double, s string, b boolean, target int"
    )
    summary = {row.column_name: tuple(row)[1:] for row in summarize(df).collect()}
    assert summary["i"] == (2, 2.0, pytest.approx(2**0.5), 1.0, 3.0, None, None)
    assert summary["same"] == (3, 0.1, 0.0, 0.1, 0.1, None, None)
    assert summary["s"] == (2, None, None, None, None, "", "b") and "b" not in summary
    assert tuple(schema_report(df).first()) == ("i", 1, "int", True)
    assert collect_tuples(label_distribution(df)) == [(None, 1), (1, 2)]
    assert collect_tuples(reconciliation_stats(df, "i", "i")) == [(3, 5, 4, 1, 3, 4.0)]


def test_profile_job_writes_chart_data_and_logs_previews(
    spark, small_root, tmp_path, caplog
):
    with caplog.at_level("INFO", "creditloom"):
        profile_table(spark, small_root, str(tmp_path))
    assert "first 20 rows" in caplog.text and "first 5 rows" in caplog.text
    assert (
        read_table(spark, str(tmp_path), "class_counts").toPandas()["n_rows"].sum()
        == 1000
    )
    assert (
        read_table(spark, str(tmp_path), "histograms")
        .where("lower_edge < upper_edge")
        .count()
        == 150
    )


def test_correlations_are_numerically_stable_with_large_offsets(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 300))
    pdf = pd.DataFrame(
        {
            "far": 1e9 + x,
            "tiny": 1e-9 * (x + noise),
            "flat": 0.1,
            "wild": np.where(x > 2, np.inf, x),
        }
    )
    actual = {
        (a, b): value
        for a, b, value in compute_correlations(
            to_spark(spark, pdf), list(pdf)
        ).collect()
    }
    assert actual.pop(("far", "tiny")) == pytest.approx(
        np.corrcoef(x, x + noise)[0, 1], abs=1e-7
    )
    assert list(actual.values()) == [None] * 5


@pytest.fixture(scope="module")
def sketched(spark):
    rng = np.random.default_rng(1)
    values = [-0.0, 0.0, 1.0, 2.0, 999999.0, np.nan, np.inf, 5.0]
    samples = rng.choice(
        values, 60_000, p=[0.03, 0.03, 0.052, 0.036, 0.3, 0.01, 0.01, 0.532]
    )
    pdf = pd.DataFrame(
        {
            "spiky": np.where(samples == 5, rng.normal(size=60_000), samples),
            "skewed": rng.lognormal(0, 3, 60_000),
            "void": np.nan,
        }
    )
    return pdf, to_spark(spark, pdf, 7)


def test_approx_quantiles_are_within_rank_error(sketched):
    pdf, df = sketched
    rows = sketches.approx_quantiles(df, list(pdf)).collect()
    assert len(rows) == 21
    for name, pct, n_values, value in rows:
        values = pdf[name][np.isfinite(pdf[name])]
        assert n_values == len(values) and (value is None) == (n_values == 0)
        if n_values:
            assert (values < value).sum() <= (pct / 100 + 0.001) * n_values + 1
            assert (values <= value).sum() >= (pct / 100 - 0.001) * n_values - 1 and (
                values == value
            ).any()


def test_distinct_counts_are_within_five_percent(spark, sketched):
    pdf, df = sketched
    for name, n_values, n_distinct in sketches.distinct_counts(df).collect():
        assert n_values == pdf[name].count() and n_distinct == pytest.approx(
            pdf[name].nunique(), rel=0.05
        )
    large_ids = spark.range(2**60, 2**60 + 100).selectExpr(
        "id", "IF(id % 2 = 0, 0D, -0D) AS zero", "'' AS text"
    )
    assert collect_tuples(sketches.distinct_counts(large_ids)) == [
        ("id", 100, 100),
        ("text", 100, 1),
        ("zero", 100, 1),
    ]


def test_approx_frequent_values_returns_only_heavy_hitters(sketched):
    pdf, df = sketched
    actual = sketches.approx_frequent_values(df, list(pdf)).collect()
    assert sorted(row[:2] for row in actual) == [
        ("spiky", 0.0),
        ("spiky", 1.0),
        ("spiky", 999999.0),
    ]
    for _, value, n_values, estimate in actual:
        assert abs(estimate - (pdf["spiky"] == value).sum()) <= 0.01 * n_values
