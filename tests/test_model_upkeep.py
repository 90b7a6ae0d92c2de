"""Compare the scorecard, recalibration, model promotion and stacking with reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from creditloom.functions import constants
from creditloom.models.scorecard import apply_scorecard, fit_scorecard
from creditloom.operators.calibration import calibrate_score, fit_isotonic
from creditloom.operators.roles import ColumnRoles
from creditloom.plans import scoring
from creditloom.sources.tables import write_table
from tests.brute_force import sigmoid
from tests.datasets import make_applicants, to_spark
from tests.support import collect_tuples


def fit_reference_ridge(features, label, penalty):
    design = np.column_stack([features, np.ones(len(label))])
    weights = np.zeros(features.shape[1] + 1)
    ridge = np.diag([2 * penalty] * features.shape[1] + [0])
    for _ in range(30):
        p = sigmoid(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design / len(label) + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (p - label) / len(label) + ridge @ weights
        )
    return weights


def test_scorecard_matches_reference_implementation(spark):
    columns = ["sk_id_curr", "target", "debt", "shop", "constant"]
    train = make_applicants(900)[columns]
    test = make_applicants(60, seed=1)[columns].replace({"shop": {"b": "new"}})
    test.loc[:1, "debt"] = [-5.0, 99.0]

    debt_bins = (
        10 * (train["debt"].rank(method="min") - 1) // train["debt"].count()
    ).fillna(-1)
    bin_edges = train.groupby(debt_bins)["debt"].min().dropna()
    test_debt_bins = bin_edges.index[
        np.maximum(np.searchsorted(bin_edges, test["debt"], "right") - 1, 0)
    ]
    shop_bins = [pdf["shop"].fillna("").replace("", "unknown") for pdf in (train, test)]
    woe_columns = []
    for train_bins, test_bins in (
        (debt_bins, pd.Series(test_debt_bins).where(test["debt"].notna(), -1)),
        shop_bins,
    ):
        counts = pd.crosstab(train_bins, train["target"]) + 0.5
        woe_by_bin = np.log(counts[1] / counts[1].sum() / (counts[0] / counts[0].sum()))
        woe_columns.append((train_bins.map(woe_by_bin), test_bins.map(woe_by_bin)))
    train_woe, test_woe = (
        np.column_stack(pair) for pair in zip(*woe_columns, strict=True)
    )
    weights = fit_reference_ridge(train_woe, train["target"].to_numpy(), 0.0005)
    margin = np.nan_to_num(test_woe) @ weights[:-1] + weights[-1]

    df = to_spark(spark, train)
    roles = ColumnRoles.of(df.schema)
    actual = (
        apply_scorecard(fit_scorecard(df, roles), to_spark(spark, test), roles)
        .toPandas()
        .sort_values(roles.key)
    )
    assert (
        set(actual["n_features"]) == {2}
        and actual["n_ungrouped"].tolist() == np.isnan(test_woe).sum(axis=1).tolist()
    )
    assert actual["probability"].to_numpy() == pytest.approx(sigmoid(margin), rel=1e-8)
    assert actual["points"].to_numpy() == pytest.approx(
        600 - 20 * (margin + np.log(50)) / np.log(2), rel=1e-9
    )


def test_high_cardinality_bins_are_joined_without_collecting(spark, monkeypatch):
    df = to_spark(spark, make_applicants(600)[["sk_id_curr", "target", "debt", "shop"]])
    df = df.withColumns(
        {
            name: F.concat(F.lit(name), F.col("sk_id_curr") % 400)
            for name in ("account", "card")
        }
    )
    roles = ColumnRoles.of(df.schema)
    test_df = df.withColumn("card", F.when(F.col("sk_id_curr") % 3 > 0, F.col("card")))

    def compute_scores():
        return np.array(
            sorted(apply_scorecard(fit_scorecard(df, roles), test_df, roles).collect())
        )

    inline_scores = compute_scores()
    original_collect = type(df).collect
    row_counts = []

    def counting_collect(frame):
        rows = original_collect(frame)
        row_counts.append(0 if roles.key in frame.columns else len(rows))
        return rows

    monkeypatch.setattr(constants, "MAX_INLINE_KEYS", 50)
    monkeypatch.setattr(type(df), "collect", counting_collect)
    assert compute_scores() == pytest.approx(inline_scores, rel=1e-8)
    assert (
        set(inline_scores[:, 1]) == {4}
        and inline_scores[:, 2].any()
        and 0 < max(row_counts) <= 50
    )


def test_scorecard_scores_edge_case_applications(spark, awkward_root):
    rows = scoring.build_scorecard(spark, awkward_root).toPandas()
    assert (
        rows["probability"].between(0, 1).all()
        and rows["points"].corr(rows["probability"], "pearson") < -0.5
    )


def test_calibration_matches_isotonic_regression_with_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"raw": rng.integers(0, 60, 500) / 60})
    pdf["label"] = (rng.random(500) < pdf["raw"] ** 2).astype(int)
    score_stats = pdf.groupby("raw")["label"].agg(["sum", "count"])
    sums, counts = (
        np.append(0, score_stats[name].cumsum()) for name in ("sum", "count")
    )
    isotonic_values = [
        max(
            min(
                (sums[b] - sums[a]) / (counts[b] - counts[a])
                for b in range(i + 1, len(sums))
            )
            for a in range(i + 1)
        )
        for i in range(len(score_stats))
    ]

    df = spark.createDataFrame(pdf)
    grid_df = spark.range(-5, 130).select((F.col("id") / 120).alias("raw"))
    calibrated = calibrate_score(fit_isotonic(df, "raw", "label"), F.col("raw"))
    raw, actual = zip(*collect_tuples(grid_df.select("raw", calibrated)), strict=True)
    assert actual == pytest.approx(np.interp(raw, score_stats.index, isotonic_values))
    assert grid_df.select(
        calibrate_score(fit_isotonic(df.limit(0), "raw", "label"), F.col("raw"))
    ).first() == (None,)


def test_recalibration_preserves_ranking_per_model(spark, awkward_root):
    for _, rows in (
        scoring.recalibrate_scores(spark, awkward_root).toPandas().groupby("model_name")
    ):
        calibrated = rows.sort_values("raw_probability")["probability"]
        assert (
            calibrated.is_monotonic_increasing
            and calibrated.between(0, 1).all()
            and calibrated.nunique() > 1
        )
