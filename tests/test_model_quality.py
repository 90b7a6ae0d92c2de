"""Check that the training reports, run with their full settings, meet the lender's model quality thresholds."""

from math import log

import pytest

from creditloom.catalog import OUTCOMES_TABLE
from creditloom.operators.versions import get_latest_outcomes
from creditloom.plans import modelling, scoring
from creditloom.sources.tables import read_table
from tests.support import pairwise_auc

MIN_AUC = {"logistic": 0.72, "forest": 0.80, "boosted": 0.83}


def split_by_subset(scores_df):
    rows = scores_df.toPandas()
    assert (
        len(rows) == 10_000
        and (rows["prediction"] == (rows["probability"] > 0.5)).all()
    )
    return rows[rows["subset"] == "train"], rows[rows["subset"] == "holdout"]


@pytest.mark.parametrize(("name", "tolerance"), [("logistic", 0.005), ("forest", 0.01)])
def test_mean_probabilities_match_the_default_rate(spark, medium_root, name, tolerance):
    train, holdout = split_by_subset(
        getattr(modelling, f"{name}_fit_and_score")(spark, medium_root)
    )
    assert train["probability"].mean() == pytest.approx(
        train["label"].mean(), abs=tolerance
    )
    assert pairwise_auc(holdout["label"], holdout["probability"]) >= MIN_AUC[name]


def test_boosting_with_low_learning_rate_avoids_extreme_probabilities(
    spark, medium_root
):
    train, holdout = split_by_subset(
        modelling.boosted_fit_and_score(spark, medium_root)
    )
    assert (
        train["probability"].between(0.15, 0.85).all()
        and 0.20 <= train["probability"].mean() <= 0.27
    )
    assert pairwise_auc(holdout["label"], holdout["probability"]) >= MIN_AUC["boosted"]


def test_balanced_weights_meet_minimum_recall_per_class(spark, medium_root):
    train, holdout = split_by_subset(
        modelling.class_weighted_logistic(spark, medium_root)
    )
    assert train.groupby("label")["probability"].mean().sum() == pytest.approx(
        1, abs=0.02
    )
    assert (holdout["prediction"] == holdout["label"]).groupby(
        holdout["label"]
    ).mean().min() >= 0.5


@pytest.mark.parametrize(
    "job", [modelling.random_forest_job, modelling.boosted_trees_job]
)
def test_tree_jobs_meet_minimum_auc_on_ten_percent_sample(spark, large_root, job):
    [row] = job(spark, large_root).collect()
    assert (
        row.n_train == 8076
        and row.tp + row.fn == row.n_positive
        and row.auc >= MIN_AUC[row.model]
    )


def test_forest_importance_is_high_for_debt_ratio_and_low_for_document_flags(
    spark, medium_root
):
    ranked = (
        modelling.forest_feature_importance(spark, medium_root)
        .toPandas()
        .set_index("column_name")
    )
    assert (
        ranked.loc["debt_ratio", "importance_rank"] <= 3
        and ranked.loc["ext_risk_2", "importance_rank"] <= 12
    )
    assert (
        ranked["importance"].sum() == pytest.approx(1)
        and ranked["importance"].filter(like="flag_doc").sum() < 0.03
    )


def test_boosting_train_loss_decreases_monotonically(spark, medium_root):
    curve = (
        modelling.boosting_loss_curve(spark, medium_root)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    losses = curve[["train_loss", "holdout_loss"]]
    assert (
        losses.loc[0].tolist() == pytest.approx([log(2)] * 2)
        and curve["train_loss"].is_monotonic_decreasing
    )
    assert (
        losses.loc[1].between(0.684, 0.687).all()
        and losses.loc[100].between(0.26, 0.35).all()
    )


def test_tuning_applies_early_stopping(spark, medium_root):
    for row in modelling.tune_boosted_trees(spark, medium_root).collect():
        assert row.rounds_run == min(100, row.best_round + 10) and row.auc >= 0.80
        if row.rate == 0.01:
            assert row.best_round == 100 and 0.27 <= row.holdout_loss <= 0.36
        else:
            assert row.holdout_loss < 0.22


def test_auc_improves_with_sample_size(spark, medium_root):
    curve = {
        row.sample_pct: row
        for row in modelling.sample_size_learning_curve(spark, medium_root).collect()
    }
    assert (
        curve[100].auc > curve[10].auc
        and curve[100].auc >= MIN_AUC["logistic"]
        and curve[100].accuracy >= 0.89
    )


def test_new_application_scores_meet_minimum_auc_on_latest_outcomes(spark, medium_root):
    scores_df = scoring.score_new_applications(spark, medium_root)
    labelled = scores_df.join(
        get_latest_outcomes(read_table(spark, medium_root, OUTCOMES_TABLE)),
        "sk_id_curr",
    ).toPandas()
    assert scores_df.count() == 3 * 1500
    for name, rows in labelled.groupby("model"):
        assert pairwise_auc(rows["target"], rows["probability"]) >= MIN_AUC[name]
