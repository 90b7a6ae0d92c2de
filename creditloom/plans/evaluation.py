"""Evaluation reports on how well the bureau scores and the stored models predict default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import (
    BUREAU_SCORE_COLUMNS,
    ID,
    LABEL_COL,
    OUTCOMES_TABLE,
    OUTLET_COL,
)
from creditloom.functions.scores import CONFUSION_COLUMNS
from creditloom.models.base import score, score_with_models
from creditloom.operators import evaluation, ranking
from creditloom.operators.evaluation import classification_report, for_every
from creditloom.operators.versions import get_latest_outcomes
from creditloom.plans.inputs import (
    load_bureau_scored,
    load_labelled,
    load_logistic_model,
    load_tree_ensemble,
    load_unlabelled,
)
from creditloom.sources.tables import read_table

SCORE_COLUMN = "score_column"


def _load_bureau_scores(spark: SparkSession, data_root: str) -> DataFrame:
    df, roles = load_labelled(spark, data_root)
    return evaluation.scores_of_columns(
        df, BUREAU_SCORE_COLUMNS, roles.label, SCORE_COLUMN
    )


def classification_metrics(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each bureau score's confusion matrix, accuracy, and binary and weighted F1, predicting default above 0.5."""
    metrics_df = classification_report(
        _load_bureau_scores(spark, data_root), [SCORE_COLUMN]
    )
    report_df = for_every(
        metrics_df, SCORE_COLUMN, BUREAU_SCORE_COLUMNS, ["n_rows", *CONFUSION_COLUMNS]
    )
    return report_df.select(
        SCORE_COLUMN,
        "n_rows",
        *CONFUSION_COLUMNS,
        "accuracy",
        "f1_binary",
        "f1_weighted",
    )


def bootstrap_metric_intervals(spark: SparkSession, data_root: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each bureau score's accuracy and F1, to tell real differences from noise."""
    return evaluation.bootstrap_intervals(
        classification_metrics(spark, data_root), SCORE_COLUMN
    )


def threshold_sweep(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each bureau score's metrics at 101 thresholds, since 0.5 is a poor choice for imbalanced classes."""
    return evaluation.threshold_sweep(
        _load_bureau_scores(spark, data_root), SCORE_COLUMN, BUREAU_SCORE_COLUMNS
    )


def ranking_metrics(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each bureau score's exact ROC AUC, Kolmogorov-Smirnov statistic and average precision."""
    metrics_df = ranking.evaluate(_load_bureau_scores(spark, data_root), [SCORE_COLUMN])
    report_df = for_every(
        metrics_df, SCORE_COLUMN, BUREAU_SCORE_COLUMNS, ["n_positive", "n_negative"]
    )
    return report_df.select(
        SCORE_COLUMN, "n_positive", "n_negative", "auc", "ks", "average_precision"
    )


def score_decile_gains(spark: SparkSession, data_root: str) -> DataFrame:
    """Build the gains table for the main bureau score, showing the defaults captured in each risk decile."""
    return ranking.gains_table(load_bureau_scored(spark, data_root), ID)


def metrics_by_outlet(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the main bureau score's confusion matrix, accuracy and F1 per outlet, to find where it underperforms."""
    return classification_report(
        load_bureau_scored(spark, data_root), [OUTLET_COL]
    ).drop("brier")


def approx_auc_by_outlet(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate the main bureau score's ROC AUC per outlet, to within 0.005 regardless of outlet size."""
    return ranking.approximate_auc(load_bureau_scored(spark, data_root), [OUTLET_COL])


def approval_cutoff_by_outlet(spark: SparkSession, data_root: str) -> DataFrame:
    """Find each outlet's most permissive cutoff on the main bureau score that keeps defaults within 5% of approvals."""
    return ranking.approval_cutoffs(load_bureau_scored(spark, data_root), [OUTLET_COL])


def calibration_table(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare the stored logistic model's predicted probabilities with observed default rates in ten bins."""
    df, roles = load_labelled(spark, data_root)
    return evaluation.calibration(
        score(load_logistic_model(spark, data_root), df, roles, [roles.as_label()])
    )


def backtest_stored_trees(spark: SparkSession, data_root: str) -> DataFrame:
    """Evaluate both stored tree ensembles on the new applications that now have a known outcome."""
    df, roles = load_unlabelled(spark, data_root)
    models = {
        name: load_tree_ensemble(spark, data_root, name)
        for name in ("boosted", "forest")
    }
    # Score before joining, so the join shuffles a few columns instead of full application rows.
    scored_df = score_with_models(models, df, roles, [roles.key])
    outcomes_df = get_latest_outcomes(
        read_table(spark, data_root, OUTCOMES_TABLE)
    ).withColumnRenamed(LABEL_COL, "label")
    metrics_df = classification_report(scored_df.join(outcomes_df, ID), ["model"])
    report_df = for_every(
        metrics_df, "model", list(models), ["n_rows", *CONFUSION_COLUMNS]
    )
    return report_df.select(
        F.col("model").alias("model_name"),
        "n_rows",
        *CONFUSION_COLUMNS,
        "accuracy",
        "f1_binary",
        "brier",
    )
