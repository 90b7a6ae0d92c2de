"""Training, comparison and tuning of credit default models."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import FEED_TABLE, OUTCOMES_TABLE
from creditloom.functions.scores import CONFUSION_COLUMNS
from creditloom.jobs import training
from creditloom.jobs.forests import select_forest
from creditloom.models import explain, selection
from creditloom.models.boosting import fit_boosted
from creditloom.models.exact_tree import fit_first_tree
from creditloom.models.forest import ForestSettings, fit_forest
from creditloom.models.learners import fit_models
from creditloom.models.logistic import fit_logistic
from creditloom.models.stacking import stack
from creditloom.models.stumps import boost_stumps
from creditloom.plans.inputs import load_labelled
from creditloom.session import new_scratch_dir
from creditloom.sources.tables import read_table

# Features of the small logistic model whose coefficients can be interpreted individually.
INTERPRETABLE_COLUMNS = (
    "ext_risk_2",
    "ext_risk_3",
    "debt_ratio",
    "cnt_late_30",
    "days_birth",
    "flag_city_mismatch",
)

# First day of the out-of-time test period.
BACKTEST_START = datetime.date(2025, 3, 3)


def logistic_regression_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Train logistic regression on 80% of a 10% sample of labelled applications and return holdout metrics."""
    return training.run_model_job(spark, data_root, "logistic")


def random_forest_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Train a 100-tree random forest on 80% of a 10% sample of labelled applications and return holdout metrics."""
    return training.run_model_job(spark, data_root, "forest")


def boosted_trees_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Train 100 boosted trees on 80% of a 10% sample of labelled applications and return holdout metrics."""
    return training.run_model_job(spark, data_root, "boosted")


def compare_models(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare the three learners on the full table, prepared once, against a baseline that never predicts default."""
    report_df = training.model_report(*load_labelled(spark, data_root))
    baseline_accuracy = F.expr(
        "try_divide(n_holdout - n_positive, n_holdout) AS baseline_accuracy"
    )
    return report_df.select(
        "model",
        "n_train",
        "n_holdout",
        baseline_accuracy,
        *CONFUSION_COLUMNS,
        "accuracy",
        "f1_binary",
        "f1_weighted",
        "auc",
    )


def logistic_fit_and_score(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit logistic regression on the training set and predict each labelled application's probability and class."""
    return training.fit_and_score(
        *load_labelled(spark, data_root), fit_logistic, cache=False
    )


def class_weighted_logistic(spark: SparkSession, data_root: str) -> DataFrame:
    """Like `logistic_fit_and_score`, but with balanced class weights so that the rare default class gets predicted."""
    return training.fit_and_score(
        *load_labelled(spark, data_root),
        partial(fit_logistic, balanced=True),
        cache=False,
    )


def forest_fit_and_score(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit a random forest on the training set and predict each labelled application's probability and class."""
    return training.fit_and_score(*load_labelled(spark, data_root), fit_forest)


def boosted_fit_and_score(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit boosted trees on the training set and predict each labelled application's probability and class."""
    return training.fit_and_score(*load_labelled(spark, data_root), fit_boosted)


def stack_models(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each labelled application's out-of-fold predictions from the three learners and their stacked prediction."""
    return stack(*load_labelled(spark, data_root))


def logistic_coefficients(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit a six-feature logistic model to convergence and return its coefficients and standard errors."""
    return explain.coefficients(*load_labelled(spark, data_root), INTERPRETABLE_COLUMNS)


def forest_feature_importance(spark: SparkSession, data_root: str) -> DataFrame:
    """Rank the original columns by feature importance in a random forest fitted on all labelled applications."""
    return fit_models(*load_labelled(spark, data_root), ["forest"])[
        "forest"
    ].importances(spark)


def first_boosted_tree(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit the first boosting tree with exact split search over all features, to segment applicants interpretably."""
    return fit_first_tree(*load_labelled(spark, data_root))


def boosted_stumps(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit a scorecard of 100 boosted decision stumps, using exact split search over the numeric features."""
    return boost_stumps(*load_labelled(spark, data_root))


def boosting_loss_curve(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the training and holdout loss after each of 100 boosting rounds, saving rounds as they finish."""
    rounds = training.boost_resumably(
        *load_labelled(spark, data_root), new_scratch_dir(spark, "boosting")
    )
    return training.loss_curve(spark, rounds)


def tune_boosted_trees(spark: SparkSession, data_root: str) -> DataFrame:
    """Grid-search two tree depths and two learning rates, with early stopping on holdout loss."""
    return selection.tune_boosting(*load_labelled(spark, data_root))


def select_forest_out_of_bag(spark: SparkSession, data_root: str) -> DataFrame:
    """Score labelled applications with a shallow and a deep forest, including out-of-bag, and save the best model."""
    candidates = [
        ForestSettings(trees=100, max_depth=5),
        ForestSettings(trees=50, max_depth=10),
    ]
    return select_forest(spark, data_root, new_scratch_dir(spark, "models"), candidates)


def cross_validate_logistic(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare three L2 penalties for logistic regression by five-fold cross-validated log loss and identify the best."""
    return selection.cross_validate(*load_labelled(spark, data_root))


def sample_size_learning_curve(spark: SparkSession, data_root: str) -> DataFrame:
    """Measure the effect of sampling by fitting logistic regression on 10, 25, 50 and 100% of the training set.

    All four models are evaluated on the same holdout set.
    """
    return selection.learning_curve(*load_labelled(spark, data_root))


def out_of_time_backtest(spark: SparkSession, data_root: str) -> DataFrame:
    """Train a random forest on the feed's earlier applications and score the later ones, to test it under real drift."""
    feed_df = read_table(spark, data_root, FEED_TABLE)
    outcomes_df = read_table(spark, data_root, OUTCOMES_TABLE)
    return training.out_of_time_scores(feed_df, outcomes_df, BACKTEST_START)
