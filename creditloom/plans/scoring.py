"""Reports that score applications with stored models and explain the scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import CREDIT_COL, MAIN_SCORE_COL, OUTLET_COL, REGION_COL
from creditloom.functions.cleaning import filled_category, is_finite_sql
from creditloom.functions.scores import sigmoid
from creditloom.jobs.scoring import score_with_saved_models, train_and_save
from creditloom.models import dependence, explain
from creditloom.models.base import score, with_prediction
from creditloom.models.scorecard import apply_scorecard, fit_scorecard
from creditloom.operators.calibration import calibrate_score, fit_isotonic
from creditloom.operators.portfolio import forecast_losses
from creditloom.operators.ranking import riskiest
from creditloom.plans.inputs import (
    load_labelled,
    load_logistic_model,
    load_tree_ensemble,
    load_unlabelled,
)
from creditloom.session import run_in_parallel, new_scratch_dir
from creditloom.sources.tables import write_table


def score_stored_logistic(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the stored logistic model's margin, probability and predicted class for each new application."""
    df, roles = load_unlabelled(spark, data_root)
    margins_df = (
        load_logistic_model(spark, data_root)
        .with_margin(df, roles)
        .select(roles.key, "margin")
    )
    return with_prediction(
        margins_df.withColumn("probability", sigmoid(F.col("margin")))
    )


def score_stored_forest(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the stored forest's probability, predicted class and votes for default for each new application."""
    df, roles = load_unlabelled(spark, data_root)
    forest = load_tree_ensemble(spark, data_root, "forest")
    tree_outputs_df = forest.with_outputs(df, roles).select(roles.key, "outputs")
    scored_df = with_prediction(
        tree_outputs_df.withColumn("probability", forest.probability(F.col("outputs")))
    )
    return scored_df.select(
        roles.key, "probability", "prediction", F.col("outputs.votes").alias("n_votes")
    )


def score_stored_boosted(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the stored boosted model's probability and predicted class for each new application."""
    df, roles = load_unlabelled(spark, data_root)
    return score(
        load_tree_ensemble(spark, data_root, "boosted"), df, roles, [roles.key]
    )


def score_new_applications(spark: SparkSession, data_root: str) -> DataFrame:
    """Train and save the three models on all labelled data, then score new applications with the saved models."""
    output_dir = new_scratch_dir(spark, "scoring")
    train_and_save(spark, data_root, f"{output_dir}/models")
    return score_with_saved_models(spark, data_root, f"{output_dir}/models", output_dir)


def build_scorecard(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit and save a points scorecard on the labelled data, then score new applications with the saved scorecard."""
    scorecard_df = write_table(
        fit_scorecard(*load_labelled(spark, data_root)),
        new_scratch_dir(spark, "scorecard"),
        "scorecard",
    )
    return apply_scorecard(scorecard_df, *load_unlabelled(spark, data_root))


def recalibrate_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Score new applications with both stored ensembles, before and after calibration to historical default rates."""
    (train_df, roles), (test_df, _) = load_labelled(spark, data_root), load_unlabelled(
        spark, data_root
    )

    def recalibrate(model_name: str) -> DataFrame:
        model = load_tree_ensemble(spark, data_root, model_name)
        raw_col = "raw_probability"
        isotonic_fit = fit_isotonic(
            model.with_probability(train_df, roles, raw_col), raw_col, roles.label
        )
        scored_df = model.with_probability(test_df, roles, raw_col).select(
            roles.key, F.lit(model_name).alias("model_name"), raw_col
        )
        return scored_df.withColumn(
            "probability", calibrate_score(isotonic_fit, F.col(raw_col))
        )

    boosted_df, forest_df = run_in_parallel(
        spark, {name: partial(recalibrate, name) for name in ("boosted", "forest")}
    ).values()
    return boosted_df.union(forest_df)


def logistic_reason_codes(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the three features that increase each new applicant's risk most under the stored logistic model."""
    return explain.reason_codes(
        load_logistic_model(spark, data_root), *load_unlabelled(spark, data_root)
    )


def boosted_column_contributions(spark: SparkSession, data_root: str) -> DataFrame:
    """Attribute each new applicant's margin to features along the stored boosted model's decision paths."""
    return load_tree_ensemble(spark, data_root, "boosted").contributions(
        *load_unlabelled(spark, data_root)
    )


def permutation_importance(spark: SparkSession, data_root: str) -> DataFrame:
    """Measure the increase in the stored logistic model's Brier score when each feature is permuted."""
    return explain.permutation_importance(
        load_logistic_model(spark, data_root), *load_labelled(spark, data_root)
    )


def partial_dependence(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the stored boosted model's mean risk and changed decisions with a feature fixed for all new applicants."""
    return dependence.partial_dependence(
        load_tree_ensemble(spark, data_root, "boosted"),
        *load_unlabelled(spark, data_root),
    )


def portfolio_loss_forecast(spark: SparkSession, data_root: str) -> DataFrame:
    """Forecast expected and tail losses on new applications by region, using the stored logistic model."""
    df, roles = load_unlabelled(spark, data_root)
    scored_df = load_logistic_model(spark, data_root).with_probability(df, roles)
    forecast_df = forecast_losses(scored_df, roles.key, REGION_COL, CREDIT_COL)
    return forecast_df.selectExpr(
        f"IF({REGION_COL} IS NULL, 'all', 'region') AS scope", "*"
    ).fillna("all", REGION_COL)


def review_queue_by_outlet(spark: SparkSession, data_root: str) -> DataFrame:
    """Rank the riskiest 5% of each outlet's new applications by the main bureau score for manual review."""
    df, roles = load_unlabelled(spark, data_root)
    outlet_expr = f"{filled_category(OUTLET_COL)} AS {OUTLET_COL}"
    scored_df = df.where(is_finite_sql(MAIN_SCORE_COL)).selectExpr(
        roles.key, outlet_expr, MAIN_SCORE_COL, CREDIT_COL
    )
    return riskiest(scored_df, OUTLET_COL, MAIN_SCORE_COL, roles.key).select(
        roles.key, OUTLET_COL, "queue_place", MAIN_SCORE_COL, CREDIT_COL
    )
