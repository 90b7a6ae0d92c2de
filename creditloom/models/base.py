"""The common model interface, with helpers for scoring and evaluating one or more models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.scores import predicted_class
from creditloom.operators.ranking import evaluate
from creditloom.operators.roles import ColumnRoles


class Model(Protocol):
    """A fitted model bundled with its feature encoding, so it can score raw applications without prior imputation."""

    def with_probability(
        self, df: DataFrame, roles: ColumnRoles, name: str = "probability"
    ) -> DataFrame:
        """Add each row's probability of default to `df`. `roles` identifies the feature columns."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a `prediction` column with the class predicted from `probability`."""
    return scored_df.withColumn("prediction", predicted_class(F.col("probability")))


def score(
    model: Model, df: DataFrame, roles: ColumnRoles, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Score `df` and return `keep_cols` along with `probability` and `prediction`."""
    return with_prediction(
        model.with_probability(df, roles).select(*keep_cols, "probability")
    )


def score_with_models(
    models: Mapping[str, Model] | Mapping[int, Model],
    df: DataFrame,
    roles: ColumnRoles,
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Like `score`, but apply all models in a single scan and return one row per input row and `model`."""
    scores = []
    for index, (name, model) in enumerate(models.items()):
        df = model.with_probability(df, roles, f"_probability_{index}")
        scores.append(
            F.struct(
                F.lit(name).alias("model"),
                F.col(f"_probability_{index}").alias("probability"),
            )
        )
    return with_prediction(df.select(*keep_cols, F.inline(F.array(*scores))))


def compute_holdout_metrics(
    models: Mapping[str, Model] | Mapping[int, Model],
    holdout: DataFrame,
    roles: ColumnRoles,
) -> DataFrame:
    """Compute all `evaluate` metrics for each `model` on a labelled holdout set."""
    return evaluate(
        score_with_models(models, holdout, roles, [roles.as_label()]), ["model"]
    )
