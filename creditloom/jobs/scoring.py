"""Batch scoring of new applications, either with saved models or end to end from a CSV export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.catalog import TEST_TABLE, TRAIN_TABLE
from creditloom.jobs.ingest import convert_csv
from creditloom.models.base import score, score_with_models
from creditloom.models.boosting import Settings
from creditloom.models.forest import ForestSettings
from creditloom.models.learners import LEARNERS, fit_models
from creditloom.operators.roles import ColumnRoles
from creditloom.session import run_in_parallel
from creditloom.sources.tables import publish, read_table, write_table

SCORES_TABLE = "scores"


def train_and_save(
    spark: SparkSession,
    data_root: str,
    models: str,
    names: Sequence[str] = tuple(LEARNERS),
    boosting: Settings | None = None,
    forest: ForestSettings | None = None,
) -> None:
    """Fit the named learners on all labelled applications, and save each under `<models>/<name>`."""
    applications = read_table(spark, data_root, TRAIN_TABLE)
    fitted_models = fit_models(
        applications, ColumnRoles.of(applications.schema), names, boosting, forest
    )
    run_in_parallel(
        spark,
        {
            name: partial(model.save, spark, f"{models}/{name}")
            for name, model in fitted_models.items()
        },
    )


def score_with_saved_models(
    spark: SparkSession,
    data_root: str,
    models: str,
    output_root: str,
    names: Sequence[str] = tuple(LEARNERS),
) -> DataFrame:
    """Score the unlabelled applications with each saved model and write the `scores` table under `output_root`."""
    loaded_models = run_in_parallel(
        spark,
        {
            name: partial(LEARNERS[name].load, spark, f"{models}/{name}")
            for name in names
        },
    )
    applications = read_table(spark, data_root, TEST_TABLE)
    roles = ColumnRoles.of(applications.schema)
    return write_table(
        score_with_models(loaded_models, applications, roles, [roles.key]),
        output_root,
        SCORES_TABLE,
    )


def score_export(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    schema: StructType,
    staging_dir: str,
    data_root: str,
) -> DataFrame:
    """Convert and publish a CSV export, train logistic regression on it, and score every row with a non-null id.

    `csv_paths` maps table names to CSV paths and must include the training table. Only that table's rows labelled
    0 or 1 are used for training. The result is also written to the `scores` table under `data_root`.
    """
    convert_csv(spark, csv_paths, staging_dir, schema)
    publish(spark, staging_dir, data_root, list(csv_paths))

    roles = ColumnRoles.of(schema)
    tables = [
        read_table(spark, data_root, name).withColumn("table_name", F.lit(name))
        for name in csv_paths
    ]
    applications = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    ).dropna(subset=[roles.key])
    train_df = applications.where(
        (F.col("table_name") == TRAIN_TABLE) & F.col(roles.label).isin(0, 1)
    )
    model = fit_models(train_df, roles, ["logistic"])["logistic"]
    return write_table(
        score(model, applications, roles, ["table_name", roles.key, roles.label]),
        data_root,
        SCORES_TABLE,
    )
