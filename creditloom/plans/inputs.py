"""Loaders for the input tables and stored models used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import (
    LABEL_COL,
    MAIN_SCORE_COL,
    OUTLET_COL,
    TEST_TABLE,
    TRAIN_TABLE,
    TREES_TABLE,
    WEIGHTS_TABLE,
)
from creditloom.functions.cleaning import filled_category, finite_or_null_sql
from creditloom.models.linear import LinearModel
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.roles import ColumnRoles
from creditloom.sources.tables import read_table


def load_labelled(spark: SparkSession, data_root: str) -> tuple[DataFrame, ColumnRoles]:
    """Load the labelled historical applications and their column roles."""
    df = read_table(spark, data_root, TRAIN_TABLE)
    return df, ColumnRoles.of(df.schema)


def load_unlabelled(
    spark: SparkSession, data_root: str
) -> tuple[DataFrame, ColumnRoles]:
    """Load the new applications to be scored and their column roles."""
    df = read_table(spark, data_root, TEST_TABLE)
    return df, ColumnRoles.of(df.schema)


def load_bureau_scored(spark: SparkSession, data_root: str) -> DataFrame:
    """Load each labelled application's ID, outlet and label, with the main bureau score as `probability`."""
    df, roles = load_labelled(spark, data_root)
    return df.selectExpr(
        roles.key,
        f"{filled_category(OUTLET_COL)} AS {OUTLET_COL}",
        f"{finite_or_null_sql(MAIN_SCORE_COL)} AS probability",
        f"{LABEL_COL} AS label",
    )


def load_logistic_model(spark: SparkSession, data_root: str) -> LinearModel:
    """Load the production logistic regression model."""
    return LinearModel.from_table(read_table(spark, data_root, WEIGHTS_TABLE))


def load_tree_ensemble(
    spark: SparkSession, data_root: str, model_name: str
) -> TreeEnsemble:
    """Load a production tree ensemble by name: 'forest' or 'boosted'."""
    nodes_df = read_table(spark, data_root, TREES_TABLE).where(
        F.col("model_name") == model_name
    )
    return TreeEnsemble.from_table(nodes_df, averaged=model_name == "forest")
