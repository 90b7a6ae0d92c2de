"""Data profiling and feature screening reports for the application tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import (
    KEY_FEATURE_COLUMNS,
    ID,
    LABEL_COL,
    TEST_TABLE,
    TRAIN_TABLE,
)
from creditloom.jobs.profiling import profile_table
from creditloom.operators import drift, histograms, profile, screening, sketches, splits
from creditloom.plans.inputs import load_labelled, load_unlabelled
from creditloom.session import new_scratch_dir
from creditloom.sources.tables import read_table


def preview_rows(spark: SparkSession, data_root: str) -> DataFrame:
    """Return a deterministic preview: the 20 applications with the lowest IDs in each table."""
    previews = []
    for table_name in (TRAIN_TABLE, TEST_TABLE):
        df = read_table(spark, data_root, table_name)
        label = (
            F.col(LABEL_COL)
            if table_name == TRAIN_TABLE
            else F.lit(None).cast("bigint")
        )
        selected_df = df.select(
            F.lit(table_name).alias("table_name"),
            ID,
            label.alias(LABEL_COL),
            *KEY_FEATURE_COLUMNS,
        )
        previews.append(profile.preview(selected_df, 20, order_by=ID))
    return previews[0].union(previews[1])


def profile_applications(spark: SparkSession, data_root: str) -> DataFrame:
    """Profile the training table: schema, summary statistics, class counts and three histograms."""
    return profile_table(spark, data_root, new_scratch_dir(spark, "profile"))


def summary_stats(spark: SparkSession, data_root: str) -> DataFrame:
    """Return count, mean, standard deviation, min and max as one typed row per numeric or string column."""
    return profile.summarize(load_labelled(spark, data_root)[0])


def label_distribution(spark: SparkSession, data_root: str) -> DataFrame:
    """Count the repaid and defaulted loans in the training table."""
    df, roles = load_labelled(spark, data_root)
    return profile.label_distribution(df, roles.label)


def numeric_histogram(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the edges and counts of 50 equal-width bins for income, credit and age."""
    return histograms.compute_histograms(
        load_labelled(spark, data_root)[0], KEY_FEATURE_COLUMNS
    )


def summary_stats_by_class(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute summary statistics for each numeric feature, grouped by label (repaid or defaulted)."""
    df, roles = load_labelled(spark, data_root)
    return profile.summarize_numeric_columns(df, roles.measures, by=[roles.label])


def missing_value_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Report how much of each feature is imputed and whether missingness is associated with default."""
    return screening.missing_value_stats(*load_labelled(spark, data_root))


def default_rate_by_category(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare the default rate per category of each categorical feature with the overall rate."""
    return screening.category_default_rates(*load_labelled(spark, data_root))


def default_rate_by_bin(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute a 50-bin histogram of each numeric feature, including the defaults per bin."""
    df, roles = load_labelled(spark, data_root)
    return histograms.compute_histograms(df, roles.measures, label=roles.label)


def feature_correlations(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and label to find redundant and predictive features."""
    df, roles = load_labelled(spark, data_root)
    return screening.compute_correlations(
        df, [name for name in df.columns if roles.role(name) in ("numeric", "label")]
    )


def information_value(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each feature's information value (IV), the usual first screening step for a credit scorecard."""
    return screening.information_values(*load_labelled(spark, data_root))


def best_split_per_feature(spark: SparkSession, data_root: str) -> DataFrame:
    """Find the best split threshold for each numeric feature by Gini impurity."""
    df, roles = load_labelled(spark, data_root)
    return splits.best_gini_splits(df, roles.numeric, roles.label)


def train_test_drift(spark: SparkSession, data_root: str) -> DataFrame:
    """Measure per-feature drift between the training table and the applications to be scored."""
    train_df, roles = load_labelled(spark, data_root)
    return drift.feature_drift(train_df, load_unlabelled(spark, data_root)[0], roles)


def unseen_categories(spark: SparkSession, data_root: str) -> DataFrame:
    """List categories in new applications that are absent from the training table and so unknown to the models."""
    train_df, roles = load_labelled(spark, data_root)
    return drift.find_unseen_categories(
        train_df, load_unlabelled(spark, data_root)[0], roles
    )


def approx_column_quantiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate seven percentiles per numeric feature to show its distribution when outliers distort a histogram."""
    df, roles = load_labelled(spark, data_root)
    return sketches.approx_quantiles(df, roles.measures)


def approx_distinct_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate the cardinality of each column to detect ID-like columns before encoding."""
    return sketches.distinct_counts(load_labelled(spark, data_root)[0])


def approx_dominant_values(spark: SparkSession, data_root: str) -> DataFrame:
    """Find values that make up at least 5% of a numeric feature, such as sentinel values and near-constant flags."""
    df, roles = load_labelled(spark, data_root)
    return sketches.approx_frequent_values(df, roles.measures)
