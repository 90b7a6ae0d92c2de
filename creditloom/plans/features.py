"""Feature preparation for raw applications: column roles, imputation, sampling, splitting and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import TEST_TABLE, TRAIN_TABLE
from creditloom.jobs.features import export_vectors
from creditloom.operators import encoding, preparation
from creditloom.operators.preparation import IS_TRAIN, SUBSET
from creditloom.operators.target_encoding import fit_target_encoding
from creditloom.plans.inputs import load_labelled, load_unlabelled
from creditloom.session import new_scratch_dir


def column_roles(spark: SparkSession, data_root: str) -> DataFrame:
    """Report each column's role and number of model inputs, to spot high-cardinality columns before training."""
    return encoding.count_model_inputs(*load_labelled(spark, data_root))


def filled_training_rows(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the label and features of each labelled application, with missing values imputed and the ID dropped."""
    df, roles = load_labelled(spark, data_root)
    return preparation.select_label_and_features(
        preparation.fill_missing(df, roles), roles
    )


def sample_rows(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the 10% sample of labelled applications used by the model jobs, with all columns."""
    df, roles = load_labelled(spark, data_root)
    return preparation.sample(df, key=roles.key)


def split_train_holdout(spark: SparkSession, data_root: str) -> DataFrame:
    """Assign each labelled application to the training or holdout set (about 80/20), based only on its ID."""
    df, roles = load_labelled(spark, data_root)
    return preparation.with_train_holdout_split(
        df.select(roles.key, roles.label), key=roles.key
    )


def class_balance_by_split(spark: SparkSession, data_root: str) -> DataFrame:
    """Report training and holdout default rates inside and outside the sample; all four should be similar."""
    df, roles = load_labelled(spark, data_root)
    return preparation.class_balance(df, key=roles.key, label=roles.label)


def category_vocabulary(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the training set's categories, ranked by frequency, with their feature vector indexes."""
    df, roles = load_labelled(spark, data_root)
    return encoding.vocabulary(
        preparation.split(df, key=roles.key)[0], roles.categorical
    )


def index_categories(spark: SparkSession, data_root: str) -> DataFrame:
    """Map the categories of the new applications to indexes fitted on all labelled applications."""
    labelled_df, roles = load_labelled(spark, data_root)
    return encoding.index_categories(
        load_unlabelled(spark, data_root)[0], labelled_df, roles
    )


def one_hot_encode(spark: SparkSession, data_root: str) -> DataFrame:
    """One-hot encode the categories of the new applications as sparse vectors, and count the unseen categories."""
    indexed_df = index_categories(spark, data_root)
    return encoding.one_hot_positions(indexed_df, key=indexed_df.columns[0])


def dense_feature_table(spark: SparkSession, data_root: str) -> DataFrame:
    """Return dense features and the label for each labelled application, fitting the encoding on training rows only."""
    df, roles = load_labelled(spark, data_root)
    split_df = preparation.with_train_holdout_split(df, key=roles.key)
    encoder = encoding.fit_encoding(split_df.where(IS_TRAIN), roles)
    label = F.col(roles.label).cast("double").alias("label")
    return encoder.with_dense(
        encoder.compact(split_df, roles.key, [roles.key, SUBSET, label])
    )


def export_feature_vectors(spark: SparkSession, data_root: str) -> DataFrame:
    """Save the encoding, export all applications as MLlib vectors, and return the vectors' non-zero entries."""
    exported_df = export_vectors(spark, data_root, new_scratch_dir(spark, "features"))
    vector = F.unwrap_udt(encoding.FEATURES)
    vector_cols = {
        "n_slots": vector["size"],
        "positions": vector["indices"],
        "entries": vector["values"],
    }
    return exported_df.withColumns(vector_cols).drop(encoding.FEATURES)


def target_encode_categories(spark: SparkSession, data_root: str) -> DataFrame:
    """Target-encode the categories of all applications, using five-fold out-of-fold rates for the labelled ones."""
    (labelled_df, roles), (unlabelled_df, _) = load_labelled(
        spark, data_root
    ), load_unlabelled(spark, data_root)
    encoder = fit_target_encoding(labelled_df, roles)
    encoded_train_df = encoder.encode_out_of_fold(
        labelled_df, [F.lit(TRAIN_TABLE).alias("table_name"), roles.key]
    )
    encoded_test_df = encoder.encode(
        unlabelled_df, [F.lit(TEST_TABLE).alias("table_name"), roles.key]
    )
    return encoded_train_df.unionByName(encoded_test_df, allowMissingColumns=True)
