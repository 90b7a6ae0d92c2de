"""Export applications as feature vectors for any learner that accepts MLlib vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import TEST_TABLE, TRAIN_TABLE
from creditloom.functions.cleaning import quoted
from creditloom.operators.encoding import Encoding, fit_encoding
from creditloom.operators.preparation import IS_TRAIN, SUBSET, with_train_holdout_split
from creditloom.operators.roles import ColumnRoles
from creditloom.sources.tables import read_table, table_path, write_table

ENCODING = "feature_encoding"
VECTORS = "feature_vectors"


def export_vectors(
    spark: SparkSession, data_root: str, output_dir: str, refit: bool = True
) -> DataFrame:
    """Write each application's `subset`, id, `label` and `features` to `feature_vectors` under `output_dir`.

    The labelled table is split into 'train' and 'holdout'; 'test' rows have no label. The encoding is fitted on
    the training rows, saved as `feature_encoding` and reloaded to build the vectors. If `refit` is false, the saved
    encoding is reused so that models trained on earlier vectors stay valid. Existing output is overwritten.
    """
    train_df = read_table(spark, data_root, TRAIN_TABLE)
    test_df = read_table(spark, data_root, TEST_TABLE)
    roles = ColumnRoles.of(train_df.schema)
    encoding_path = table_path(output_dir, ENCODING)
    train_df = with_train_holdout_split(train_df, key=roles.key)
    if refit:
        fit_encoding(train_df.where(IS_TRAIN), roles).save(spark, encoding_path)

    encoding = Encoding.load(spark, encoding_path)
    key = quoted(roles.key)
    labelled_df = encoding.compact(
        train_df,
        roles.key,
        [SUBSET, key, roles.as_label().cast("double").alias("label")],
    )
    unlabelled_df = encoding.compact(
        test_df, roles.key, [F.lit("test"), key, F.lit(None)]
    )
    return write_table(
        encoding.with_vectors(labelled_df.union(unlabelled_df)), output_dir, VECTORS
    )
