"""Update the application tables with incoming corrections and loan outcomes."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import (
    FEED_TABLE,
    ID,
    LABEL_COL,
    MESSAGE_ORDER_COLUMNS,
    OUTCOMES_TABLE,
    TEST_TABLE,
    TRAIN_TABLE,
)
from creditloom.functions.cleaning import quoted
from creditloom.operators.versions import (
    get_latest_versions,
    get_latest_outcomes,
    filter_received_between,
    filter_valid_outcomes,
)
from creditloom.session import new_scratch_dir
from creditloom.sources.batches import MergeOnReadTable
from creditloom.sources.tables import read_table, require_distinct_dirs, write_table

# Size of the bitmap filter for ids that may have changed. It is broadcast as at most 2**20 64-bit words.
FILTER_BITS = 2**26


class ApplicationTable:
    """Applications to score, maintained by upserting daily feed messages into a published table.

    In addition to the features, each row has the `message_id` and `changed_at` of its version, and a `change_kind`:
    'kept', 'updated' or 'inserted'. Any feed message takes precedence over the published row.
    """

    def __init__(self, spark: SparkSession, path: str, published_df: DataFrame) -> None:
        initial_df = published_df.selectExpr(
            "*",
            "'kept' AS change_kind",
            "bigint(NULL) AS message_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        )
        self._table = MergeOnReadTable(
            spark, path, initial_df.schema, [ID], MESSAGE_ORDER_COLUMNS
        )
        self._table.start_from(initial_df)

    def merge(self, feed_df: DataFrame, through: datetime.date) -> None:
        """Upsert the messages received after the last merged date, up to and including `through`.

        `through` must be a completed day. Already merged dates are skipped, so the operation is idempotent.
        """
        last_merged_date = max(
            map(datetime.date.fromordinal, self._table.changes.numbers()), default=None
        )
        if last_merged_date is not None and through <= last_merged_date:
            return
        published_df = self._table.snapshots.read_last().where(
            "change_kind <> 'inserted'"
        )
        published_ids = published_df.select(ID, F.lit("updated").alias("change_kind"))
        latest_df = get_latest_versions(
            filter_received_between(feed_df, last_merged_date, through)
        )
        self._table.merge(
            latest_df.join(published_ids, ID, "left").fillna(
                "inserted", ["change_kind"]
            ),
            through.toordinal(),
        )

    def read(self) -> DataFrame:
        """Return the current version of every application."""
        return self._table.read()


def build_next_training_rows(
    train_df: DataFrame, test_df: DataFrame, feed_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Return every application that has both features and a label, using the schema of `train_df`.

    A row's features all come from one source: the latest feed version, else `test_df`, else `train_df`. The label
    comes from the latest outcome, else `train_df`. The added `feature_source` and `label_source` record the origin.
    Most `train_df` rows match no other table and are never shuffled; the rest are shuffled at most once.
    """
    feature_fields = [field for field in train_df.schema if field.name != LABEL_COL]
    latest_outcomes_df = get_latest_outcomes(outcomes_df).withColumnRenamed(
        LABEL_COL, "_outcome"
    )

    def select_features(df: DataFrame, source: str) -> DataFrame:
        columns = [
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in feature_fields
        ]
        return df.selectExpr(*columns, f"'{source}' AS feature_source")

    def with_labels(df: DataFrame) -> DataFrame:
        label_expr = f"CAST(coalesce(_outcome, {LABEL_COL}) AS {train_df.schema[LABEL_COL].dataType.simpleString()}) AS {LABEL_COL}"
        columns = [
            label_expr if name == LABEL_COL else quoted(name)
            for name in train_df.columns
        ]
        source_expr = "IF(_outcome IS NULL, 'train', 'outcome') AS label_source"
        return df.join(latest_outcomes_df, ID, "left").selectExpr(
            *columns, "feature_source", source_expr
        )

    feed_ids = feed_df.select(ID).dropna().distinct()
    updates_df = select_features(get_latest_versions(feed_df), "feed").unionByName(
        select_features(test_df, "test").join(feed_ids, ID, "anti")
    )
    update_ids = feed_ids.union(test_df.select(ID))
    candidates_df, unmatched_df = _split_by_id_bitmap(
        train_df, update_ids.union(filter_valid_outcomes(outcomes_df).select(ID))
    )
    unchanged_df = candidates_df.join(update_ids, ID, "anti").withColumn(
        "feature_source", F.lit("train")
    )
    changed_df = updates_df.join(train_df.select(ID, LABEL_COL), ID, "left")
    passthrough_df = unmatched_df.selectExpr(
        "*", "'train' AS feature_source", "'train' AS label_source"
    )
    return (
        with_labels(changed_df)
        .union(with_labels(unchanged_df))
        .union(passthrough_df)
        .dropna(subset=[ID, LABEL_COL])
    )


def _split_by_id_bitmap(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `ids` and rows that definitely do not, without shuffling either part.

    Uses a single-hash Bloom filter. Its size is bounded, so more ids only add false positives to the first part.
    """
    bit_index = f"pmod(xxhash64({ID}), {FILTER_BITS})"
    word_index = f"shiftright({bit_index}, 6)"
    mask = f"shiftleft(1L, int({bit_index} % 64))"
    matched_ids = df.select(ID).join(ids, ID, "semi")
    bitmap = F.broadcast(
        matched_ids.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
    )
    is_set = F.expr(f"{word_index} = _word AND (_bits & {mask}) <> 0")
    return df.join(bitmap, is_set, "semi"), df.join(bitmap, is_set, "anti")


def stage_next_training_table(
    spark: SparkSession, data_root: str, staging: str
) -> DataFrame:
    """Stage the output of `build_next_training_rows` as the training table to publish, and return those rows.

    The two source columns are not staged because they are not features. The rows are materialized once in
    shared storage, and both the staged table and the returned DataFrame are read from there.
    """
    require_distinct_dirs(spark, data_root, staging)
    training_df = build_next_training_rows(
        *(
            read_table(spark, data_root, name)
            for name in (TRAIN_TABLE, TEST_TABLE, FEED_TABLE, OUTCOMES_TABLE)
        )
    )
    training_df = write_table(
        training_df, new_scratch_dir(spark, "next-training"), TRAIN_TABLE
    )
    write_table(
        training_df.drop("feature_source", "label_source"), staging, TRAIN_TABLE
    )
    return training_df
