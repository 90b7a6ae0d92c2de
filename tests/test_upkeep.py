import datetime

import pytest
from pyspark.sql import functions as F

from creditloom.catalog import FEED_TABLE, TEST_TABLE, TRAIN_TABLE
from creditloom.jobs.maintenance import ApplicationTable, stage_next_training_table
from creditloom.jobs.profiling import DailyProfile
from creditloom.plans import sql
from creditloom.sources.tables import read_table
from tests.support import assert_same_rows, run_reference_sql

DAY = datetime.date(2025, 5, 1)


def test_incremental_loads_reject_incomplete_day(spark, small_root, tmp_path):
    feed_df = read_table(spark, small_root, FEED_TABLE)
    today = datetime.datetime.now(datetime.UTC).date()
    profile = DailyProfile(spark, f"{tmp_path}/profile")
    table = ApplicationTable(
        spark, f"{tmp_path}/table", read_table(spark, small_root, TEST_TABLE)
    )
    for load in (profile.load, table.merge):
        with pytest.raises(ValueError, match="not over"):
            load(feed_df, through=today)
    assert profile.loaded_through() is None


def test_merge_is_idempotent_and_independent_of_batching(spark, awkward_root, tmp_path):
    feed_df = read_table(spark, awkward_root, FEED_TABLE)
    published_df = read_table(spark, awkward_root, TEST_TABLE)
    for cutoff in (
        "2025-01-20",
        "2025-03-01",
        "2025-03-01",
        "2025-02-01",
        "2026-01-01",
    ):
        table = ApplicationTable(spark, str(tmp_path), published_df)
        table.merge(feed_df, through=datetime.date.fromisoformat(cutoff))
    expected = run_reference_sql(
        sql.load_report_sql("upsert_applications"), awkward_root
    )
    assert_same_rows(table.read().select(expected.column_names), expected)
    assert set(published_df.dtypes) <= set(table.read().dtypes)


def test_staged_training_table_preserves_schema(spark, awkward_root, tmp_path):
    train_df = read_table(spark, awkward_root, TRAIN_TABLE)
    with pytest.raises(ValueError, match="itself"):
        stage_next_training_table(spark, awkward_root, awkward_root)
    for _ in range(2):
        staged_df = stage_next_training_table(spark, awkward_root, str(tmp_path))
    stored_df = read_table(spark, str(tmp_path), TRAIN_TABLE)
    assert (
        stored_df.dtypes == train_df.dtypes and stored_df.count() == staged_df.count()
    )
    assert train_df.join(stored_df, "sk_id_curr", "anti").isEmpty()
    assert "Join" not in staged_df._jdf.queryExecution().executedPlan().toString()


def test_daily_profile_does_not_reprocess_loaded_days(spark, awkward_root, tmp_path):
    feed_df = read_table(spark, awkward_root, FEED_TABLE)
    profile = DailyProfile(spark, str(tmp_path))
    watermark = datetime.date(2025, 2, 1)
    for cutoff in (watermark, watermark, datetime.date(2025, 1, 20)):
        profile.load(feed_df, through=cutoff)
    snapshot = profile.read().toArrow()
    assert profile.loaded_through() == watermark

    profile.load(
        feed_df.where(F.to_date("received_at") > F.lit(watermark)),
        through=datetime.date(2026, 1, 1),
    )
    assert_same_rows(
        profile.read().where(F.col("load_date") <= F.lit(watermark)),
        snapshot,
        tolerance=0,
    )
    assert_same_rows(
        profile.read(),
        run_reference_sql(
            sql.load_report_sql("incremental_daily_profile"), awkward_root
        ),
    )
