"""Maintenance runs that keep tables, profiles and models up to date."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import (
    CREDIT_COL,
    CSV_FILES_TABLE,
    CSV_LINES_TABLE,
    FEED_TABLE,
    KEY_FEATURE_COLUMNS,
    ID,
    INCOME_COL,
    LABEL_COL,
    MAIN_SCORE_COL,
    OUTLET_COL,
    TEST_TABLE,
    TRAIN_TABLE,
)
from creditloom.jobs.daily import run_daily
from creditloom.jobs.ingest import validate_export
from creditloom.jobs.maintenance import ApplicationTable, stage_next_training_table
from creditloom.jobs.profiling import DailyProfile
from creditloom.jobs.promotion import ModelRegistry, run_champion_challenger
from creditloom.plans.inputs import load_tree_ensemble
from creditloom.session import new_scratch_dir
from creditloom.sources.tables import read_table


def daily_workflow(spark: SparkSession, data_root: str) -> DataFrame:
    """Run today's workflow on the staged tables: publish, profile and compute the three models' holdout metrics."""
    return run_daily(
        spark,
        data_root,
        new_scratch_dir(spark, "daily"),
        datetime.date.today(),
        retry_delay=1,
    )


def validate_csv_export(spark: SparkSession, data_root: str) -> DataFrame:
    """Write the CSV export's valid lines to typed tables and list the quarantined lines with their reasons."""
    files_df, lines_df, train_df = (
        read_table(spark, data_root, name)
        for name in (CSV_FILES_TABLE, CSV_LINES_TABLE, TRAIN_TABLE)
    )
    return validate_export(
        files_df, lines_df, train_df.schema, new_scratch_dir(spark, "validation")
    ).drop("line")


def upsert_applications(spark: SparkSession, data_root: str) -> DataFrame:
    """Upsert the feed into the applications to be scored in two chronological batches and return the result."""
    feed_df = read_table(spark, data_root, FEED_TABLE)
    table = ApplicationTable(
        spark,
        new_scratch_dir(spark, "applications"),
        read_table(spark, data_root, TEST_TABLE),
    )
    for cutoff_date in _get_middle_and_last_dates(feed_df):
        table.merge(feed_df, through=cutoff_date)
    return table.read().select(
        ID,
        "change_kind",
        "message_id",
        OUTLET_COL,
        INCOME_COL,
        CREDIT_COL,
        MAIN_SCORE_COL,
    )


def refresh_training_table(spark: SparkSession, data_root: str) -> DataFrame:
    """Stage the next training table and return its applications with their feature and label sources."""
    staged_df = stage_next_training_table(
        spark, data_root, new_scratch_dir(spark, "staging")
    )
    return staged_df.select(
        ID, LABEL_COL, "feature_source", "label_source", *KEY_FEATURE_COLUMNS
    )


def retrain_and_promote(spark: SparkSession, data_root: str) -> DataFrame:
    """Score new applications with the stored boosted champion, a retrained challenger and the resulting live model."""
    registry = ModelRegistry(
        spark,
        new_scratch_dir(spark, "models"),
        load_tree_ensemble(spark, data_root, "boosted"),
    )
    return run_champion_challenger(spark, data_root, registry)


def incremental_daily_profile(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the feed's cumulative daily summary statistics in two incremental loads, each reading only new days."""
    feed_df = read_table(spark, data_root, FEED_TABLE)
    profile = DailyProfile(spark, new_scratch_dir(spark, "daily-profile"))
    for cutoff_date in _get_middle_and_last_dates(feed_df):
        profile.load(feed_df, through=cutoff_date)
    return profile.read()


def _get_middle_and_last_dates(
    feed_df: DataFrame,
) -> tuple[datetime.date, datetime.date]:
    """Return the midpoint and end of the arrival date range, capped at yesterday (also the default for an empty feed)."""
    received_date = F.to_date("received_at")
    yesterday = F.current_date() - 1
    first_date, last_date = feed_df.agg(
        F.least(F.min(received_date), yesterday),
        F.least(F.max(received_date), yesterday),
    ).first()
    return first_date + (last_date - first_date) // 2, last_date
