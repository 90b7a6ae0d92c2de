"""Reports that run the streaming jobs until all available feed and outcome data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import FEED_TABLE, ID, OUTCOMES_TABLE
from creditloom.plans.inputs import load_labelled, load_logistic_model
from creditloom.session import new_scratch_dir
from creditloom.streaming.landing import ingest_feed, read_ingested_messages
from creditloom.streaming.monitoring import (
    DailyIntakeMonitor,
    DriftMonitor,
    PerformanceMonitor,
    is_late,
)
from creditloom.streaming.runtime import await_queries, stream_table
from creditloom.streaming.scoring import CurrentScores


def stream_land_applications(spark: SparkSession, data_root: str) -> DataFrame:
    """Ingest the feed into daily partitions and return one row per message, marked as landed or quarantined."""
    feed_df = stream_table(spark, data_root, FEED_TABLE)
    output_dir = new_scratch_dir(spark, "landing")
    await_queries(ingest_feed(feed_df, output_dir))
    detail_cols = [
        is_late().alias("is_late"),
        F.length("clerk_note").alias("note_length"),
    ]
    return read_ingested_messages(spark, output_dir, feed_df.schema).select(
        "message_id", ID, "status", "change_date", *detail_cols
    )


def stream_score_applications(spark: SparkSession, data_root: str) -> DataFrame:
    """Score the latest version of each application in the feed with the stored logistic model."""
    scores = CurrentScores(spark, new_scratch_dir(spark, "current-scores"))
    await_queries(
        [
            scores.start(
                stream_table(spark, data_root, FEED_TABLE),
                load_logistic_model(spark, data_root),
            )
        ]
    )
    return scores.read().drop("changed_at")


def stream_daily_intake(spark: SparkSession, data_root: str) -> DataFrame:
    """Count messages per day and outlet, assigning late-arriving messages to their event date."""
    monitor = DailyIntakeMonitor(spark, new_scratch_dir(spark, "intake"))
    await_queries([monitor.start(stream_table(spark, data_root, FEED_TABLE))])
    return monitor.read()


def stream_drift_monitor(spark: SparkSession, data_root: str) -> DataFrame:
    """Measure weekly drift in income, credit and age relative to the training table."""
    monitor = DriftMonitor(spark, new_scratch_dir(spark, "drift"))
    await_queries(
        [
            monitor.start(
                stream_table(spark, data_root, FEED_TABLE),
                load_labelled(spark, data_root)[0],
            )
        ]
    )
    return monitor.read()


def stream_live_metrics(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the main bureau score's accuracy and F1 per application week from the outcomes reported so far."""
    monitor = PerformanceMonitor(spark, new_scratch_dir(spark, "live-metrics"))
    await_queries(
        [
            monitor.start(
                stream_table(spark, data_root, FEED_TABLE),
                stream_table(spark, data_root, OUTCOMES_TABLE),
            )
        ]
    )
    return monitor.read()
