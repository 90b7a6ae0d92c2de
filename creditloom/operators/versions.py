"""Deduplication and filtering of application versions and loan outcome records."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.catalog import (
    ID,
    LABEL_COL,
    MESSAGE_ORDER_COLUMNS,
    OUTCOME_ORDER_COLUMNS,
)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits only
    one row per key, even for a heavily skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, treating null as lowest."""
    return first_per_key(df, key_cols, [F.desc_nulls_last(name) for name in order_by])


def filter_received_between(
    feed_df: DataFrame, after: datetime.date | None, through: datetime.date
) -> DataFrame:
    """Return the messages first received between the dates `after` (exclusive, optional) and `through` (inclusive).

    A redelivered message keeps its original `received_at`, so all its duplicates fall in the same date range.
    Raises ValueError if `through` has not ended yet, since later runs would skip the rest of that day.
    """
    if through >= feed_df.sparkSession.range(1).select(F.current_date()).first()[0]:
        raise ValueError(f"{through} is not over yet")
    received_at = F.col("received_at")
    one_day = datetime.timedelta(days=1)
    filtered_df = feed_df.where(received_at < F.lit(through + one_day))
    return (
        filtered_df
        if after is None
        else filtered_df.where(received_at >= F.lit(after + one_day))
    )


def get_latest_versions(feed_df: DataFrame) -> DataFrame:
    """Return the latest version of each application, regardless of arrival order."""
    return latest_per_key(feed_df.dropna(subset=[ID]), [ID], MESSAGE_ORDER_COLUMNS)


def get_first_versions(feed_df: DataFrame) -> DataFrame:
    """Return the first version of each application, which is the only data available at decision time."""
    return first_per_key(
        feed_df.dropna(subset=[ID, "changed_at"]), [ID], MESSAGE_ORDER_COLUMNS
    )


def filter_valid_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the outcome records that have both an ID and a label."""
    return outcomes_df.dropna(subset=[ID, LABEL_COL])


def get_latest_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the ID and label from each loan's latest valid outcome record."""
    return latest_per_key(
        filter_valid_outcomes(outcomes_df), [ID], OUTCOME_ORDER_COLUMNS
    ).select(ID, LABEL_COL)
