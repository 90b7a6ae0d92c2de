"""Materialise intermediate tables in shared storage, and broadcast the small ones in joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.session import new_scratch_dir

# A million keys with a few numeric columns each fit in a hash table of under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `df` as a new Parquet table, which survives executor loss, and read it back.

    The table is written under `folder`, or the session's `spark.checkpoint.dir` by default. Aggregates are also
    materialised before being joined back to their input, because Spark only splits a skewed join key when both
    sides are freshly shuffled.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table of at most `max_rows` rows. Joins shuffle larger ones."""
    return F.broadcast(df) if df.count() <= max_rows else df
