"""Helpers for reading file streams, deduplicating messages, and starting and awaiting queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from creditloom.session import cached, session_settings
from creditloom.sources import files
from creditloom.sources.tables import table_path

BatchWriter = Callable[[DataFrame, int], None]

# Cap the micro-batch size so that shuffles stay bounded while processing a backlog.
MAX_BYTES_PER_BATCH = 16 * 2**30

# State grows without bound, so keep it off-heap in RocksDB and checkpoint only each micro-batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits micro-batches by `files_per_batch` if given, otherwise by bytes."""
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the existing and new files of a Parquet table. `schema` defaults to the table's current schema."""
    path = table_path(root, name)
    reader = file_stream_reader(spark, files_per_batch).schema(
        schema or spark.read.parquet(path).schema
    )
    if files.is_file(spark, path):
        parent_dir, _, file_name = path.rpartition("/")
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        return reader.parquet(f"{parent_dir}/{{{file_name}}}")
    return reader.parquet(path)


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`. IDs stay in state indefinitely, since a duplicate may arrive at any time.

    Streaming `dropDuplicates` sends all duplicates of a message to one task. To limit skew, rows are first
    deduplicated locally, so a hot key contributes at most one row per Arrow batch to the shuffle.
    """
    return deduplicate_within_arrow_batch(feed, "message_id").dropDuplicates(
        ["message_id"]
    )


def deduplicate_within_arrow_batch(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row per `key_col` value in each Arrow batch. Only the key column is sent to Python."""

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        mask = np.zeros(len(keys), bool)
        mask[np.unique(codes, return_index=True)[1]] = True
        return pa.array(mask)

    return df.where(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key_col)
    )


def materialize_before_write(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a `foreachBatch` function so that each micro-batch is cached and fully computed before it is written.

    Use this after a stateful operator: state is only updated for partitions that are computed, and an idempotent
    writer skips batches that it has already stored.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            write_batch(batch_df, batch_id)

    return materialize_and_write


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with the trigger interval `every` (e.g. '1 minute'), or with `availableNow` if it is None.

    Applies any `STATE_STORE_DEFAULTS` that are not already set on the session.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    default_conf = {
        key: value
        for key, value in STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, default_conf):
        return writer.start()


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
