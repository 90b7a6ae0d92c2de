"""Incremental tables with idempotent batch writes, so that replaying a batch is safe."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.operators.versions import latest_per_key
from creditloom.session import create_local_df
from creditloom.sources import files
from creditloom.sources.tables import replace_parquet

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchStore:
    """One Parquet directory per batch ID. A batch is committed and immutable once its `_SUCCESS` marker exists."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark, self.path = spark, path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    def numbers(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs less than `before`, in ascending order."""
        markers = files.find(self.spark, self.path, "batch-*/_SUCCESS")
        batch_ids = (
            int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, overwriting partial output from an interrupted attempt."""
        batch_dir = self._folder(batch_id)
        if not files.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            replace_parquet(
                df.to(self.schema), batch_dir, {_SUCCESS_MARKER_CONF: "true"}
            )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_dirs = [
            self._folder(batch_id)
            for batch_id in (self.numbers() if batch_ids is None else batch_ids)
        ]
        if not batch_dirs:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_dirs)

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed batch with an ID less than `before`, or an empty DataFrame if there is none."""
        return self.read(self.numbers(before)[-1:])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:09d}"


class MergeOnReadTable:
    """A merge-on-read table that keeps the latest row per `key`, ranked by the `order` columns.

    A merge writes only the incoming rows, regardless of table size, and a read applies the changes to the
    latest snapshot. The result is independent of arrival order, so late and duplicate rows are safe. Every
    `compact_every` batches, the changes are compacted into a new snapshot; directories up to the previous
    snapshot are then no longer read and can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str],
        compact_every: int = 50,
    ) -> None:
        self.key = list(key)
        self.order = list(order)
        self.compact_every = compact_every
        self.snapshots = BatchStore(spark, f"{path}/snapshots", schema)
        self.changes = BatchStore(spark, f"{path}/changes", schema)

    def start_from(self, df: DataFrame) -> None:
        """Write `df` as snapshot 0 unless a snapshot exists. Keys must be unique; merge batch IDs then start at 1."""
        if not self.snapshots.numbers():
            self.snapshots.add(df, 0)

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows. Batch IDs must increase; a batch that is already committed is skipped."""
        self.changes.add(latest_per_key(df, self.key, self.order), batch_id)
        if len(self._parts(batch_id + 1)[1]) >= self.compact_every:
            self.snapshots.add(self.read(before=batch_id + 1), batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the current rows, or the table's state just before the batch ID `before`."""
        snapshot_ids, change_ids = self._parts(before)
        snapshot_df = self.snapshots.read(snapshot_ids)
        changes_df = self.changes.read(change_ids)
        if not change_ids:
            return snapshot_df
        changed_keys_df = changes_df.select(self.key)
        latest_df = latest_per_key(
            snapshot_df.join(changed_keys_df, self.key, "semi").unionByName(changes_df),
            self.key,
            self.order,
        )
        return (
            snapshot_df.join(changed_keys_df, self.key, "anti")
            .unionByName(latest_df)
            .select(snapshot_df.columns)
        )

    def _parts(self, before: float) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the change batches after it."""
        snapshot_ids = self.snapshots.numbers(before)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.changes.numbers(before)
            if batch_id > max(snapshot_ids, default=-1)
        ]
