"""Spark session setup and helpers for caching, checkpointing and scratch storage."""

from __future__ import annotations

import math
import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

K = TypeVar("K")
V = TypeVar("V")

# Below this many rows, the overhead of another task outweighs the extra parallelism.
MIN_ROWS_PER_TASK = 20_000

_verified_shared_dirs: set[str] = set()
_cache_ref_counts: Counter[int] = Counter()
_cache_lock = threading.Lock()


class SizeLimitExceededError(ValueError):
    """Raised when data that must fit in a single process's memory exceeds its size limit."""


def build_session(
    app_name: str = "creditloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and parallelism are left to `spark-submit` or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings within a `with` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder. On a cluster, a `file:`
    folder is refused unless the executors can be seen to share it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="creditloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    if (
        not sc.master.startswith("local")
        and sc.getCheckpointDir() not in _verified_shared_dirs
    ):
        _require_shared_dir(sc, sc.getCheckpointDir())
    return shared_dir.rstrip("/")


def _require_shared_dir(sc: SparkContext, checkpoint_dir: str) -> None:
    """Raise if `checkpoint_dir` is a `file:` path that the executors cannot see.

    Spark has just created the directory with a unique name, so executors can only find it on a shared mount.
    """
    uri = urlparse(checkpoint_dir)
    n_tasks = sc.defaultParallelism
    if uri.scheme == "file" and not all(
        sc.parallelize([uri.path] * n_tasks).map(os.path.isdir).collect()
    ):
        raise RuntimeError(
            f"spark.checkpoint.dir is on a disk that the executors do not share: {checkpoint_dir}"
        )
    _verified_shared_dirs.add(checkpoint_dir)


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` within a `with` block and unpersist it on exit, even after a failure.

    Spark shares one cache entry between equivalent query plans. Entries are reference-counted, so only the last
    concurrent job to exit unpersists the data.
    """
    plan_hash = df.semanticHash()
    with _cache_lock:
        _cache_ref_counts[plan_hash] += 1
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        with _cache_lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                df.unpersist()


def ensure_parallelism(
    df: DataFrame, key: str, rows_per_task: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition `df` if it has fewer partitions than there are cores.

    A DataFrame with at least one partition per core is returned unchanged, so large inputs are never
    shuffled. Rows are partitioned and sorted by `key` to keep floating-point sums reproducible.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.select(key).rdd.getNumPartitions() >= n_cores:
        return df
    n_partitions = min(n_cores, max(1, math.ceil(df.count() / rows_per_task)))
    return df.repartition(n_partitions, key).sortWithinPartitions(key)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, whose size is known to the planner and which needs no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising if it has more than `limit` rows. Fetches at most `limit` + 1 rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitExceededError(f"{description} has more than {limit:,} rows")
    return rows


def run_in_parallel(
    spark: SparkSession, tasks: Mapping[K, Callable[[], V]], max_workers: int = 8
) -> dict[K, V]:
    """Run independent Spark actions concurrently, waiting for all of them before raising any failure."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), max_workers))) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}
