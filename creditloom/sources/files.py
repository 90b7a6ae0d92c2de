"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from creditloom.session import new_scratch_dir


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match the glob `pattern`, or [] if it does not exist."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by renaming a hidden temporary file, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. `target` must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def temporary_folder(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary directory under `parent` or the shared scratch directory, and delete it on exit."""
    path = (
        f"{parent}/{prefix}-{uuid.uuid4().hex}"
        if parent
        else new_scratch_dir(spark, prefix)
    )
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
