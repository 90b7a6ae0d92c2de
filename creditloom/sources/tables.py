"""Read, write and publish Parquet tables, stored as a single file or a directory at `<root>/<name>.parquet`."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.session import run_in_parallel
from creditloom.sources import files

log = logging.getLogger(__name__)

PARQUET_SUFFIX = ".parquet"

# Sibling directory that retains a table's previous versions until they are expired.
BACKUP_DIR = ".replaced"


def table_path(root: str, name: str) -> str:
    """Return the path of a table. Rejects names that could escape `root`, since writes overwrite existing data."""
    if not name or "/" in name or "\\" in name:
        raise ValueError(f"{name!r} is not a table name")
    return f"{str(root).rstrip('/')}/{name}{PARQUET_SUFFIX}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load a table by name."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Create or overwrite the table with `df`, and return a DataFrame that reads the written data."""
    path = table_path(root, name)
    replace_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_parquet(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> None:
    """Overwrite `path` with `df`. This is safe even if `df` reads from `path`.

    Existing data stays readable until the write succeeds, and is then moved to the sibling `BACKUP_DIR`.
    """
    spark = df.sparkSession
    writer = df.write.options(**(options or {}))
    if not files.exists(spark, path):
        writer.parquet(path)
        return
    parent_dir, _, name = files.qualify_path(spark, path).rpartition("/")
    with files.temporary_folder(spark, ".drafts", parent_dir) as temp_dir:
        writer.parquet(f"{temp_dir}/{name}")
        _swap_table_dir(
            spark, f"{temp_dir}/{name}", path, f"{_new_backup_dir(parent_dir)}/{name}"
        )


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the tables under `root`, sorted by path."""
    paths = files.find(spark, root, f"[^._]*{PARQUET_SUFFIX}")
    return [path.rpartition("/")[2].removesuffix(PARQUET_SUFFIX) for path in paths]


def require_distinct_dirs(spark: SparkSession, source: str, target: str) -> None:
    """Raise ValueError if `source` and `target` are the same directory, as each table would overwrite its input."""
    if files.qualify_path(spark, source) == files.qualify_path(spark, target):
        raise ValueError(f"cannot write the tables of {source} into that folder itself")


def publish(
    spark: SparkSession, staging_dir: str, root: str, names: Sequence[str] | None = None
) -> list[str]:
    """Copy all staged tables, or only those in `names`, to `root` and return their names.

    Tables with the same name are fully overwritten; others are unaffected. All tables are first written to a
    temporary directory under `root` and then renamed into place, so a failed run leaves the existing ones readable.
    The staged tables are never modified, so an interrupted run can safely be retried.
    """
    require_distinct_dirs(spark, staging_dir, root)
    names = list_tables(spark, staging_dir) if names is None else list(names)
    backup_dir = _new_backup_dir(root)

    with files.temporary_folder(spark, "drafts", root) as temp_dir:

        def copy_table(name: str) -> None:
            write_table(read_table(spark, staging_dir, name), temp_dir, name)

        run_in_parallel(spark, {name: partial(copy_table, name) for name in names})
        for name in names:
            _swap_table_dir(
                spark,
                *(
                    table_path(directory, name)
                    for directory in (temp_dir, root, backup_dir)
                ),
            )
            log.info("published %s under %s", name, root)
    return names


def _new_backup_dir(parent: str) -> str:
    return (
        f"{parent}/{BACKUP_DIR}/{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S.%f}"
    )


def _swap_table_dir(
    spark: SparkSession, temp_path: str, target_path: str, backup_path: str
) -> None:
    if not files.exists(spark, target_path):
        files.move(spark, temp_path, target_path)
        return
    files.move(spark, target_path, backup_path)
    try:
        files.move(spark, temp_path, target_path)
    except Exception:
        files.move(spark, backup_path, target_path)
        raise
    # Unlike a write, a rename does not invalidate cached queries over the old files.
    spark.catalog.refreshByPath(target_path)
