"""Shared Spark session and dataset fixtures. `TEST_DATA_DIR` points to the directory of test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creditloom.session import build_session
from tests import datasets

JAVA_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs benefit more from fast JIT compilation and low-latency sockets than from optimised code.
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Disable AQE partition coalescing so that groups span multiple tasks, as they do on a cluster.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("creditloom tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def nothing_stays_cached(spark: SparkSession) -> Iterator[None]:
    yield
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_root() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_root() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_root(small_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        datasets.write_edge_case_tables(
            Path(small_root), tmp_path_factory.mktemp("awkward")
        )
    )


@pytest.fixture(scope="session")
def empty_root(small_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        datasets.write_empty_tables(Path(small_root), tmp_path_factory.mktemp("empty"))
    )
