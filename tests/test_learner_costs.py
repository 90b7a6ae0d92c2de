"""Tests for the learners' caching, recomputation and driver traffic, which limit the table size they can handle."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from creditloom.models.blocks import CachedBlocks
from creditloom.models.design import Design
from creditloom.models.exact_search import GridLimits
from creditloom.models.exact_tree import fit_first_tree
from creditloom.models.stumps import boost_stumps
from creditloom.models.training_set import encode
from creditloom.operators.roles import ColumnRoles
from creditloom.plans import modelling
from tests.datasets import make_applicants, to_spark
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def df(spark):
    return to_spark(spark, make_applicants(2000))


@pytest.fixture(scope="module")
def roles(df):
    return ColumnRoles.of(df.schema)


def with_flag_columns(df):
    return df.withColumns(
        {
            f"flag_{n}": (F.hash("sk_id_curr", F.lit(n)) % 20 == 0).cast("int")
            for n in range(60)
        }
    )


def cached_bytes(design):
    return design._blocks._blocks.map(lambda block: len(pickle.dumps(block))).sum()


def test_cached_design_matrix_is_smaller_than_dense_doubles(df):
    flagged_df = with_flag_columns(df)
    roles = ColumnRoles.of(flagged_df.schema)
    with Design(encode(flagged_df, roles)) as design:
        assert design.counts() == (2000, df.where("target = 1").count())
        assert cached_bytes(design) < 2000 * 8 * len(roles.numeric) / 4


@pytest.fixture
def received(monkeypatch):
    """Record the serialized size in bytes of each result collected to the driver."""
    sizes, original_collect = [], RDD.collect

    def recording_collect(rdd):
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", recording_collect)
    return sizes


@pytest.mark.parametrize("partitions", [1, 5, 34])
def test_driver_receives_large_aggregates_once(spark, received, partitions):
    def sum_blocks(blocks):
        return [np.full(50_000, sum(block["id"].sum() for block in blocks), float)]

    ids_df = spark.range(100, numPartitions=partitions)
    with CachedBlocks(
        ids_df, lambda batch: [{"id": batch["id"].to_numpy()}], many_passes=False
    ) as blocks:
        assert blocks.total(sum_blocks)[0].tolist() == [4950] * 50_000
    assert sum(received) < 1.1 * 8 * 50_000


def test_stump_driver_traffic_does_not_grow_with_partition_count(df, received):
    wide_df = df.withColumns(
        {f"score_{n}": F.hash("sk_id_curr", F.lit(n)) for n in range(5)}
    )
    roles = ColumnRoles.of(wide_df.schema)
    results = []
    for partitions in (4, 12):
        received.clear()
        results.append(
            (
                collect_tuples(boost_stumps(wide_df.repartition(partitions), roles, 1)),
                sum(received),
            )
        )
    assert (
        results[1][0] == [pytest.approx(row) for row in results[0][0]]
        and results[1][1] < 1.1 * results[0][1]
    )


def test_cached_design_matrix_stays_small_when_split_into_folds(df):
    flagged_df = with_flag_columns(df)
    roles = ColumnRoles.of(flagged_df.schema)
    with Design(encode(flagged_df, roles), "int(key % 5)", 5) as design:
        assert design.counts(range(5))[0] == 2000
        assert cached_bytes(design) < 2000 * 8 * len(roles.numeric) / 4


def test_fit_first_tree_caches_rows_only_once(spark, df, roles, monkeypatch):
    cached_rdd_counts = []
    original_total = CachedBlocks.total

    def recording_total(blocks, *args):
        cached_rdd_counts.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        return original_total(blocks, *args)

    monkeypatch.setattr(CachedBlocks, "total", recording_total)
    assert fit_first_tree(df, roles, 2).count() == 7 and set(cached_rdd_counts) == {1}


@pytest.mark.parametrize(
    "limits",
    [GridLimits(), GridLimits(exact_cells=64, buckets=16)],
    ids=["cells", "buckets"],
)
def test_stumps_send_splits_instead_of_histograms_to_driver(
    df, received, monkeypatch, limits
):
    monkeypatch.setattr("creditloom.models.blocks.DRIVER_BYTES", 0)
    wide_df = df.withColumns(
        {f"score_{n}": F.hash("sk_id_curr", F.lit(n)) for n in range(5)}
    ).repartition(4)
    assert (
        boost_stumps(wide_df, ColumnRoles.of(wide_df.schema), 2, limits=limits).count()
        == 2
    )
    assert max(received) < 10_000


@pytest.mark.parametrize(
    "query", [modelling.logistic_fit_and_score, modelling.class_weighted_logistic]
)
def test_logistic_fit_caches_only_design_matrix(
    spark, df, tmp_path, monkeypatch, query
):
    cached_rdd_counts = []
    original_total = CachedBlocks.total

    def recording_total(blocks, *args):
        cached_rdd_counts.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        return original_total(blocks, *args)

    df.write.parquet(str(tmp_path / "application_train.parquet"))
    monkeypatch.setattr(CachedBlocks, "total", recording_total)
    assert query(spark, str(tmp_path)).count() == 2000 and set(cached_rdd_counts) == {1}
