import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from creditloom.functions.cleaning import number_literal, text_literal
from creditloom.functions.constants import lookup_literal
from creditloom.session import (
    SizeLimitExceededError,
    cached,
    collect_at_most,
    run_in_parallel,
    new_scratch_dir,
    get_shared_dir,
    ensure_parallelism,
)


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = new_scratch_dir(spark, "run")
    second = new_scratch_dir(spark, "run")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_shared_dir_must_be_visible_to_executors(spark, tmp_path):
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir, defaultParallelism=2
        )
        context.parallelize = spark.sparkContext.parallelize
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_shared_dir(make_cluster_session(f"file:{tmp_path}")) == f"file:{tmp_path}"
    )
    with pytest.raises(RuntimeError, match="do not share"):
        get_shared_dir(make_cluster_session(f"file:{tmp_path}/not-mounted-there"))


def test_cached_unpersists_on_failure(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(5)) as df:
        assert df.is_cached and df.count() == 5
        raise ZeroDivisionError
    assert not df.is_cached


def test_shared_cache_is_kept_until_last_context_exits(spark):
    with cached(spark.range(5)) as outer_df:
        with cached(spark.range(5)) as inner_df:
            assert inner_df.count() == 5
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    partitioned_df = spark.range(100, numPartitions=9)
    assert ensure_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        ensure_parallelism(
            spark.range(100_000, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == 4
    )


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "three")) == 3
    with pytest.raises(SizeLimitExceededError, match="the table"):
        collect_at_most(spark.range(10**12), 3, "the table")


def test_run_in_parallel_waits_for_all_tasks_before_raising(spark):
    done = threading.Event()
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: (spark.range(9).count(), done.set()),
            },
        )
    assert done.is_set()


@pytest.mark.parametrize("size", [0, 5, 3000])
def test_lookup_literal_returns_mapped_value_or_default(spark, size):
    mapping = {f"é{index}'\\": index / 3 for index in range(size)}
    keys = [*mapping, "absent", ""]
    actual = spark.createDataFrame([(key,) for key in keys], "key string").select(
        "key", lookup_literal(F.col("key"), mapping, -1)
    )
    assert dict(actual.collect()) == {key: mapping.get(key, -1) for key in keys}


def test_sql_literals_round_trip_special_values(spark):
    values = ["it's ${env:HOME} \\ 修理", 0.1 + 0.2, float("-inf")]
    assert (
        list(
            spark.range(1)
            .selectExpr(text_literal(values[0]), *map(number_literal, values[1:]))
            .first()
        )
        == values
    )
