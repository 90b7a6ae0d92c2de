import random

import pytest
from pyspark.sql import functions as F

from creditloom.session import cached
from creditloom.sources import files
from creditloom.sources.batches import BatchStore, MergeOnReadTable
from creditloom.sources.tables import (
    BACKUP_DIR,
    list_tables,
    publish,
    read_table,
    replace_parquet,
    table_path,
    write_table,
)
from tests.support import assert_same_rows, collect_tuples

VERSIONED_SCHEMA = "key int, version int, payload string"


def test_failed_write_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "loans")
    with pytest.raises(Exception, match="made-up failure"):
        write_table(
            spark.range(5).where(F.raise_error("made-up failure").isNull()),
            str(tmp_path),
            "loans",
        )
    assert collect_tuples(read_table(spark, str(tmp_path), "loans")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["loans.parquet"]


def test_cached_table_can_be_overwritten_from_itself(spark, tmp_path):
    root = str(tmp_path)
    write_table(spark.range(3), root, "loans")
    with cached(read_table(spark, root, "loans")) as loans:
        write_table(loans.where("id > 0"), root, "loans")
        assert collect_tuples(read_table(spark, root, "loans")) == [(1,), (2,)]
    assert list_tables(spark, root) == ["loans"]


def test_replace_parquet_backs_up_existing_files(spark, tmp_path):
    (tmp_path / "model").mkdir()
    (tmp_path / "model" / "notes.txt").write_text("not a model")
    replace_parquet(spark.range(2), f"{tmp_path}/model/")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/model")) == [(0,), (1,)]
    assert [
        path.read_text() for path in tmp_path.glob(f"{BACKUP_DIR}/*/model/notes.txt")
    ] == ["not a model"]


def test_publish_replaces_only_tables_with_same_name(spark, tmp_path):
    old_staging, new_staging, root = (
        str(tmp_path / name) for name in ("stale", "fresh", "new/root")
    )
    for name in ("loans", "archive"):
        write_table(spark.range(3), old_staging, name)
    loans = write_table(
        spark.createDataFrame(
            [("a", None), ("b", float("nan"))], "name string, x double"
        ),
        new_staging,
        "loans",
    )
    (tmp_path / "fresh" / "notes.txt").write_text("not a table")

    assert publish(spark, old_staging, root) == ["archive", "loans"]
    for _ in range(2):
        assert publish(spark, new_staging, root) == ["loans"]
        assert list_tables(spark, root) == ["archive", "loans"]
        assert_same_rows(read_table(spark, root, "loans"), loans)
        assert read_table(spark, root, "archive").count() == 3


@pytest.mark.parametrize("failing", ["copy", "swap"])
def test_failed_publish_preserves_existing_tables(
    spark, tmp_path, monkeypatch, failing
):
    staging = str(tmp_path / "staging")
    root = str(tmp_path / "root")
    original_move = files.move
    write_table(spark.range(3), root, "loans")
    write_table(spark.range(5), staging, "loans")

    def fail_on_draft_move(spark, source, target):
        if "drafts" in source:
            raise OSError("made-up failure")
        original_move(spark, source, target)

    monkeypatch.setattr(
        files, "move", fail_on_draft_move if failing == "swap" else original_move
    )
    with pytest.raises(Exception, match="made-up failure|absent"):
        publish(
            spark,
            staging,
            root,
            ["loans", "absent"] if failing == "copy" else ["loans"],
        )
    assert read_table(spark, root, "loans").count() == 3 and not list(
        (tmp_path / "root").glob("drafts*")
    )


def test_publish_to_source_dir_raises_without_data_loss(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "loans")
    with pytest.raises(ValueError, match="itself"):
        publish(spark, str(tmp_path), f"file://{tmp_path}/")
    assert read_table(spark, str(tmp_path), "loans").count() == 3


@pytest.mark.parametrize("name", ["", "../other", "a/b"])
def test_table_path_rejects_unsafe_names(name):
    with pytest.raises(ValueError):
        table_path("/data", name)


def test_batch_store_is_idempotent_and_ignores_incomplete_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), "id bigint")
    spark.range(100, 103).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "batch-000000004"))
    assert store.numbers() == [] and collect_tuples(store.read()) == []
    store.add(spark.range(2), 4)
    store.add(spark.range(2), 4)
    assert store.numbers() == [4] and collect_tuples(store.read()) == [(0,), (1,)]


def test_merge_keeps_latest_version_across_replays_and_compactions(spark, tmp_path):
    rng = random.Random(1)
    table = MergeOnReadTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["key"], ["version"], compact_every=2
    )
    written_rows = [(key, None, "start") for key in range(8)]
    table.start_from(spark.createDataFrame(written_rows, VERSIONED_SCHEMA))

    def get_latest_per_key(rows):
        return sorted(
            {row[0]: row for row in sorted(rows, key=lambda row: row[1] or 0)}.values()
        )

    for batch_id in range(1, 6):
        batch = [
            (key, version, f"{key}/{version}")
            for key, version in (
                (rng.randrange(4, 14), rng.randrange(1, 9)) for _ in range(9)
            )
        ]
        for _ in range(2):
            table.merge(spark.createDataFrame(batch, VERSIONED_SCHEMA), batch_id)
        assert collect_tuples(table.read(before=batch_id)) == get_latest_per_key(
            written_rows
        )
        written_rows += batch
        assert collect_tuples(table.read()) == get_latest_per_key(written_rows)
    assert table.snapshots.numbers() == [0, 2, 4]
