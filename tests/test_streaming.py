"""Test streaming jobs on out-of-order input in several deliveries, simulating a crash before each delivery's last commit."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.catalog import FEED_TABLE, MESSAGE_COLUMNS, OUTCOMES_TABLE, TRAIN_TABLE
from creditloom.functions import constants
from creditloom.models.base import score
from creditloom.models.linear import LinearModel
from creditloom.operators import lookups
from creditloom.operators.roles import ColumnRoles
from creditloom.operators.versions import get_latest_versions, get_latest_outcomes
from creditloom.plans import sql
from creditloom.plans.inputs import load_logistic_model
from creditloom.sources.tables import read_table
from creditloom.streaming import learning
from creditloom.streaming.landing import (
    CsvIngestion,
    ingest_feed,
    read_ingested_messages,
)
from creditloom.streaming.learning import OnlineModel
from creditloom.streaming.monitoring import (
    DailyIntakeMonitor,
    DriftMonitor,
    PerformanceMonitor,
)
from creditloom.streaming.runtime import (
    STATE_STORE_DEFAULTS,
    await_queries,
    stream_table,
    deduplicate_within_arrow_batch,
)
from creditloom.streaming.scoring import CurrentScores
from tests.brute_force import mean_log_loss
from tests.datasets import write_part_files
from tests.support import assert_same_rows, run_reference_sql, collect_tuples


def delete_last_checkpoint_commit(output):
    """Simulate each query crashing after writing its last micro-batch but before committing it to the checkpoint."""
    for commits_dir in Path(output).rglob("commits"):
        last_commit = max(
            (file for file in commits_dir.iterdir() if file.name.isdigit()),
            key=lambda file: int(file.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_in_deliveries(spark, tmp_path, output):
    def run(data_root, start_queries, n_parts=3):
        input_dir = tmp_path / "arrivals"
        for part_indices in (range(1), range(1, n_parts)):
            for name in (FEED_TABLE, OUTCOMES_TABLE):
                table = pq.read_table(f"{data_root}/{name}.parquet")
                write_part_files(
                    table.take(np.random.default_rng(0).permutation(len(table))),
                    input_dir / f"{name}.parquet",
                    n_parts,
                    part_indices,
                )
            streams = [
                stream_table(spark, str(input_dir), name, files_per_batch=1)
                for name in (FEED_TABLE, OUTCOMES_TABLE)
            ]
            await_queries(start_queries(*streams))
            delete_last_checkpoint_commit(output)
        await_queries(start_queries(*streams))

    return run


def assert_equals_report(df, name, data_root):
    expected = run_reference_sql(sql.load_report_sql(name), data_root)
    assert_same_rows(df.select(expected.column_names), expected)


def test_arrow_batch_deduplication_passes_only_key_to_udf(spark, tmp_path):
    ids = [2**62, 2**62 + 1, 2**62 + 2, None, None, *[7] * 5000]
    messages = pa.table(
        {"message_id": ids, "clerk_note": [f"note {row}" for row in range(len(ids))]}
    )
    pq.write_table(messages, tmp_path / f"{FEED_TABLE}.parquet")
    deduplicated = deduplicate_within_arrow_batch(
        read_table(spark, str(tmp_path), FEED_TABLE), "message_id"
    )
    assert sorted(row.clerk_note for row in deduplicated.collect()) == [
        f"note {row}" for row in (0, 1, 2, 3, 5)
    ]
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    (udf_node,) = (line for line in plan.splitlines() if "Arrow" in line)
    assert "message_id" in udf_node and "clerk_note" not in udf_node


def test_messages_are_ingested_exactly_once_with_all_columns(
    spark, awkward_root, output, run_in_deliveries
):
    run_in_deliveries(awkward_root, lambda feed, _: ingest_feed(feed, output))
    feed = read_table(spark, awkward_root, FEED_TABLE)
    ingested = read_ingested_messages(spark, output, feed.schema)
    assert_same_rows(ingested.select(feed.columns), feed.dropDuplicates(["message_id"]))
    assert ingested.where(
        "(status = 'quarantined') <> (sk_id_curr IS NULL OR changed_at IS NULL)"
    ).isEmpty()
    partition_dirs = {
        path.name for path in Path(output, "landed.parquet").glob("change_date=*")
    }
    assert partition_dirs == {
        f"change_date={day}"
        for day, in ingested.where("status = 'landed'").select("change_date").collect()
    }


def test_late_older_version_does_not_overwrite_score(
    spark, awkward_root, output, run_in_deliveries
):
    model = load_logistic_model(spark, awkward_root)
    run_in_deliveries(
        awkward_root, lambda feed, _: [CurrentScores(spark, output).start(feed, model)]
    )
    assert_equals_report(
        CurrentScores(spark, output).read(), "stream_score_applications", awkward_root
    )


def test_daily_intake_counts_late_messages_by_event_date(
    spark, awkward_root, output, run_in_deliveries
):
    run_in_deliveries(
        awkward_root, lambda feed, _: [DailyIntakeMonitor(spark, output).start(feed)]
    )
    assert_equals_report(
        DailyIntakeMonitor(spark, output).read(), "stream_daily_intake", awkward_root
    )
    assert list(Path(output).rglob("*.changelog")) and all(
        spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS
    )


def test_drift_monitor_keeps_initial_bins_across_restarts(
    spark, awkward_root, output, run_in_deliveries
):
    train = read_table(spark, awkward_root, TRAIN_TABLE)
    baselines = iter([train, train.limit(3), train.limit(3)])
    run_in_deliveries(
        awkward_root,
        lambda feed, _: [DriftMonitor(spark, output).start(feed, next(baselines))],
    )
    assert_equals_report(
        DriftMonitor(spark, output).read(), "stream_drift_monitor", awkward_root
    )


def test_performance_monitor_retracts_previous_counts_on_correction(
    spark, medium_root, output, run_in_deliveries
):
    run_in_deliveries(
        medium_root,
        lambda feed, outcomes: [
            PerformanceMonitor(spark, output).start(feed, outcomes)
        ],
    )
    assert_equals_report(
        PerformanceMonitor(spark, output).read(), "stream_live_metrics", medium_root
    )


def test_online_model_counts_each_application_once_and_reduces_loss(
    spark, medium_root, output, run_in_deliveries
):
    feed = read_table(spark, medium_root, FEED_TABLE)
    initial_model = load_logistic_model(spark, medium_root)
    roles = ColumnRoles.of(feed.schema, ignore=MESSAGE_COLUMNS)
    run_in_deliveries(
        medium_root,
        lambda *streams: [
            OnlineModel(spark, output, initial_model, roles).start(*streams)
        ],
    )

    online_model = OnlineModel(spark, output, initial_model, roles)
    history = online_model.history().toPandas().sort_values("version")
    labelled = get_latest_versions(feed).join(
        get_latest_outcomes(read_table(spark, medium_root, OUTCOMES_TABLE)),
        "sk_id_curr",
    )
    assert (
        len(history) == 3
        and history["n_new"].sum() == history["n_learned"].iloc[-1] == labelled.count()
    )
    assert (history["loss_after"] < history["loss_before"]).all()

    def compute_holdout_loss(model):
        predictions = score(
            model, read_table(spark, medium_root, TRAIN_TABLE), roles, ["target"]
        ).toPandas()
        return mean_log_loss(predictions["probability"], predictions["target"])

    assert compute_holdout_loss(online_model.current()) < 0.95 * compute_holdout_loss(
        initial_model
    )


def write_input_file(spark, input_dir, name, ids, *columns):
    """Append one Parquet file of synthetic feed messages or outcomes."""
    df = spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        "id AS sk_id_curr", *columns
    )
    df.write.mode("append").parquet(f"{input_dir}/{name}.parquet")


def write_loan_outcomes(spark, input_dir, ids, label_expr):
    features = ["id % 2 * 2D - 1 AS x", "string(id) AS shop"]
    write_input_file(
        spark,
        input_dir,
        FEED_TABLE,
        ids,
        "id AS message_id",
        "timestamp_ntz'2025-01-06' AS changed_at",
        *features,
    )
    write_input_file(
        spark,
        input_dir,
        OUTCOMES_TABLE,
        ids,
        "id AS outcome_id",
        "date'2025-04-01' AS observed_at",
        f"{label_expr} AS target",
    )


@pytest.mark.parametrize("n_shops", [0, 5000])
def test_online_model_converges_to_fit_on_corrected_labels(spark, tmp_path, n_shops):
    initial_model = LinearModel.of_terms(
        {("x", None): 0.0} | {("shop", str(shop)): 0.0 for shop in range(n_shops)}
    )

    def train_online(input_dir):
        feed, outcomes = (
            stream_table(spark, str(input_dir), name)
            for name in (FEED_TABLE, OUTCOMES_TABLE)
        )
        model = OnlineModel(
            spark,
            f"{input_dir}/model",
            initial_model,
            ColumnRoles.of(feed.schema, ignore=MESSAGE_COLUMNS),
        )
        await_queries([model.start(feed, outcomes)])
        return model, model.current().numbers["x"]

    write_loan_outcomes(spark, tmp_path / "right", range(200), "1 - id % 2")
    write_loan_outcomes(spark, tmp_path / "wrong", range(200), "id % 2")
    (_, expected_coef), (_, mislabelled_coef) = train_online(
        tmp_path / "right"
    ), train_online(tmp_path / "wrong")
    correction_exprs = [
        "id + 1000 AS outcome_id",
        "date'2025-05-01' AS observed_at",
        "1 - id % 2 AS target",
    ]
    write_input_file(
        spark, tmp_path / "wrong", OUTCOMES_TABLE, range(200), *correction_exprs
    )
    model, corrected_coef = train_online(tmp_path / "wrong")
    assert (
        mislabelled_coef > 2
        and expected_coef < -2
        and corrected_coef == pytest.approx(expected_coef, abs=0.05)
    )
    assert collect_tuples(
        model.history().select("n_new", "n_corrected", "n_learned")
    ) == [(0, 200, 200), (200, 0, 200)]

    delete_last_checkpoint_commit(tmp_path / "wrong")
    assert train_online(tmp_path / "wrong")[1] == corrected_coef


def test_online_model_matches_for_paired_and_joined_categories(
    spark, tmp_path, monkeypatch
):
    terms = [
        ("x", None),
        *(("shop", str(shop)) for shop in range(30)),
        *(("kind", str(kind)) for kind in range(4)),
    ]
    features = [
        "hash(id) / 2e9 AS x",
        "string(pmod(hash(id, 1), 30)) AS shop",
        "string(pmod(hash(id, 1), 4)) AS kind",
    ]
    label_expr = (
        "bigint(hash(id) / 4 + hash(id, 2) > pmod(hash(id, 1), 30) * 5e7) AS target"
    )

    def train_online(input_dir):
        for ids in (range(400), range(400, 800)):
            write_input_file(
                spark,
                input_dir,
                FEED_TABLE,
                ids,
                "id AS message_id",
                "timestamp_ntz'2025-01-06' AS changed_at",
                *features,
            )
            write_input_file(
                spark,
                input_dir,
                OUTCOMES_TABLE,
                ids,
                "id AS outcome_id",
                "date'2025-04-01' AS observed_at",
                label_expr,
            )
            feed, outcomes = (
                stream_table(spark, str(input_dir), name)
                for name in (FEED_TABLE, OUTCOMES_TABLE)
            )
            roles = ColumnRoles.of(feed.schema, ignore=MESSAGE_COLUMNS)
            model = OnlineModel(
                spark,
                f"{input_dir}/model",
                LinearModel.of_terms(dict.fromkeys(terms, 0.0)),
                roles,
            )
            await_queries([model.start(feed, outcomes)])
        return model.current().as_vector(roles)[1]

    paired_coefs = train_online(tmp_path / "narrow")
    monkeypatch.setattr(
        learning, "Design", partial(learning.Design, paired_categories=4)
    )
    monkeypatch.setattr(constants, "MAX_INLINE_KEYS", 10)
    monkeypatch.setattr(lookups, "FREQUENT_KEYS", 3)
    assert (
        train_online(tmp_path / "wide") == pytest.approx(paired_coefs, abs=1e-5)
        and abs(paired_coefs[:30]).max() > 0.2
    )


def test_micro_batch_work_does_not_grow_with_history(spark, tmp_path, output):
    def measure_batch(ids):
        write_loan_outcomes(spark, tmp_path, ids, "id % 2")
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in (FEED_TABLE, OUTCOMES_TABLE)
        )
        await_queries([query := PerformanceMonitor(spark, output, "x").start(*streams)])
        return (
            query.lastProgress.numInputRows,
            query.lastProgress.stateOperators[0].numRowsUpdated,
        )

    first_metrics, _, last_metrics = (
        measure_batch(ids) for ids in (range(5), range(1000, 21_000), range(5, 10))
    )
    assert (
        first_metrics == last_metrics == (10, 1)
        and PerformanceMonitor(spark, output).read().first().n_rows == 20_010
    )


def test_csv_files_are_ingested_incrementally(spark, tmp_path, output):
    schema = StructType.fromDDL("sk_id_curr bigint, target bigint, amt_credit double")
    ingestion = CsvIngestion(spark, output, "loans", schema.names, schema)
    (tmp_path / "arrivals").mkdir()
    # Synthetic lines, some of them deliberately malformed.
    for index, lines in enumerate(
        ["1,0,10\n\n \t\n\f\n2,1,1d\n", '1,0,10\n3\n4,1,5,too many\n5,x,"7.5"\n']
    ):
        (tmp_path / "arrivals" / f"{index}.csv").write_text(
            f"sk_id_curr,target,amt_credit\n{lines}"
        )
        await_queries(ingestion.start(str(tmp_path / "arrivals")))
        delete_last_checkpoint_commit(output)
    await_queries(ingestion.start(str(tmp_path / "arrivals")))
    assert collect_tuples(ingestion.class_counts()) == [
        ("loans", "0", 2, 0, 20.0),
        ("loans", "1", 1, 1, None),
        ("loans", "none", 3, 6, 7.5),
    ]
    assert collect_tuples(read_table(spark, f"{output}/rejected", "loans")) == [
        ("4,1,5,too many",)
    ]


def test_query_failure_stops_all_queries(spark, small_root, tmp_path):
    def start_query(name, column):
        df = stream_table(spark, small_root, OUTCOMES_TABLE).select(column)
        return (
            df.writeStream.format("noop")
            .option("checkpointLocation", str(tmp_path / name))
            .start()
        )

    queries = [
        start_query("good", "outcome_id"),
        start_query("bad", F.raise_error("made-up failure").cast("int")),
    ]
    with pytest.raises(Exception, match="made-up failure"):
        await_queries(queries)
    assert not any(query.isActive for query in queries)
