"""Check the physical plan properties that reports need in order to scale to large tables."""

import datetime
import re

import pytest

from creditloom.catalog import FEED_TABLE, OUTCOMES_TABLE, TEST_TABLE, TRAIN_TABLE
from creditloom.jobs import maintenance
from creditloom.jobs.maintenance import build_next_training_rows
from creditloom.jobs.profiling import DailyProfile
from creditloom.plans.registry import discover_reports
from creditloom.session import session_settings
from creditloom.sources.batches import BatchStore
from creditloom.sources.tables import read_table

JVM_ONLY_REPORTS = [
    "summary_stats_by_class",
    "missing_value_report",
    "default_rate_by_bin",
    "train_test_drift",
    "approx_distinct_counts",
    "score_stored_logistic",
    "logistic_reason_codes",
    "permutation_importance",
    "threshold_sweep",
    "approval_cutoff_by_outlet",
    "one_hot_encode",
    "target_encode_categories",
]


def explain_report(spark, name, data_root, mode="formatted"):
    execution = discover_reports()[name](spark, data_root)._jdf.queryExecution()
    return spark._jvm.PythonSQLUtils.explainString(execution, mode)


def scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", JVM_ONLY_REPORTS)
def test_plan_has_no_python_udf_or_cross_join(spark, small_root, name):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", explain_report(spark, name, small_root)
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_stored_logistic",
        "score_stored_forest",
        "logistic_reason_codes",
        "dense_feature_table",
    ],
)
def test_scoring_and_encoding_do_not_shuffle(spark, small_root, name):
    assert "Exchange" not in explain_report(spark, name, small_root)


def test_tree_scoring_udf_is_evaluated_once_for_all_outputs(spark, small_root):
    assert (
        explain_report(spark, "score_stored_forest", small_root, "simple").count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_narrow_reports_prune_unused_columns(spark, small_root):
    assert scanned_columns(explain_report(spark, "metrics_by_outlet", small_root)) == [
        ["target", "outlet_code", "ext_risk_2"]
    ]


def test_column_groups_scan_each_feature_once(spark, small_root):
    scanned = [
        name
        for scan in scanned_columns(
            explain_report(spark, "summary_stats_by_class", small_root)
        )
        for name in scan
    ]
    features = [name for name in scanned if name != "target"]
    assert len(features) == len(set(features)) == 86


@pytest.mark.parametrize(
    "name",
    [
        "default_rate_by_bin",
        "missing_value_report",
        "approx_distinct_counts",
        "calibration_table",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_root, name):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.hugeMethodLimit": "65535",
        },
    ):
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            explain_report(spark, name, small_root, "codegen"),
        )
    assert sizes and max(map(int, sizes)) < 8000


def test_hot_key_versions_are_reduced_before_shuffle(spark, small_root):
    df = build_next_training_rows(
        *(
            read_table(spark, small_root, name)
            for name in (TRAIN_TABLE, TEST_TABLE, FEED_TABLE, OUTCOMES_TABLE)
        )
    )
    assert re.search(
        r"row_number\(\), 1, Partial",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def test_unmatched_training_rows_are_not_shuffled(spark, small_root):
    train, *other_tables = (
        read_table(spark, small_root, name)
        for name in (TRAIN_TABLE, TEST_TABLE, FEED_TABLE, OUTCOMES_TABLE)
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        df = build_next_training_rows(
            train, *(table.where("sk_id_curr % 50 = 0") for table in other_tables)
        )
        execution = df._jdf.queryExecution()
        assert execution.toRdd().count() >= train.count()

    def count_shuffled_wide_rows(node):
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        is_wide_shuffle = node.nodeName() == "Exchange" and node.output().size() > 50
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_wide_shuffle
            else 0
        )
        return n_written + sum(map(count_shuffled_wide_rows, children))

    assert 0 < count_shuffled_wide_rows(execution.executedPlan()) < train.count() / 4


def test_id_filter_false_positives_do_not_change_training_rows(
    spark, awkward_root, monkeypatch
):
    tables = [
        read_table(spark, awkward_root, name)
        for name in (TRAIN_TABLE, TEST_TABLE, FEED_TABLE, OUTCOMES_TABLE)
    ]
    columns = ("sk_id_curr", "target", "feature_source", "label_source")
    results = []
    for bits in (1, 128, maintenance.FILTER_BITS):
        monkeypatch.setattr(maintenance, "FILTER_BITS", bits)
        results.append(
            sorted(build_next_training_rows(*tables).select(*columns).collect())
        )
    assert results[0] == results[1] == results[2]


def test_daily_profile_deduplicates_once_and_summarizes_stored_rows(
    spark, small_root, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        BatchStore,
        "add",
        lambda _, df, batch_id: plans.append(df._jdf.queryExecution().toString()),
    )
    DailyProfile(spark, str(tmp_path)).load(
        read_table(spark, small_root, FEED_TABLE), datetime.date(2025, 3, 1)
    )
    assert len(plans) == 1 and "message_id" not in plans[0]
