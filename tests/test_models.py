"""Tests across the three learners: holdout quality, model persistence and the jobs that use them."""

import datetime

import numpy as np
import pytest

from creditloom.catalog import TEST_TABLE, TRAIN_TABLE
from creditloom.jobs.scoring import score_export
from creditloom.models.trees import Node, TreeEnsemble
from creditloom.operators.roles import ColumnRoles
from creditloom.plans import modelling
from creditloom.sources.tables import read_table, write_table
from tests.datasets import make_applicants, to_spark
from tests.support import collect_tuples


def test_all_learners_meet_minimum_holdout_auc(spark, medium_root):
    report = {
        row.model: row for row in modelling.compare_models(spark, medium_root).collect()
    }
    for name, min_auc in (("logistic", 0.72), ("forest", 0.80), ("boosted", 0.83)):
        row = report[name]
        assert row.auc >= min_auc and row.accuracy >= row.baseline_accuracy - 0.02
        assert (
            row.n_train + row.n_holdout == 10_000
            and row.tp + row.fp + row.fn + row.tn == row.n_holdout
        )


def test_logistic_job_runs_on_sample_of_edge_case_rows(spark, awkward_root):
    [row] = modelling.logistic_regression_job(spark, awkward_root).collect()
    assert (row.model, row.n_train, row.n_holdout, row.tp + row.fn) == (
        "logistic",
        78,
        20,
        row.n_positive,
    )


def test_tree_traversal_stops_at_leaf_or_missing_child(spark):
    nodes = [
        Node(7, 1, "x", None, 2.0, 0.1),
        Node(7, 2, "kind", "unknown", 0.5, 0.2),
        Node(7, 3, "no_such_column", None, 0.0, 0.3),
        Node(7, 5, None, None, 1.0, 0.5),
        Node(7, 7, "x", None, None, 0.7),
        Node(7, 10, None, None, None, 9.9),
    ]
    rows = [(1, 2.0, "a"), (2, None, ""), (3, 1.0, "a")]
    df = spark.createDataFrame(rows, "sk_id_curr int, x double, kind string")
    forest = TreeEnsemble(nodes, averaged=True)
    roles = ColumnRoles.of(df.schema)
    assert [row[-1] for row in collect_tuples(forest.with_probability(df, roles))] == [
        0.7,
        0.5,
        0.2,
    ]
    expected = [
        (1, "no_such_column", 1, 0.4),
        (1, "x", 1, 0.2),
        (2, "kind", 1, 0.3),
        (2, "x", 1, 0.1),
        (3, "x", 1, 0.1),
    ]
    assert collect_tuples(forest.contributions(df, roles)) == [
        pytest.approx(row) for row in expected
    ]


def test_score_export_scores_each_parsed_line(spark, tmp_path):
    applicants = make_applicants(300)
    # Inject bad records: a label of 2, a missing ID, a duplicate line and a line with too many fields.
    csv_lines = applicants.to_csv(index=False, header=False).splitlines()
    (tmp_path / "train.csv").write_text(
        "\n".join(
            [
                ",".join(applicants),
                *csv_lines,
                "5,2,0.5",
                ",1,0.5",
                csv_lines[0],
                "6" + "," * 30,
            ]
        )
    )
    (tmp_path / "test.csv").write_text(
        applicants.drop(columns="target").head(5).to_csv(index=False)
    )
    files = {
        TRAIN_TABLE: str(tmp_path / "train.csv"),
        TEST_TABLE: str(tmp_path / "test.csv"),
    }

    schema = to_spark(spark, applicants).schema
    scores = score_export(
        spark, files, schema, str(tmp_path / "staging"), str(tmp_path / "root")
    ).toPandas()
    train_scores = scores[scores["target"].isin([0, 1])]
    assert (len(scores), len(train_scores), scores["target"].isna().sum()) == (
        307,
        301,
        5,
    )
    assert train_scores["probability"].mean() == pytest.approx(
        train_scores["target"].mean(), abs=0.005
    )
    assert np.ptp(scores[scores["sk_id_curr"] == 100]["probability"]) == 0
