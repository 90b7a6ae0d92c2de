"""Test reports on eight synthetic loans against hand-computed results."""

from collections import Counter
from hashlib import md5
from math import exp, log

import pytest

from creditloom.catalog import (
    FEED_TABLE,
    OUTCOMES_TABLE,
    TEST_TABLE,
    TRAIN_TABLE,
    TREES_TABLE,
)
from creditloom.models.explain import reason_codes
from creditloom.models.linear import LinearModel
from creditloom.models.trees import NODE_SCHEMA
from creditloom.operators.preparation import class_balance
from creditloom.operators.roles import ColumnRoles
from creditloom.plans import evaluation, profiling, upkeep
from creditloom.sources.tables import read_table, write_table
from tests.support import collect_tuples

SCHEMA = "sk_id_curr bigint, target bigint, debt double, shop string"
LOANS = [
    (1, 0, 0.0, "a"),
    (2, 0, 1.0, "a"),
    (3, 0, 1.0, "a"),
    (4, 0, None, "a"),
    (5, 0, 1.0, "unknown"),
    (6, 1, 5.0, None),
    (7, 1, 5.0, ""),
    (8, 1, float("nan"), "a"),
]
NEW_LOANS = [
    (11, 0, 5.0, "a"),
    (12, 0, 5.0, "b"),
    (13, 0, 5.0, "b"),
    (14, 0, 5.0, None),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    data_root = str(tmp_path_factory.mktemp("eight loans"))
    write_table(spark.createDataFrame(LOANS, SCHEMA), data_root, TRAIN_TABLE)
    write_table(
        spark.createDataFrame(NEW_LOANS, SCHEMA).drop("target"), data_root, TEST_TABLE
    )
    return data_root


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def population_stability_index(p_counts, q_counts):
    p, q = (
        [(count + 0.5) / (sum(counts) + len(counts) / 2) for count in counts]
        for counts in (p_counts, q_counts)
    )
    return sum((a - b) * log(a / b) for a, b in zip(p, q, strict=True))


def test_information_value(spark, root):
    # The groups are 0, 1, 5 and missing for debt, and 'a' and 'unknown' for shop.
    expected = ("debt", 4, population_stability_index([0, 0, 2, 1], [1, 3, 0, 1])), (
        "shop",
        2,
        population_stability_index([1, 2], [4, 1]),
    )
    actual = profiling.information_value(spark, root).select(
        "column_name", "n_groups", "information_value"
    )
    assert collect_tuples(actual) == approx_rows(*expected)


def test_missing_value_report(spark, root):
    actual = collect_tuples(profiling.missing_value_report(spark, root))
    assert actual == approx_rows(
        ("debt", 2, 0.25, 1, 1 / 2, 2 / 6), ("shop", 2, 0.25, 1, 1.0, 1 / 6)
    )


def test_default_rate_by_category(spark, root):
    expected = ("shop", "a", 5, 1, 1 / 5, 8 / 15), (
        "shop",
        "unknown",
        3,
        2,
        2 / 3,
        16 / 9,
    )
    assert collect_tuples(
        profiling.default_rate_by_category(spark, root)
    ) == approx_rows(*expected)


def test_best_split_per_feature(spark, root):
    # The parent Gini impurity is 15/32. One of the six loans left of the split at 5 defaults,
    # so the weighted child impurity is 3/4 * 5/18.
    expected = ("debt", 5.0, 15 / 32 - 5 / 24, 6, 2, 1 / 6, 1.0)
    assert collect_tuples(profiling.best_split_per_feature(spark, root)) == approx_rows(
        expected
    )


def test_train_test_drift(spark, root):
    expected = ("debt", 4, population_stability_index([1, 3, 2, 2], [0, 0, 4, 0])), (
        "shop",
        3,
        population_stability_index([5, 3, 0], [1, 1, 2]),
    )
    actual = profiling.train_test_drift(spark, root).select(
        "column_name", "n_groups", "psi"
    )
    assert collect_tuples(actual) == approx_rows(*expected)


def test_unseen_categories(spark, root):
    assert collect_tuples(profiling.unseen_categories(spark, root)) == [
        ("shop", "b", 2, 0.5, 12)
    ]


def test_reason_codes(spark, root):
    df = read_table(spark, root, TRAIN_TABLE).where("sk_id_curr IN (1, 2, 6)")
    model = LinearModel.of_terms(
        {("debt", None): 0.5, ("shop", "a"): 0.5, ("shop", "unknown"): -9.0}
    )
    expected = [
        (1, 1, "shop", 0.5),
        (2, 1, "debt", 0.5),
        (2, 2, "shop", 0.5),
        (6, 1, "debt", 2.5),
    ]
    assert (
        collect_tuples(reason_codes(model, df, ColumnRoles.of(df.schema))) == expected
    )


def test_class_balance(spark, root):
    def hash_bucket(salt, key):
        return int(md5(f"1234:{salt}:{key}".encode()).hexdigest()[:8], 16) % 10_000

    assignments = [
        (
            hash_bucket("sample", key) < 5000,
            "train" if hash_bucket("split", key) < 8000 else "holdout",
        )
        for key, *_ in LOANS
    ]
    counts = Counter(
        (*assignment, loan[1])
        for assignment, loan in zip(assignments, LOANS, strict=True)
    )
    expected = sorted(
        (*group, count, count / assignments.count(group[:2]))
        for group, count in counts.items()
    )
    assert (
        collect_tuples(class_balance(read_table(spark, root, TRAIN_TABLE), 0.5))
        == expected
    )


def test_summary_stats_by_class(spark, root):
    expected = ("debt", 0, 4, 0.75, 0.5, 0.0, 1.0), ("debt", 1, 2, 5.0, 0.0, 5.0, 5.0)
    assert collect_tuples(profiling.summary_stats_by_class(spark, root)) == approx_rows(
        *expected
    )


def test_default_rate_by_bin(spark, root):
    bins = profiling.default_rate_by_bin(spark, root).select(
        "bin_no", "n_rows", "n_default", "default_rate"
    )
    non_empty_bins = {0: (1, 0, 0.0), 10: (3, 0, 0.0), 49: (2, 2, 1.0)}
    assert collect_tuples(bins) == [
        (bin_no, *non_empty_bins.get(bin_no, (0, 0, None))) for bin_no in range(50)
    ]


def test_metrics_by_outlet(spark, tmp_path):
    scores = [
        ("a", 0.9, 1),
        ("a", 0.6, 0),
        ("a", 0.5, 1),
        ("a", 0.1, 0),
        ("a", 0.2, 0),
        ("a", None, 1),
        ("", None, 0),
    ]
    schema = "sk_id_curr bigint, outlet_code string, ext_risk_2 double, target bigint"
    write_table(
        spark.createDataFrame([(key, *row) for key, row in enumerate(scores)], schema),
        str(tmp_path),
        TRAIN_TABLE,
    )
    expected = ("a", 6, 1, 1, 1, 1, 2, 3 / 5, 1 / 2, 3 / 5), (
        "unknown",
        1,
        1,
        0,
        0,
        0,
        0,
        None,
        None,
        None,
    )
    assert collect_tuples(
        evaluation.metrics_by_outlet(spark, str(tmp_path))
    ) == approx_rows(*expected)


@pytest.fixture(scope="module")
def later_root(spark, tmp_path_factory):
    """Write a six-loan dataset with feed updates, outcomes and stored trees.

    Loans 1 and 2 are in the training table, 3 to 5 are in the test table, 4 is corrected twice,
    and 6 is only in the feed. Timestamps are day numbers.
    """
    base_schema = "sk_id_curr bigint, amt_income_total double, amt_credit double, days_birth bigint"
    outcomes = [
        (1, 2, 1, 1),
        (2, 3, 1, 2),
        (3, 3, 0, 1),
        (4, 4, 0, 1),
        (5, 4, 1, 1),
        (6, 4, None, 9),
        (7, 6, 0, None),
    ]
    stump = [
        (1, "amt_credit", None, 35.0, 0.0),
        (2, None, None, None, 0.0),
        (3, None, None, None, 0.75),
    ]
    tables = {
        TRAIN_TABLE: (
            [(1, 1.0, 10.0, -1, 0), (2, 2.0, 20.0, -2, 0)],
            f"{base_schema}, target bigint",
        ),
        TEST_TABLE: (
            [(3, 3.0, 30.0, -3), (4, 4.0, 40.0, -4), (5, 5.0, 50.0, -5)],
            base_schema,
        ),
        FEED_TABLE: (
            [
                (4, None, 44.0, -4, 1, 2),
                (4, 4.0, 41.0, -4, 2, 1),
                (6, 6.0, 60.0, -6, 3, None),
            ],
            f"{base_schema}, message_id bigint, changed_at int",
        ),
        OUTCOMES_TABLE: (
            outcomes * 2,
            "outcome_id bigint, sk_id_curr bigint, target bigint, observed_at int",
        ),
        TREES_TABLE: (
            [(m, 0, *node) for m in ("boosted", "forest") for node in stump],
            f"model_name string, {NODE_SCHEMA}",
        ),
    }
    data_root = str(tmp_path_factory.mktemp("six loans"))
    for name, (rows, schema) in tables.items():
        write_table(spark.createDataFrame(rows, schema), data_root, name)
    return data_root


def test_backtest_stored_trees(spark, later_root):
    # Loans 3 and 4 have defaulted and reach the leaves with values 0 and 0.75.
    brier_scores = {
        "boosted": (0.5**2 + (1 + exp(0.75)) ** -2) / 2,
        "forest": (1 + 0.25**2) / 2,
    }
    expected = (
        (name, 2, 1, 0, 1, 0, 1 / 2, 2 / 3, brier)
        for name, brier in brier_scores.items()
    )
    assert collect_tuples(
        evaluation.backtest_stored_trees(spark, later_root)
    ) == approx_rows(*expected)


def test_refresh_training_table(spark, later_root):
    assert collect_tuples(upkeep.refresh_training_table(spark, later_root)) == [
        (1, 0, "train", "train", 1.0, 10.0, -1),
        (2, 1, "train", "outcome", 2.0, 20.0, -2),
        (3, 1, "test", "outcome", 3.0, 30.0, -3),
        (4, 1, "feed", "outcome", None, 44.0, -4),
        (6, 0, "feed", "outcome", 6.0, 60.0, -6),
    ]
