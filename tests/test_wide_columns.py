"""Test that high-cardinality vocabularies too large for the driver stay distributed without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from creditloom.functions import constants
from creditloom.models import explain
from creditloom.models.base import score
from creditloom.models.linear import LinearModel
from creditloom.models.training_set import encode
from creditloom.operators import lookups
from creditloom.operators.encoding import Encoding, fit_encoding
from creditloom.operators.roles import ColumnRoles
from creditloom.plans.registry import discover_reports
from creditloom.session import session_settings
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def tight_limits(monkeypatch):
    monkeypatch.setattr(constants, "MAX_INLINE_KEYS", 10)
    monkeypatch.setattr(lookups, "FREQUENT_KEYS", 3)


@pytest.fixture
def fetched_cards(monkeypatch):
    """Track which values of the high-cardinality `card` column are collected to the driver."""
    cards = set()
    collect = DataFrame.collect
    to_arrow = DataFrame.toArrow

    def record(result, values):
        cards.update(
            value
            for value in values
            if isinstance(value, str) and value.startswith("card ")
        )
        return result

    monkeypatch.setattr(
        DataFrame,
        "collect",
        lambda df: record(rows := collect(df), (v for row in rows for v in row)),
    )
    monkeypatch.setattr(
        DataFrame,
        "toArrow",
        lambda df: record(t := to_arrow(df), sum(t.to_pydict().values(), [])),
    )
    return cards


def make_skewed_card_loans(spark, n_rows):
    """Generate synthetic loans where a third share one `card` value and the rest have unique values."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        "id AS sk_id_curr",
        "concat('card ', IF(id % 3 = 0, 'shared', string(id))) AS card",
        "string(id % 2) AS kind",
        "pmod(hash(id), 100) / 100 AS debt",
        "bigint(pmod(hash(id), 100) + pmod(hash(id, 1), 100) > 130) AS target",
    )


def plan_size(df):
    return len(df._jdf.queryExecution().optimizedPlan().toJSON())


def test_encoding_round_trip_preserves_indexes(
    spark, tmp_path, tight_limits, fetched_cards
):
    df = make_skewed_card_loans(spark, 900)
    fitted = fit_encoding(df.where("sk_id_curr < 600"), ColumnRoles.of(df.schema))
    fitted.save(spark, f"{tmp_path}/encoding")
    loaded = Encoding.load(spark, f"{tmp_path}/encoding")
    assert (loaded.columns, loaded.sizes, len(fetched_cards)) == (
        ["card", "kind", "debt"],
        [401, 2],
        3,
    )

    vocab = ["card shared", *sorted(f"card {key}" for key in range(600) if key % 3)]
    expected = [
        vocab.index(card) if card in vocab else 401
        for _, card in collect_tuples(df.select("sk_id_curr", "card"))
    ]
    for encoding in (fitted, loaded):
        assert [
            row[1][0]
            for row in collect_tuples(
                encoding.compact(df, "sk_id_curr", ["sk_id_curr"])
            )
        ] == expected
    assert loaded.categories_at([("card", 400)])["card", 400] == vocab[400]
    assert (
        loaded.indexes_of([("card", vocab[77]), ("card", "never seen")])[
            "card", vocab[77]
        ]
        == 77
    )


def test_plan_size_does_not_grow_with_vocabulary(spark, tight_limits):
    def measure_plan_sizes(n_rows):
        df = make_skewed_card_loans(spark, n_rows)
        roles = ColumnRoles.of(df.schema)
        encoding = fit_encoding(df, roles)
        model = LinearModel.of(encoding, range(encoding.width + 1))
        compact_df = encoding.compact(df, roles.key, [])
        encoded_dfs = encoding.with_dense(compact_df), encoding.with_vectors(compact_df)
        return list(
            map(
                plan_size,
                (
                    *encoded_dfs,
                    model.with_margin(df, roles),
                    explain.reason_codes(model, df, roles),
                ),
            )
        )

    assert measure_plan_sizes(30_000) == pytest.approx(measure_plan_sizes(300), abs=500)


def test_hot_key_join_is_balanced_across_partitions(spark, tight_limits):
    df = make_skewed_card_loans(spark, 6000)
    prepared_df = fit_encoding(df, ColumnRoles.of(df.schema)).prepared(df, "sk_id_curr")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = collect_tuples(
            prepared_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    assert [row_count for _, row_count in partition_sizes] == pytest.approx(
        [1500] * 4, rel=0.1
    )


def test_unseen_hot_key_is_split_across_partitions(spark, tight_limits):
    df = make_skewed_card_loans(spark, 6000)
    encoding = fit_encoding(
        df.where("card != 'card shared'"), ColumnRoles.of(df.schema)
    )
    # Scale the AQE skew join thresholds down to fit this small dataset.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        rows = collect_tuples(
            encoding.compact(df, "sk_id_curr", ["card", F.spark_partition_id()])
        )
    hot_key_rows = [
        (partition_id, features[0])
        for card, partition_id, features in rows
        if card == "card shared"
    ]
    assert len(hot_key_rows) == 2000 and {index for _, index in hot_key_rows} == {4000}
    assert len({partition_id for partition_id, _ in hot_key_rows}) == 4


@pytest.mark.parametrize(
    "name",
    [
        "dense_feature_table",
        "export_feature_vectors",
        "score_stored_logistic",
        "logistic_reason_codes",
        "permutation_importance",
    ],
)
def test_reports_match_for_inline_and_joined_lookups(
    spark, awkward_root, monkeypatch, name
):
    inline_result = discover_reports()[name](spark, awkward_root).toArrow()
    store_calls = []
    real_store = lookups.store_entries
    monkeypatch.setattr(
        lookups,
        "store_entries",
        lambda entries: store_calls.append(entries) or real_store(entries),
    )
    monkeypatch.setattr(constants, "MAX_INLINE_KEYS", 40)
    monkeypatch.setattr(lookups, "FREQUENT_KEYS", 2)
    assert_same_rows(discover_reports()[name](spark, awkward_root), inline_result)
    assert store_calls
