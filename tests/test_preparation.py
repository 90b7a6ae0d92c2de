import hashlib

import pytest
from pyspark.sql.types import StructType

from creditloom.operators.preparation import (
    fill_missing,
    select_label_and_features,
    sample,
    split,
    with_train_holdout_split,
)
from creditloom.operators.roles import ColumnRoles
from creditloom.plans.features import filled_training_rows
from tests.support import collect_tuples


def ids(df):
    return {row[0] for row in df.collect()}


def test_infers_roles_from_types_and_ignores_name_case():
    roles = ColumnRoles.of(
        StructType.fromDDL(
            "x decimal(9,2), SK_ID_CURR bigint, kind string, ok boolean, TARGET int"
        )
    )
    assert (roles.key, roles.label, roles.features) == (
        "SK_ID_CURR",
        "TARGET",
        ("x", "kind", "ok"),
    )
    assert (roles.categorical, roles.numeric, roles.measures) == (
        ("kind",),
        ("x", "ok"),
        ("x",),
    )


def test_unsupported_type_raises_with_column_name():
    schema = StructType.fromDDL("x double, signed_at timestamp")
    with pytest.raises(TypeError, match="signed_at"):
        ColumnRoles.of(schema)
    assert ColumnRoles.of(schema, ignore=["signed_at"]).role("signed_at") == "ignored"


def test_fills_missing_values_and_excludes_id_column(spark):
    rows = [
        (1, 0, 1.5, True, " "),
        (2, 1, float("nan"), None, ""),
        (3, 0, None, False, None),
    ]
    df = spark.createDataFrame(
        rows, "sk_id_curr int, target int, `d.x` double, b boolean, s string"
    )
    roles = ColumnRoles.of(df.schema)
    prepared_df = select_label_and_features(fill_missing(df, roles), roles)
    assert prepared_df.columns == ["label", "d.x", "b", "s"]
    assert collect_tuples(prepared_df) == [
        (0, 1.5, 1.0, " "),
        (0, 0.0, 0.0, "unknown"),
        (1, 0.0, 0.0, "unknown"),
    ]


def test_filled_rows_have_no_missing_values(spark, awkward_root):
    rows = filled_training_rows(spark, awkward_root).toPandas()
    assert (
        rows.shape == (1000, 102)
        and not rows.isna().any(axis=None)
        and not (rows == "").any(axis=None)
    )


def test_split_assignment_is_reproducible_without_spark(spark):
    def assign_subset(key):
        digest = hashlib.md5(f"1234:split:{key}".encode()).hexdigest()
        return "train" if int(digest[:8], 16) % 10000 < 8000 else "holdout"

    assert collect_tuples(
        with_train_holdout_split(spark.range(-50, 200), key="id")
    ) == [(key, assign_subset(key)) for key in range(-50, 200)]


@pytest.mark.parametrize("key", ["id", None])
def test_splits_are_disjoint_and_cover_all_rows(spark, key):
    train_ids, holdout_ids = map(ids, split(spark.range(5000), key=key))
    assert (
        not train_ids & holdout_ids
        and len(train_ids | holdout_ids) == 5000
        and 3850 < len(train_ids) < 4150
    )
    assert 400 < sample(spark.range(5000), key=key).count() < 600


def test_keyed_samples_are_nested_and_independent_of_partitioning(spark):
    sample_df = sample(spark.range(5000, numPartitions=1), 0.1, "id")
    assert ids(sample_df) == ids(sample(spark.range(5000).repartition(7), 0.1, "id"))
    assert ids(sample_df) < ids(sample(spark.range(5000), 0.25, "id"))
    assert 0.7 < split(sample_df, key="id")[0].count() / sample_df.count() < 0.9
