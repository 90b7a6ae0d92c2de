from hashlib import md5

import pytest

from creditloom.functions import constants
from creditloom.operators import lookups
from creditloom.operators.roles import ColumnRoles
from creditloom.operators.target_encoding import fit_target_encoding
from tests.datasets import make_applicants, fill_features, to_spark
from tests.support import collect_tuples


def compute_fold(key, n_folds):
    return int(md5(f"1234:fold:{key}".encode()).hexdigest()[:8], 16) % n_folds


@pytest.mark.parametrize("inline_keys", [1000, 0])
def test_encoding_matches_smoothed_out_of_fold_rates(spark, monkeypatch, inline_keys):
    monkeypatch.setattr(constants, "MAX_INLINE_KEYS", inline_keys)
    monkeypatch.setattr(lookups, "FREQUENT_KEYS", 2)
    pdf = make_applicants(200)[["sk_id_curr", "target", "shop"]]
    pdf.loc[0, "shop"] = "only once"
    shops = fill_features(pdf)["shop"]
    labels = pdf["target"]
    fold_ids = pdf["sk_id_curr"].map(lambda key: compute_fold(key, 3))

    def smoothed_rate(shop, train_mask):
        shop_mask = train_mask & (shops == shop)
        return (labels[shop_mask].sum() + 4 * labels[train_mask].mean()) / (
            shop_mask.sum() + 4
        )

    df = to_spark(spark, pdf)
    encoding = fit_target_encoding(df, ColumnRoles.of(df.schema), folds=3, smoothing=4)
    expected = [
        (k, raw, f, smoothed_rate(s, fold_ids != f))
        for (k, _, raw), s, f in zip(pdf.values, shops, fold_ids, strict=True)
    ]
    assert collect_tuples(
        encoding.encode_out_of_fold(df, ["sk_id_curr", "shop"])
    ) == list(map(pytest.approx, expected))

    new_df = spark.createDataFrame(
        list(enumerate(["a", None, "never seen"])), "sk_id_curr bigint, shop string"
    )
    actual = [
        value for _, value in collect_tuples(encoding.encode(new_df, ["sk_id_curr"]))
    ]
    assert actual == pytest.approx(
        [
            smoothed_rate("a", fold_ids >= 0),
            smoothed_rate("unknown", fold_ids >= 0),
            labels.mean(),
        ]
    )


def test_encoding_is_null_when_other_folds_are_empty(spark):
    df = spark.createDataFrame(
        [(1, 1, "a")], "sk_id_curr bigint, target bigint, fold string"
    )
    encoding = fit_target_encoding(df, ColumnRoles.of(df.schema))
    assert collect_tuples(encoding.encode_out_of_fold(df, ["sk_id_curr"])) == [
        (1, compute_fold(1, 5), None)
    ]
    assert collect_tuples(encoding.encode(df, [])) == [(1.0,)]
    assert collect_tuples(
        fit_target_encoding(df.limit(0), ColumnRoles.of(df.schema)).encode(df, [])
    ) == [(None,)]
