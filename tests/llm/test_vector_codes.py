"""Check product quantisation codes against a reference k-means (Lloyd's algorithm) with exhaustive centroid search."""

import hashlib
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from creditloom.llm import vector_codes
from creditloom.llm.queries import compress_embeddings
from creditloom.llm.vector_codes import (
    VECTOR_CODES_SQL,
    Codebooks,
    QuantiserConfig,
    compress,
    decode_vectors,
)
from creditloom.session import get_shared_dir
from creditloom.sources.tables import read_table, write_table
from tests.support import assert_same_rows, run_reference_sql, collect_tuples

SCHEMA = "vec_id bigint, embedding array<float>"


def reference_kmeans(vectors, config):
    """Return the codes, squared errors and codebooks for `vectors`, which must be sorted by id."""
    subvectors = (
        np.floor(np.array(vectors, float) * config.scale)
        .astype(int)
        .reshape(len(vectors), config.parts, -1)
    )
    codebooks = subvectors[: config.entries].swapaxes(0, 1).copy()
    for _ in range(config.rounds):
        nearest = (
            np.square(subvectors[:, :, None] - codebooks).sum(axis=3).argmin(axis=2)
        )
        for subspace, cluster in np.ndindex(codebooks.shape[:2]):
            if len(members := subvectors[nearest[:, subspace] == cluster, subspace]):
                codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    distances = np.square(subvectors[:, :, None] - codebooks).sum(axis=3)
    return (
        list(map(bytes, distances.argmin(axis=2).tolist())),
        distances.min(axis=2).sum(axis=1).tolist(),
        codebooks,
    )


@pytest.mark.parametrize(("n_rows", "rounds"), [(400, 0), (400, 5), (3, 2)])
def test_coarse_vectors_with_many_ties_match_reference_kmeans(spark, n_rows, rounds):
    vectors = (
        np.random.default_rng(rounds).integers(-12, 12, (n_rows, 6)) / 8
    ).tolist()
    vectors[1::3] = [vectors[0]] * len(vectors[1::3])
    config = QuantiserConfig(parts=3, entries=9, rounds=rounds, scale=4)
    encoded_df, codebooks = compress(
        spark.createDataFrame(list(enumerate(vectors))[::-1], SCHEMA), config
    )
    codes, errors, centroids = reference_kmeans(vectors, config)
    assert collect_tuples(encoded_df) == list(
        zip(range(n_rows), codes, errors, strict=True)
    )
    assert codebooks.entries.tolist() == centroids.tolist()


def test_incremental_reassignment_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    for _ in range(50):
        vectors = rng.integers(-2, 3, (200, 8))
        centroids = rng.integers(-2, 3, (4, 7, 2))
        updated = centroids + rng.integers(-1, 2, centroids.shape) * (
            rng.random((4, 7, 1)) < 0.3
        )
        previous = Codebooks(centroids, 1).assign(vectors)
        codebooks = Codebooks(updated, 1)
        assert np.array_equal(
            codebooks.reassign(vectors, previous, (updated != centroids).any(axis=2)),
            codebooks.assign(vectors),
        )


def test_subvector_with_unchanged_centroid_searches_only_moved_centroids(monkeypatch):
    vectors = np.array([[0], [11], [19], [30]])
    centroids = np.array([[[0], [10], [20], [30]]])
    previous = Codebooks(centroids, 1).assign(vectors)
    calls = []
    real_nearest = vector_codes._nearest
    monkeypatch.setattr(
        vector_codes,
        "_nearest",
        lambda a, b: calls.append((len(a), len(b))) or real_nearest(a, b),
    )
    centroids[0, 0] = 12
    assignment = Codebooks(centroids, 1).reassign(
        vectors, previous, np.array([[True, False, False, False]])
    )
    assert calls == [(1, 4), (3, 1)] and assignment.indexes.ravel().tolist() == [
        1,
        0,
        2,
        3,
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid = [None, [], [1.0, None], [math.nan, 0.0], [-math.inf, 0.0]]
    rows = [
        *enumerate(invalid),
        (None, [9.0, 9.0]),
        (7, [2.0, 2.0]),
        (7, [0.0, 0.0]),
        (7, [0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS CODE", "1 AS vector", "2 AS `row.a`"
    )
    encoded_df, codebooks = compress(
        vectors_df, QuantiserConfig(parts=2, entries=3, rounds=0, scale=1)
    )
    assert codebooks.entries.ravel().tolist() == [0, 0, 2] * 2
    assert collect_tuples(encoded_df) == [
        (None, 1, 2, b"\2\2", 98),
        *[(7, 1, 2, b"\0\0", 0)] * 2,
        (7, 1, 2, b"\2\2", 0),
    ]
    empty_df, codebooks = compress(vectors_df.limit(0))
    assert (empty_df.count(), empty_df.dtypes, codebooks.entries.size) == (
        0,
        encoded_df.dtypes,
        0,
    )


def test_outliers_get_null_codes_and_do_not_affect_other_rows(spark):
    vectors = (np.random.default_rng(3).integers(-99, 99, (40, 4)) / 8).tolist()
    config = QuantiserConfig(2, 5)
    outliers = [[1e30] * 4, [0.0, 0.0, -1e7, 0.0], [1.0] * 6, [1.0]]
    encoded_df, codebooks = compress(
        spark.createDataFrame(list(enumerate([*outliers, *vectors], -4)), SCHEMA),
        config,
    )
    codes, errors, centroids = reference_kmeans(vectors, config)
    assert collect_tuples(encoded_df) == [
        *((n, None, None) for n in range(-4, 0)),
        *zip(range(40), codes, errors, strict=True),
    ]
    assert codebooks.entries.tolist() == centroids.tolist()

    outlier_only_df, codebooks = compress(
        spark.createDataFrame([(1, outliers[0])], SCHEMA), config
    )
    assert (collect_tuples(outlier_only_df), codebooks.entries.size) == (
        [(1, None, None)],
        0,
    )


def test_errors_are_exact_within_int64_and_null_on_overflow(spark):
    large = 2.0**30
    vectors_df = spark.createDataFrame(
        [(0, [-large, -large]), (1, [large, 3.0]), (2, [large, large])], SCHEMA
    )
    encoded_df, _ = compress(
        vectors_df, QuantiserConfig(parts=2, entries=1, rounds=0, scale=1)
    )
    assert collect_tuples(encoded_df) == [
        (0, b"\0\0", 0),
        (1, b"\0\0", 2**62 + (2**30 + 3) ** 2),
        (2, b"\0\0", None),
    ]


def test_zero_pads_dimension_not_divisible_by_subspace_count(spark):
    vectors = np.random.default_rng(4).integers(-99, 99, (30, 10)) / 8
    config = QuantiserConfig(parts=4, entries=6)
    encoded_df, codebooks = compress(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA), config
    )
    codes, errors, _ = reference_kmeans(np.pad(vectors, [(0, 0), (0, 2)]), config)
    assert collect_tuples(encoded_df) == list(
        zip(range(30), codes, errors, strict=True)
    )
    assert (
        decode_vectors(encoded_df, codebooks).where("size(embedding) = 10").count()
        == 30
    )


def test_each_iteration_deletes_previous_staging_table(spark, monkeypatch):
    table_counts = []
    real_updated = vector_codes._updated

    def count_tables():
        return len(list(Path(get_shared_dir(spark)).glob("vector-codes-*/*")))

    monkeypatch.setattr(
        vector_codes,
        "_updated",
        lambda *args: table_counts.append(count_tables()) or real_updated(*args),
    )
    compress(
        spark.createDataFrame([(n, [float(n)]) for n in range(100)], SCHEMA),
        QuantiserConfig(1, 4, rounds=3),
    )
    assert (table_counts, count_tables()) == ([1, 1, 1], 0)


def test_high_dimensional_vectors_round_trip_within_quantisation_error(spark):
    vectors = np.random.default_rng(2).normal(size=(5, 8192)).astype(np.float32)
    encoded_df, codebooks = compress(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    decoded = [
        row[1]
        for row in collect_tuples(
            decode_vectors(encoded_df, codebooks).select("vec_id", "embedding")
        )
    ]
    assert np.abs(decoded - vectors).max() <= 0.5 / 256
    invalid_codes_df = spark.createDataFrame(
        [(None,), (b"\0",), (b"\xff" * 16,)], "code binary"
    )
    assert (
        decode_vectors(invalid_codes_df, codebooks).where("embedding IS NULL").count()
        == 3
    )


def test_compress_embeddings_matches_reference_kmeans(spark, medium_root, tmp_path):
    df = read_table(spark, medium_root, "embeddings").selectExpr(
        "vec_id", "embedding", "nullif(label, 3) AS label"
    )
    ids, vectors, labels = zip(
        *collect_tuples(write_table(df, str(tmp_path), "embeddings")), strict=True
    )
    codes, errors, codebooks = reference_kmeans(vectors, QuantiserConfig())
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    for label, error in zip(labels, errors, strict=True):
        error_by_label[label] += error
    expected = zip(
        ids,
        map(bytes.hex, codes),
        errors,
        map(error_by_label.get, labels),
        [digest] * len(ids),
        strict=True,
    )
    assert collect_tuples(compress_embeddings(spark, str(tmp_path))) == list(expected)


def test_compress_embeddings_matches_reference_sql(spark, medium_root):
    assert_same_rows(
        compress_embeddings(spark, medium_root),
        run_reference_sql(VECTOR_CODES_SQL, medium_root),
    )


@pytest.mark.parametrize("n_usable", [0, 5, 300])
def test_duplicates_invalid_vectors_and_null_labels_match_reference_sql(
    spark, tmp_path, n_usable
):
    valid = (np.random.default_rng(2).integers(-3, 3, (n_usable, 32)) / 300).tolist()
    valid[::3] = valid[:1] * len(valid[::3])
    invalid = [
        None,
        *([0.5] * 31 + [bad_value] for bad_value in (None, math.nan, -math.inf)),
    ]
    rows = [
        (i - 7, vector, i % 3 or None) for i, vector in enumerate([*invalid, *valid])
    ]
    write_table(
        spark.createDataFrame(rows, f"{SCHEMA}, label int"), str(tmp_path), "embeddings"
    )
    expected = run_reference_sql(VECTOR_CODES_SQL, tmp_path)
    assert expected.num_rows == n_usable
    assert_same_rows(compress_embeddings(spark, str(tmp_path)), expected)
