import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from creditloom.llm.components import connected_components
from creditloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from creditloom.llm.queries import cluster_documents
from creditloom.llm.staging import broadcast_if_small
from creditloom.sources.tables import read_table
from tests.llm.support import documents, words
from tests.support import collect_tuples


def brute_force_clusters(texts, percent):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (key, len(shingles[key]), min(clusters[key]), key == min(clusters[key]))
        for key in sorted(shingles)
    ]


@pytest.fixture(scope="module")
def hard_texts():
    """Return a loose near-duplicate cluster, a chain, texts dominated by one passage, and pairs near the threshold."""
    rng = random.Random(1)
    base = words(rng, 120)
    chain = words(rng, 200)
    passage = words(rng, 60)
    word_lists = []
    for _ in range(130):
        word_lists.append(variant := list(base))
        for i in rng.sample(range(120), rng.randint(0, 4)):
            variant[i] = rng.choice(["some", "other", "word"])
    word_lists += [chain[i : i + 100] for i in range(0, 100, 5)]
    word_lists += [passage + words(rng, rng.randint(0, 14)) for _ in range(60)]
    for n_shared in (83, 84, 85, 86):
        original = words(rng, 104)
        word_lists += [original, original[: n_shared + 4]]
    rng.shuffle(word_lists)
    edge_cases = [
        None,
        "",
        " \t\n",
        "two Words",
        "TWO\x0bwords ",
        "two\xa0words",
        "É a b",
        "é a b",
        "a " * 7,
        "a " * 5,
    ]
    long_doc = words(rng, 60_000)
    return [
        *map(" ".join, word_lists),
        *edge_cases,
        " ".join(long_doc),
        " ".join(long_doc[:-2000]),
    ]


@pytest.mark.parametrize("division", [{}, {"short_list": 3, "block_shingles": 3000}])
def test_clusters_match_brute_force_regardless_of_blocking(spark, hard_texts, division):
    docs = documents(spark, hard_texts).withColumns(
        dict.fromkeys(["sketch", "group", "kept"], F.lit("clash"))
    )
    clusters_df = cluster_near_duplicates(
        docs, SimilarityConfig(percent=85, **division)
    )
    assert collect_tuples(clusters_df) == brute_force_clusters(
        dict(enumerate(hard_texts)), 85
    )


def test_documents_table_clusters_match_brute_force(spark, small_root):
    texts = dict(
        read_table(spark, small_root, "documents").select("doc_id", "text").collect()
    )
    assert collect_tuples(cluster_documents(spark, small_root)) == brute_force_clusters(
        texts, 85
    )


def test_removes_duplicates_and_keeps_rows_with_null_id_or_text(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A  B", None),
        (None, "a b", "y"),
        (3, None, "z"),
        (4, None, "z"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    assert collect_tuples(drop_near_duplicates(docs)) == [
        (None, "a b", "y"),
        (1, "a b", "x"),
        (3, None, "z"),
        (4, None, "z"),
    ]


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_map_chain_and_hub_to_min_node(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, neighbor) for neighbor in range(100, 130)),
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_tuples(components_df) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 130), 500)
    ]


def test_min_shared_allows_for_sampling_error():
    assert SimilarityConfig(percent=100).min_shared == 64
    assert (
        30
        < SimilarityConfig(percent=80).min_shared
        < SimilarityConfig(percent=85).min_shared
        < 40
    )


def test_broadcasts_only_within_row_limit(spark):
    df = spark.range(10)
    assert (
        broadcast_if_small(df, max_rows=9) is df
        and broadcast_if_small(df, max_rows=10) is not df
    )
