"""Test the source divergence audit against dense Python and SQL references. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from creditloom.llm import divergence, term_counts
from creditloom.llm.divergence import DIVERGENCE_SQL, AuditConfig, audit_sources
from creditloom.llm.queries import compute_source_divergence
from tests.support import assert_same_rows, run_reference_sql, collect_tuples

SCHEMA = "lang string, source string, text string"
WORDS = [
    "a",
    "B",
    "É",
    "é",
    "x1y",
    "it's",
    "Ａ",
    "😀",
    "a\xa0b",
    "[z]",
    *(f"w{letter}" for letter in "abcdefghijk"),
]


def reference_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_audit(rows, config):
    rows, findings = [
        (lang or "", source or "", reference_terms(text)) for lang, source, text in rows
    ], []
    for lang in {row[0] for row in rows}:
        docs = [row[1:] for row in rows if row[0] == lang]
        doc_frequencies = Counter(term for _, terms in docs for term in set(terms))
        vocabulary = [
            term
            for term, count in doc_frequencies.items()
            if count >= config.min_documents
        ]
        counts = {
            name: Counter(t for source, terms in docs if source == name for t in terms)
            for name, _ in docs
        }
        overall = reference_shares(sum(counts.values(), Counter()), vocabulary, config)
        shares = {
            source: reference_shares(source_counts, vocabulary, config)
            for source, source_counts in counts.items()
        }
        for source, p in shares.items():
            pairs = [
                (-sum(abs(p[t] - q[t]) for t in vocabulary), other)
                for other, q in shares.items()
                if other != source
            ]
            terms = [
                (overall[t] - p[t], t)
                for t in vocabulary
                if counts[source][t] and p[t] > overall[t]
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[: config.top_terms]),
            ):
                findings += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                ]
    return sorted(findings)


def reference_shares(counts, vocabulary, config):
    total = sum(counts[term] + config.smoothing for term in vocabulary)
    return {
        term: 1 + 10**9 * (counts[term] + config.smoothing) // total
        for term in vocabulary
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 5 + [None, "", "Ａ", "😀", *"pqrstu"]
    random_rows = [
        (
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
            " ".join(rng.choices(WORDS, k=rng.randint(0, 4))),
        )
        for _ in range(250)
    ]
    edge_cases = [
        ("en", "silent", None),
        ("en", "digits", "12 3"),
        ("fr", "a", "rare"),
        ("fr", "b", ""),
        ("es", "only", "a"),
    ]
    return random_rows + random_rows[:20] + edge_cases


@pytest.mark.parametrize("tiling", [{}, {"block_sources": 3, "tile_counts": 10}])
def test_sparse_aggregation_matches_dense_reference(spark, rows, tiling):
    config = AuditConfig(min_documents=8, top_terms=4, **tiling)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS uses", "3 AS rank"
    )
    assert collect_tuples(audit_sources(docs, config)) == reference_audit(rows, config)


def test_matches_hand_computed_values_and_breaks_ties(spark):
    docs = spark.createDataFrame(
        [("en", "p", "A b"), ("en", "q", "c,C"), ("en", "r", "c c")], SCHEMA
    )
    result_df = (
        audit_sources(docs, AuditConfig(min_documents=1, smoothing=1))
        .where("source = 'p'")
        .drop("lang", "source")
    )
    pairs = [("pair", "q", 800_000_000, 1), ("pair", "r", 800_000_000, 2)]
    assert collect_tuples(result_df) == [
        *pairs,
        ("term", "a", 177_777_778, 1),
        ("term", "b", 177_777_778, 2),
    ]


def test_hash_collision_does_not_merge_sources(spark):
    rows = [
        ("en", "news.example.org", "a a b"),
        ("en", "s0096479F7ttJQ4Q", "b c"),
        ("en", "third", "c"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    config = AuditConfig(min_documents=1)
    assert docs.selectExpr("xxhash64(0, source)").distinct().count() == 2
    assert collect_tuples(audit_sources(docs, config)) == reference_audit(rows, config)


def test_chunking_long_text_does_not_split_terms(monkeypatch):
    text = " ".join(random.Random(1).choices(WORDS, k=500)) + "z" * 100
    monkeypatch.setattr(term_counts, "PIECE_BYTES", 7)
    assert term_counts.count_document_terms(text.encode()) == Counter(
        term.encode() for term in reference_terms(text)
    )


def test_early_buffer_flush_preserves_counts(rows, monkeypatch):
    monkeypatch.setattr(term_counts, "_BUFFERED_COUNTS", 500)
    docs = [
        (lang or "", len(source or ""), (text or "").encode())
        for lang, source, text in rows
    ]
    batches = list(
        term_counts._count(
            3, iter([pa.record_batch(list(zip(*docs, strict=True)), names=list("abc"))])
        )
    )
    actual = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        terms = [
            term
            for term, width in zip(row["terms"], row["widths"], strict=True)
            for _ in range(width)
        ]
        for term, source, count in zip(terms, row["sources"], row["uses"], strict=True):
            actual[row["lang"], source, term.decode()] += count
    assert len(batches) > 20 and actual == Counter(
        (*doc[:2], t) for doc in docs for t in reference_terms(doc[2].decode())
    )


def test_very_long_text_is_not_truncated(spark):
    rows = [("en", "p", "word " * 500_000 + "last"), ("en", "q", "last word")]
    config = AuditConfig(min_documents=2)
    assert collect_tuples(
        audit_sources(spark.createDataFrame(rows, SCHEMA), config)
    ) == reference_audit(rows, config)


def test_counts_above_ten_billion_stay_exact(spark, monkeypatch):
    counts = {"p": {"a": 7 * 10**12 + 1, "b": 3 * 10**12}, "q": {"a": 5}}
    docs = spark.createDataFrame([("en", source, None) for source in counts], SCHEMA)
    source_ids = dict(docs.selectExpr("source", "xxhash64(0, source)").collect())
    overall = Counter(counts["p"]) + Counter(a=5)
    count_rows = [
        ("en", t, source_ids[source], n, overall[t], source == "p")
        for source in counts
        for t, n in counts[source].items()
    ]
    monkeypatch.setattr(
        divergence,
        "common_term_counts",
        lambda *_: spark.createDataFrame(count_rows, term_counts.TERM_COUNT_SCHEMA),
    )
    p, q = (
        reference_shares(Counter(source_counts), "ab", AuditConfig())
        for source_counts in counts.values()
    )
    distances = audit_sources(docs).where("part = 'pair'").select("value")
    assert (
        collect_tuples(distances)
        == [(abs(p["a"] - q["a"]) + abs(p["b"] - q["b"]),)] * 2
    )


def test_handles_empty_table(spark):
    result_df = audit_sources(spark.createDataFrame([], SCHEMA))
    assert (result_df.count(), result_df.columns) == (
        0,
        ["lang", "source", "part", "item", "value", "rank"],
    )


def test_source_divergence_matches_reference_sql(spark, medium_root):
    assert_same_rows(
        compute_source_divergence(spark, medium_root),
        run_reference_sql(DIVERGENCE_SQL, medium_root),
    )
