import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.llm import contamination
from creditloom.llm.contamination import MatchConfig, PassageIndex, find_contamination
from creditloom.llm.queries import find_benchmark_leaks
from creditloom.session import get_shared_dir
from creditloom.sources.tables import read_table
from tests.llm.support import documents, substring_edit_distance, collect_ordered, words


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 2_000_000])
def test_candidate_filter_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(contamination, "_HITS_AT_ONCE", hits_at_once)
    rng, config = random.Random(3), MatchConfig()
    items = ["".join(rng.choices("abc", k=length)) for length in (32, 38, 63, 100)] + [
        "ab" * 25
    ]
    texts = []
    for _ in range(120):
        prefix, suffix = (
            "".join(rng.choices("abc", k=rng.choice([0, 0, 30]))) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(rng, rng.choice(items), rng.randint(0, 11))
            + suffix
        )

    [results] = PassageIndex(list(range(len(items))), items, config).search(
        pa.array(texts)
    )
    for text, matches in zip(texts, results, strict=True):
        distances = {
            item_id: substring_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: edits
            for item_id, edits in distances.items()
            if edits <= config.edits(len(items[item_id]))
        }
        assert {
            item_id: min(m[3] for m in matches if m[0] == item_id)
            for item_id, *_ in matches
        } == expected
    assert 30 < sum(map(bool, results)) < 100


def search(items, texts, config=MatchConfig()):
    return PassageIndex(list(range(len(items))), items, config).search(pa.array(texts))[
        0
    ]


def test_finds_excerpts_at_any_offset():
    rng = random.Random(6)
    item_words = words(rng, 50, "abcdefgh")
    item = " ".join(item_words)
    short_words = [word[:4] for word in item_words]
    excerpts = [item[start : start + 100] for start in range(len(item) - 99)]
    # Synthetic edits that use up the full edit budget of each excerpt.
    excerpts += [apply_random_edits(rng, excerpt, 8) for excerpt in excerpts]
    assert all(search([item], [f"zzz{excerpt}zzz" for excerpt in excerpts]))
    for n_words, should_match in ((13, True), (11, False)):
        quotes = [
            " ".join(short_words[start : start + n_words])
            for start in range(51 - n_words)
        ]
        assert set(map(bool, search([" ".join(short_words)], quotes))) == {should_match}


@pytest.mark.parametrize("size", [113, 150, 160])
def test_finds_full_item_with_edits_in_the_middle(size):
    item = "".join(random.Random(size).choices("abcdefgh", k=size))
    budget = int(MatchConfig().edits(size))
    middle = size // 2 - 8
    # Synthetic edits: substitute, delete or insert a run of characters, at the edit budget and one over it.
    for edits, expected in ((budget, [budget]), (budget + 1, [])):
        mutations = [("x" * edits, edits), ("", edits), ("x" * edits, 0)]
        texts = [
            item[:middle] + inserted + item[middle + n_deleted :]
            for inserted, n_deleted in mutations
        ]
        assert [
            [match[3] for match in matches] for matches in search([item], texts)
        ] == [expected] * 3


@pytest.mark.parametrize("hits_at_once", [50, 2_000_000])
def test_long_items_match_brute_force_passage_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(contamination, "_HITS_AT_ONCE", hits_at_once)
    rng, config = random.Random(7), MatchConfig()
    items = ["".join(rng.choices("abc", k=size)) for size in (101, 114, 126)]
    for item_id, item in enumerate(items):
        texts = []
        for _ in range(12):
            # Synthetic edits, clustered in one segment of the item or of an excerpt.
            base_text = rng.choice([item, item[rng.randrange(20) :][:100]])
            start = rng.randrange(20, 50)
            texts.append(
                base_text[:start]
                + apply_random_edits(
                    rng, base_text[start : start + 40], rng.randint(6, 14)
                )
                + base_text[start + 40 :]
            )
        passages = [
            item,
            *(item[start : start + 100] for start in range(len(item) - 99)),
        ]
        for text, matches in zip(texts, search(items, texts), strict=True):
            distances = (
                (substring_edit_distance(passage, text), len(passage))
                for passage in passages
            )
            within_budget = [
                edits for edits, size in distances if edits <= config.edits(size)
            ]
            assert [(match[0], match[3]) for match in matches] == (
                [(item_id, min(within_budget))] if within_budget else []
            )


@pytest.mark.parametrize("shard_chars", [300, 2_000_000])
def test_reports_match_offsets_and_does_not_flag_edge_case_rows(spark, shard_chars):
    rng = random.Random(4)
    item, other_item, filler = (
        " ".join(words(rng, count)) for count in (50, 20, 200_000)
    )
    items = [
        (7, item),
        (7, item),
        (8, other_item),
        (None, other_item),
        (9, None),
        (10, ""),
        (11, "too short"),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    reformatted = item.upper().replace(" ", " \n ")
    texts = [
        f"é😀 {reformatted} end",
        filler + item,
        item[100:260],
        other_item,
        other_item,
    ]
    texts += [None, "", "too short", item[:70], item[70:140]]
    docs = documents(spark, texts).withColumns(
        {"matches": F.lit("clash"), "contaminated": F.lit("clash")}
    )

    result_df = find_contamination(docs, benchmark, shard_chars=shard_chars)
    matches = [list(map(tuple, row)) for row in collect_ordered(result_df, "matches")]
    assert matches[0] == [(7, 3, 3 + len(reformatted), 0)] and matches[1] == [
        (7, len(filler), len(texts[1]), 0)
    ]
    assert [match[0] for match in matches[2]] == [7]
    assert (
        matches[3]
        == matches[4]
        == [(None, 0, len(other_item), 0), (8, 0, len(other_item), 0)]
    )
    assert collect_ordered(result_df, "contaminated") == [True] * 5 + [False] * 5


def test_storage_stays_bounded_with_more_shards_and_short_items_are_logged(
    spark, caplog
):
    rng = random.Random(5)
    shared_dir = Path(get_shared_dir(spark))
    items = [" ".join(words(rng, 20)) for _ in range(6)]
    benchmark = spark.createDataFrame(
        list(enumerate([*items, "too short"])), "item_id bigint, text string"
    )
    docs = documents(spark, [" ".join([*words(rng, 20_000), item]) for item in items])
    for shard_chars in (500, 200):
        existing_paths = set(shared_dir.rglob("*"))
        result_df = find_contamination(docs, benchmark, shard_chars=shard_chars)
        assert collect_ordered(result_df, "matches.item_id") == [
            [item_id] for item_id in range(6)
        ]
        assert (
            sum(
                path.stat().st_size
                for path in set(shared_dir.rglob("*")) - existing_paths
            )
            < 20_000
        )
    assert "1 benchmark items have under 32 characters" in caplog.text


def test_handles_empty_tables(spark):
    docs = documents(spark, ["some text"])
    assert collect_ordered(
        find_contamination(docs, docs.toDF("item_id", "text").limit(0)), "contaminated"
    ) == [False]
    assert find_contamination(docs.limit(0), docs.toDF("item_id", "text")).count() == 0


def test_rejects_config_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        MatchConfig(edit_rate=0.2)


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, medium_root):
    def read_normalised_texts(table_name):
        return {
            row[0]: " ".join(row.text.lower().split())
            for row in read_table(spark, medium_root, table_name).collect()
        }

    items = read_normalised_texts("benchmark").values()
    expected = {
        doc_id
        for doc_id, text in read_normalised_texts("documents").items()
        if any(item in text for item in items)
    }
    actual = {
        row.doc_id
        for row in find_benchmark_leaks(spark, medium_root)
        .where("contaminated")
        .collect()
    }
    assert actual == expected != set()
