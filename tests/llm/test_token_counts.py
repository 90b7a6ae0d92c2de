"""Check token counts against the tokenizers library. All texts are synthetic."""

import os
import random
from dataclasses import replace
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm.bpe import DEFAULT_TOKENIZER_FILE, ByteBpe
from creditloom.llm.queries import compute_document_sizes
from creditloom.llm.token_counts import TokenCounter, _get_transducers, count_tokens
from creditloom.llm.transducers import prefix_scan
from creditloom.sources.tables import read_table
from tests.llm.support import documents, collect_ordered
from tests.support import collect_tuples

FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0 　'stmdrvelS19٣½.!=-éß漢😀́�",
    *(
        "  ",
        "'ll",
        "'re",
        "the",
        " international",
        "ization",
        "<|endoftext|>",
        "<|endof",
        "=" * 9,
        "a" * 5,
    ),
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.of(ByteBpe.from_file())


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda texts: [
        len(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def counts(counter, texts):
    return counter.count([text.encode() for text in texts]).tolist()


def reference_token_count(word, merges):
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return len(tokens)


def test_prefix_scan_matches_sequential_transitions():
    rng = np.random.default_rng(0)
    for n_chunks in (1, 2, 7, 8, 100):
        transitions, emitted = rng.integers(5, size=(2, n_chunks, 5))
        successor = np.append(
            transitions + 5 * np.arange(1, n_chunks + 1)[:, None],
            5 * n_chunks + np.arange(5),
        )
        states, totals = prefix_scan(
            successor, np.append(emitted, [0] * 5), 3, n_chunks
        )
        state, total = 3, 0
        for chunk in range(n_chunks):
            state, total = transitions[chunk, state], total + emitted[chunk, state]
            assert (states[chunk + 1] % 5, totals[chunk + 1]) == (state, total)


@pytest.mark.parametrize(
    ("chunk", "block", "states"),
    [(256, 1 << 19, 400_000), (1, 5000, 400_000), (7, 999, 3000)],
)
def test_edge_case_texts_match_tokenizers_across_chunk_boundaries(
    counter, expected, chunk, block, states
):
    rng = random.Random(chunk)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(2000)]
    assert counts(
        replace(counter, chunk_bytes=chunk, block_bytes=block, max_compiled=states),
        texts,
    ) == expected(texts)


def test_all_short_character_class_sequences_match_tokenizers(counter, expected):
    texts = ["".join(chars) for chars in product(" \n'srelx1!", repeat=4)]
    assert counts(counter, texts) == expected(texts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(), max_size=4), st.integers(1, 9))
def test_arbitrary_text_matches_tokenizers(counter, expected, texts, block_bytes):
    assert counts(
        replace(counter, chunk_bytes=3, block_bytes=block_bytes), texts
    ) == expected(texts)


def test_long_offset_dependent_runs_match_tokenizers(counter, expected):
    rng = random.Random(1)
    texts = [char * size for char in "a=- \n0é" for size in (63, 257, 1500)] + [
        "".join(rng.choices("ACGT", k=9000))
    ]
    assert counts(replace(counter, block_bytes=4000), texts) == expected(texts)


def test_cache_stays_bounded_with_few_states_and_many_transitions():
    rng = random.Random(2)
    counter = TokenCounter(
        tuple((bytes([a]), b"a") for a in b"bcdefghijklmnopqrstuvwxyz")
    )
    word = bytes(rng.choices(range(ord("b"), ord("z") + 1), k=3000))
    assert replace(counter, block_bytes=50, max_compiled=100).count(
        [word]
    ).tolist() == [len(word)]
    assert len(_get_transducers(counter.merges)[1]._token_ends) <= 100 + 2 * 50


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_match_reference_bpe(seed):
    rng, tokens, merges = random.Random(seed), [b"a", b"b", b"c"], []
    for _ in range(25):
        merges.append((rng.choice(tokens), rng.choice(tokens)))
        tokens += [b"".join(merges[-1])] * (len(b"".join(merges[-1])) < 6)
    words = [b"".join(rng.choices(tokens, k=rng.randint(0, 12))) for _ in range(200)]
    actual = TokenCounter(tuple(merges), chunk_bytes=4).count(words)
    assert actual.tolist() == [reference_token_count(word, merges) for word in words]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after those"):
        TokenCounter(((b"ab", b"c"), (b"a", b"b"))).count([b"abc"])


def test_handles_null_empty_duplicate_and_very_long_texts(spark, counter, expected):
    texts = [None, "", "twice", "twice", "<|endoftext|>", "wörd, isn't it? " * 150_000]
    result = count_tokens(documents(spark, texts), counter).toArrow().sort_by("doc_id")
    assert result["n_tokens"].to_pylist() == expected([text or "" for text in texts])
    assert result["n_bytes"].to_pylist() == [
        len((text or "").encode()) for text in texts
    ]


def test_handles_empty_tables_duplicate_rows_and_column_name_collisions(spark, counter):
    docs = documents(spark, ["one two"]).selectExpr(
        "*", "'old' AS N_TOKENS", "1 AS `a.b`"
    )
    assert (
        collect_tuples(
            count_tokens(docs.union(docs), counter).select(
                "n_tokens", "n_bytes", "`a.b`"
            )
        )
        == [(2, 7, 1)] * 2
    )
    assert count_tokens(docs.limit(0), counter).count() == 0


def test_document_sizes_match_tokenizers(spark, medium_root, expected):
    texts = [
        text or ""
        for text in collect_ordered(read_table(spark, medium_root, "documents"), "text")
    ]
    sizes = [
        (len(text.encode()), count, count > 1024)
        for text, count in zip(texts, expected(texts), strict=True)
    ]
    assert [
        row[1:] for row in collect_tuples(compute_document_sizes(spark, medium_root))
    ] == sizes
