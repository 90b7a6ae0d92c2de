import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditloom.llm import bpe
from creditloom.llm.arrays import flatten_bytes
from creditloom.llm.queries import compute_token_digests
from creditloom.sources.tables import read_table
from tests.llm.support import documents, collect_ordered

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    "T",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "a",
    "é",
    "1",
    "²",
    "!",
]
EDGE_CASE_FRAGMENTS += [
    "修",
    "😀",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "aaaa",
    "----",
    "\u0301",
    "\U00011f04",
    "\0",
]


@pytest.fixture(scope="module")
def ours():
    return bpe.ByteBpe.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE))
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(ours, library, texts):
    ids = ours.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ours.decode(ids).to_pylist() == texts


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 400) | st.integers(0, 50256), max_size=8))
def test_decode_matches_reference_tokenizer_on_malformed_sequences(ours, library, ids):
    assert ours.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == library.decode(ids, False)


def test_splits_word_at_unmergeable_byte_pair(ours):
    assert not ours.joinable[ord("q"), ord("Z")] and ours.joinable[ord("t"), ord("h")]
    assert 4 in ours.cuts(*flatten_bytes(pa.array(["theqZed"])))


def test_handles_edge_case_rows(spark, ours, library):
    texts = [None, "", "same", "same", "a" * 200_001, "long text, " * 150_000]
    docs = documents(spark, texts).withColumns(
        {"token_ids": F.lit("clash"), "other": F.lit(1)}
    )
    encoded = bpe.encode(docs, ours)
    assert encoded.columns == docs.columns
    assert collect_ordered(encoded, "token_ids") == [
        library.encode(text or "").ids for text in texts
    ]
    assert collect_ordered(bpe.decode(encoded, ours), "decoded") == [
        text or "" for text in texts
    ]
    assert bpe.encode(docs.limit(0), ours, round_trip=True).count() == 0


def test_decode_skips_null_and_unknown_ids(spark, ours):
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -1, 10**6, 65])],
        "doc_id int, token_ids array<bigint>",
    )
    assert collect_ordered(bpe.decode(token_ids_df, ours), "decoded") == ["", "ab"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_reference_for_all_documents(spark, small_root, library):
    expected = {}
    for doc_id, text in (
        read_table(spark, small_root, "documents").select("doc_id", "text").collect()
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (",".join(map(str, ids)), text)
        )
        expected[doc_id] = (len(ids), *digests)
    assert {
        row[0]: row[1:] for row in compute_token_digests(spark, small_root).collect()
    } == expected
