"""Tests for chat formatting and windowing. All chat turns here are synthetic."""

import hashlib
import random
from itertools import count, islice

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.llm import chat
from creditloom.llm.bpe import ByteBpe
from creditloom.llm.chat import (
    WindowBudget,
    compute_conversation_digests,
    format_conversations,
    parse_window,
)
from creditloom.llm.queries import audit_conversations
from creditloom.sources.tables import read_table
from tests.llm.support import words

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_file()


def expected_digests(rows):
    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = {}
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        target = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, target)
        ]
        expected[conv_id] = (len(turns), digests[0], len(target), digests[1])
    return expected


def collect_digests(windows):
    return {row[0]: row[1:5] for row in compute_conversation_digests(windows).collect()}


@pytest.mark.parametrize(("section_turns", "spacing"), [(4096, 1), (16, 1), (16, 1000)])
def test_windows_fit_budget_keep_system_turn_and_train_on_each_response_once(
    spark, tokenizer, section_turns, spacing
):
    rng = random.Random(8)
    budget = WindowBudget(max_tokens=150, history_turns=2, history_tokens=70)
    turns = [("system", "Be brief.")]
    turns += [
        (role, " ".join(words(rng, rng.randint(1, 6))))
        for role in ["user", "assistant"] * 45
    ]
    rows = [(1, index * spacing, *turn) for index, turn in enumerate(turns)]
    windows = format_conversations(
        spark.createDataFrame(rows, SCHEMA), tokenizer, budget, section_turns
    )

    sorted_windows = windows.sort("section", "window").collect()
    offset = 0
    for window in sorted_windows:
        parsed = parse_window(window.text)
        n_history = max(0, window.repeated_turns - 1)
        new_turns = parsed[window.repeated_turns :]
        assert parsed[0] == turns[0] and (1 <= n_history <= 2 or not offset)
        assert (
            parsed[window.repeated_turns - n_history :]
            == turns[offset - n_history : offset + len(new_turns)]
        )
        assert (
            len(tokenizer.encode(pa.array([window.text]))[0])
            <= window.n_tokens
            <= budget.max_tokens
        )
        assert [window.text[a:b] for a, b in window.loss_spans] == [
            text for role, text in new_turns if role == "assistant"
        ]
        offset += len(new_turns)
    assert offset == len(turns) and len(
        {window.section for window in sorted_windows}
    ) == -(-len(turns) // section_turns)
    assert collect_digests(windows) == expected_digests(rows)


def test_unbounded_section_is_streamed_with_one_window_of_lookahead():
    counter = count()
    section = (
        chat._Turn(1, 0, False, n < 1000, ("user", "assistant")[n % 2], str(n), 10)
        for n in counter
    )
    spans = islice(
        chat._iter_window_turns(section, WindowBudget(max_tokens=60, history_turns=2)),
        3,
    )
    actual = [
        [int(turn.formatted) for turn in repeated + new] for repeated, new in spans
    ]
    assert actual == [list(range(start, start + 6)) for start in (998, 1002, 1006)]
    assert next(counter) <= 1012 + 6


def test_preserves_turns_with_duplicate_or_skewed_turn_numbers(spark, tokenizer):
    rows = [(1, 7, ("user", "assistant")[n % 2], f"tied {n}") for n in range(500)]
    rows += [(2, n, ("user", "assistant")[n % 2], f"close {n}") for n in range(500)] + [
        (2, 10**15, "user", "far")
    ]
    windows = format_conversations(
        spark.createDataFrame(rows, SCHEMA),
        tokenizer,
        WindowBudget(80),
        section_turns=16,
    )
    assert collect_digests(windows) == expected_digests(rows)
    assert windows.where("over_budget").isEmpty()


def test_control_strings_cannot_inject_a_turn(spark, tokenizer):
    rng = random.Random(9)
    fragments = [
        *chat.CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "s>",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "😀",
    ]
    rows = [
        (n, 0, *("".join(rng.choices(fragments, k=6)) for _ in range(2)))
        for n in range(300)
    ]
    for window in format_conversations(
        spark.createDataFrame(rows, SCHEMA), tokenizer
    ).collect():
        assert parse_window(window.text) == [rows[window.conv_id][2:]]
        assert sum(map(window.text.count, chat.CONTROL_STRINGS)) == 3


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (1, 0, "user", None),
        (1, None, "assistant", "last"),
        (1, 1, None, ""),
        (2, 0, "system", "alone"),
    ]
    rows += [
        (3, 0, "assistant", "b"),
        (3, 0, "assistant", "a"),
        (3, 0, "assistant", "a"),
        (None, 5, "user", "no id"),
    ]
    rows += [
        (4, 0, "user", "hi"),
        (4, 1, "assistant", "long " * 300_000),
        (4, 2, "user", "bye"),
    ]
    rows += [(5, None, "assistant", str(number)) for number in range(9)] + [
        (5, 0, "user", "first")
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["section", "size"], F.lit("clash"))
    )
    windows = format_conversations(turns_df, tokenizer, section_turns=4)
    assert collect_digests(windows) == expected_digests(rows)
    assert [
        (row.conv_id, row.window) for row in windows.where("over_budget").collect()
    ] == [(4, 1)]
    assert collect_digests(format_conversations(turns_df.limit(0), tokenizer)) == {}


def reference_spans(system_turns, turns, budget):
    """Yield each window's repeated and new turns by brute force.

    Pick the longest history that leaves room for one new turn, then the longest span that fits,
    preferring one that ends with an assistant turn or at the end of the conversation.
    """

    def count_tokens(first, stop):
        return sum(turn.tokens for turn in turns[first:stop])

    capacity, start = budget.max_tokens - sum(turn.tokens for turn in system_turns), 0
    while start < len(turns):
        candidates = range(max(0, start - budget.history_turns), start)
        history_starts = [
            i
            for i in candidates
            if count_tokens(i, start) <= budget.history_tokens
            and count_tokens(i, start + 1) <= capacity
        ]
        first = min(history_starts, default=start)
        valid_stops = [
            stop
            for stop in range(start + 1, len(turns) + 1)
            if count_tokens(first, stop) <= capacity
        ] or [start + 1]
        preferred_stops = [
            stop
            for stop in valid_stops
            if stop == len(turns) or turns[stop - 1].role == "assistant"
        ]
        stop = max(preferred_stops or valid_stops)
        yield (
            (system_turns + turns[first:start], turns[start:stop])
            if start
            else ([], system_turns + turns[:stop])
        )
        start = stop


def test_spans_match_brute_force_reference():
    rng = random.Random(3)
    for _ in range(500):
        budget = WindowBudget(
            rng.randint(10, 80), rng.randint(0, 3), rng.randint(0, 30)
        )
        system_turns = [
            chat._Turn(1, 0, True, False, "system", "", rng.randint(1, 15))
        ] * rng.randint(0, 1)
        roles = rng.choices(["user", "assistant"], k=rng.randint(1, 25))
        turns = [
            chat._Turn(1, 0, False, False, role, str(n), rng.randint(1, 25))
            for n, role in enumerate(roles)
        ]
        assert list(
            chat._iter_window_turns(iter(system_turns + turns), budget)
        ) == list(reference_spans(system_turns, turns, budget))


def test_all_stored_conversations_round_trip(spark, medium_root):
    turns = read_table(spark, medium_root, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    assert {
        row[0]: row[1:5] for row in audit_conversations(turns).collect()
    } == expected_digests(turns.collect())
