"""Split conversations into training windows that fit a token budget.

Window boundaries are chosen from prefix sums of token counts and always fall between turns. Every window starts
with the system turn and a limited history. The loss mask covers each assistant message exactly once, in the window
where it is a new turn rather than repeated context.

A turn is formatted as `<s>role<sep>text</s>`. Control strings inside a role or text are escaped by inserting a
backslash after their first character, so they cannot be mistaken for delimiters and the original can be restored.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    map_partitions_to_rows,
    pieces,
    iter_rows,
    text_or_empty,
)
from creditloom.llm.bpe import ByteBpe
from creditloom.llm.staging import broadcast_if_small, stored

OPEN, SEPARATOR, CLOSE = "<s>", "<sep>", "</s>"
# This template's delimiters, plus those of other common chat templates and tokenizers.
CONTROL_STRINGS = (
    OPEN,
    SEPARATOR,
    CLOSE,
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)
SYSTEM, ASSISTANT = "system", "assistant"

_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_ESCAPE_PATTERN = rf"([<\[])(?=\\*(?:{_CONTROL_SUFFIXES}))"
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\(?=\\*(?:{_CONTROL_SUFFIXES}))")
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){SEPARATOR}(.*?){CLOSE}", re.DOTALL)


@dataclass(frozen=True)
class WindowBudget:
    """Token limit per window, and turn and token limits for the history repeated after the system turn."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256


class _Turn(NamedTuple):
    conv_id: int | None
    section: int
    is_system: bool
    is_borrowed: bool
    role: str
    formatted: str
    tokens: int


def format_conversations(
    turns: DataFrame,
    tokenizer: ByteBpe,
    budget: WindowBudget = WindowBudget(),
    section_turns: int = 4096,
) -> DataFrame:
    """Build training windows, indexed by `section` and `window`, from `conv_id`, `turn`, `role` and `text` rows.

    Each window has its `text`, the total `n_tokens` of its turns, the number of leading `repeated_turns`, and
    `loss_spans` as character offsets. Conversations longer than `section_turns` are split into sections by turn
    number and distributed across tasks, with the system turn and required history replicated into each section.
    A task buffers one window at a time, so oversized sections caused by tied or skewed turn numbers are safe.

    Turns are never truncated: one that exceeds the budget gets its own window, flagged `over_budget`. A null role or
    text is treated as empty, null turn numbers sort last, ties are broken by role and text, and duplicate rows are
    kept as separate turns. Rows with a null id form one conversation. Empty input gives no windows. Other columns
    are ignored.
    """
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    cleaned_df = turns.select(F.col("conv_id").cast("bigint"), "turn", *text_cols)
    formatted = F.concat(
        F.lit(OPEN),
        _escape_control_strings("role"),
        F.lit(SEPARATOR),
        _escape_control_strings("text"),
        F.lit(CLOSE),
    )
    sorted_df = (
        _assign_sections(cleaned_df, section_turns, budget.history_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id",
            "section",
            F.asc_nulls_last("turn"),
            F.desc("is_system"),
            "role",
            "text",
        )
        .select(
            "conv_id",
            "section",
            "is_system",
            "is_borrowed",
            "role",
            formatted.alias("formatted"),
        )
    )

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Turn]:
        for batch in batches:
            counts = [
                pc.list_value_length(tokenizer.encode(chunk))
                for chunk in pieces(batch["formatted"])
            ]
            yield from map(
                _Turn._make,
                iter_rows([batch.append_column("tokens", pa.concat_arrays(counts))]),
            )

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, section in groupby(
            add_token_counts(batches), key=lambda turn: turn[:2]
        ):
            for window_idx, (repeated_turns, new_turns) in enumerate(
                _iter_window_turns(section, budget)
            ):
                yield *key, window_idx, *_build_window(
                    repeated_turns, new_turns, budget
                )

    schema_ddl = (
        "conv_id bigint, section bigint, window int, text string, n_tokens bigint, over_budget boolean, "
        "repeated_turns int, loss_spans array<struct<start: bigint, end: bigint>>"
    )
    return map_partitions_to_rows(sorted_df, schema_ddl, build_windows)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a window into the unescaped `(role, text)` pair of each turn."""
    return [
        (unescape_control_strings(role), unescape_control_strings(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def unescape_control_strings(text: str) -> str:
    """Restore the escaped control strings in a turn's role or text."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Hash each conversation from its windows, to audit that no turn is dropped and no training target duplicated.

    `turns_sha256` hashes each turn's role and text, each followed by a newline, and `loss_sha256` hashes the text
    covered by the loss mask. Hashing is order-dependent, so a conversation's windows stream through a single task.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(iter_rows(batches), key=lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            n_windows = 0
            for _, text, n_repeated, loss_spans in rows:
                new_turns = parse_window(text)[n_repeated:]
                loss_text = "".join(
                    unescape_control_strings(text[span["start"] : span["end"]])
                    for span in loss_spans
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for role, content in new_turns
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(new_turns)
                loss_chars = loss_chars + len(loss_text)
                n_chars = n_chars + len(text)
                n_windows = n_windows + 1
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars, n_windows

    sorted_df = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    schema_ddl = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, n_windows bigint"
    )
    return map_partitions_to_rows(
        sorted_df.select("conv_id", "text", "repeated_turns", "loss_spans"),
        schema_ddl,
        compute_digests,
    )


def _escape_control_strings(column: str) -> Column:
    return F.regexp_replace(column, _ESCAPE_PATTERN, r"$1\\")


def _assign_sections(
    df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a `section`, and replicate it as `is_borrowed` into later sections that need it as context."""
    turn = F.col("turn").cast("double")
    conv_stats = df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.count("*").alias("size"),
        F.min(turn).alias("first"),
        (F.max(turn) - F.min(turn) + 1).alias("extent"),
    )
    long_convs = stored(
        conv_stats.where((F.col("size") > section_turns) & F.col("first").isNotNull())
    )
    df = df.join(
        broadcast_if_small(long_convs),
        F.col("conv_id").eqNullSafe(F.col("long_id")),
        "left",
    )

    max_section = F.coalesce(F.ceil(F.col("size") / section_turns) - 1, F.lit(0))
    position = (turn - F.col("first")) * F.col("size") / F.col("extent")
    start_section = F.least(F.floor(position / section_turns), max_section)
    is_system = (F.col("role") == SYSTEM) & F.coalesce(
        turn == F.col("first"), F.col("first").isNull()
    )
    end_section = F.when(is_system, max_section).otherwise(
        F.least(F.floor((position + history_turns) / section_turns), max_section)
    )
    exploded_df = df.withColumn("is_system", is_system).withColumn(
        "section", F.explode(F.sequence(start_section, end_section))
    )
    is_borrowed = (F.col("section") > start_section).alias("is_borrowed")
    return exploded_df.select(
        "conv_id", "section", "turn", "role", "text", "is_system", is_borrowed
    )


def _iter_window_turns(
    section: Iterator[_Turn], budget: WindowBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield `(repeated_turns, new_turns)` for each window of a section, reading at most one window ahead."""
    first_turn = next(section)
    system_turns, remaining = (
        ([first_turn], section)
        if first_turn.is_system
        else ([], chain([first_turn], section))
    )
    is_system_new = first_turn.is_system and not first_turn.is_borrowed
    available_tokens = budget.max_tokens - sum(turn.tokens for turn in system_turns)

    # Turns before `start` are history. `prefix_sums[i]` is the cumulative token count before `turns[i]`.
    turns, prefix_sums, start = [], [0], 0
    while True:
        n_evicted = max(0, start - budget.history_turns)
        del turns[:n_evicted], prefix_sums[:n_evicted]
        start -= n_evicted
        if (
            start == len(turns)
            or prefix_sums[-1] - prefix_sums[start] <= available_tokens
        ) and (turn := next(remaining, None)):
            turns.append(turn)
            prefix_sums.append(prefix_sums[-1] + turn.tokens)
            start += turn.is_borrowed
        elif start < len(turns):
            history_start, stop = _find_window_bounds(
                start, turns, prefix_sums, available_tokens, budget.history_tokens
            )
            new_turns = turns[start:stop]
            yield (
                ([], system_turns + new_turns)
                if is_system_new
                else (system_turns + turns[history_start:start], new_turns)
            )
            start, is_system_new = stop, False
        else:
            break
    if is_system_new:
        yield [], system_turns


def _find_window_bounds(
    start: int,
    turns: list[_Turn],
    prefix_sums: list[int],
    available_tokens: int,
    history_tokens: int,
) -> tuple[int, int]:
    """Return the history start index and exclusive end index of the window whose first new turn is at `start`."""
    history_budget = max(0, min(history_tokens, available_tokens - turns[start].tokens))
    history_start = bisect_left(prefix_sums, prefix_sums[start] - history_budget)
    stop = max(
        start + 1,
        bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens) - 1,
    )
    if stop < len(turns):
        # End on an assistant turn where possible, so a trailing prompt moves to the next window with its response.
        stop = next(
            (end for end in range(stop, start, -1) if turns[end - 1].role == ASSISTANT),
            stop,
        )
    return history_start, stop


def _build_window(
    repeated_turns: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> tuple[str, int, bool, int, list]:
    turns = repeated_turns + new_turns
    end_offsets = list(accumulate(len(turn.formatted) for turn in turns))[
        len(repeated_turns) :
    ]
    header_len = len(OPEN + ASSISTANT + SEPARATOR)
    loss_spans = [
        (end - len(turn.formatted) + header_len, end - len(CLOSE))
        for turn, end in zip(new_turns, end_offsets, strict=True)
        if turn.role == ASSISTANT
    ]
    n_tokens = sum(turn.tokens for turn in turns)
    return (
        "".join(turn.formatted for turn in turns),
        n_tokens,
        n_tokens > budget.max_tokens,
        len(repeated_turns),
        loss_spans,
    )
