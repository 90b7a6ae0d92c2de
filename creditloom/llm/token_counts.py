"""Count tokens with a tokenizer compiled into transducers, without materialising the tokens.

Texts are concatenated and split into chunks by size, even in the middle of a word. Each chunk is run from every
possible entry state, which gives a map from entry state to exit state and number of tokens emitted. A parallel
prefix scan composes the maps, and its running total at the text boundaries gives the per-text counts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    text_or_empty,
    with_arrow_columns,
)
from creditloom.llm.bpe import ByteBpe
from creditloom.llm.transducers import (
    CUT_BEFORE,
    CUT_HERE,
    MergeTransducer,
    PreTokenizer,
    prefix_scan,
    symbol_of,
)

# Sentinels for the end of a text and for a special token. Neither byte occurs in UTF-8, and each counts as one token.
_END, _SPECIAL = b"\xfe", b"\xff"

# Chunks are first tried with up to this many pending bytes. Only a long run of one repeated character needs more.
_INITIAL_LOOKBACK = 16


@dataclass(frozen=True)
class TokenCounter:
    """Count tokens from the merges and special tokens of a byte-level BPE tokenizer. Other settings never affect counts.

    Memory is bounded: working arrays cover `block_bytes` at a time, even within one long text, and each process
    caches about `max_compiled` states and transitions.
    """

    merges: tuple[tuple[bytes, bytes], ...]
    special: tuple[bytes, ...] = ()
    chunk_bytes: int = 256
    block_bytes: int = 1 << 19
    max_compiled: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= 1 << 14 or self.block_bytes < 1:
            raise ValueError("a chunk has 1 to 16,384 bytes, and a block at least 1")

    @classmethod
    def of(cls, tokenizer: ByteBpe) -> TokenCounter:
        """Build a counter whose counts match `tokenizer`."""
        pairs = tokenizer.pairs[np.argsort(tokenizer.ranks)].tolist()
        token_bytes = tokenizer.tokens.to_pylist()
        return cls(
            tuple(
                (token_bytes[pair >> 32], token_bytes[pair & 0xFFFFFFFF])
                for pair in pairs
            ),
            tuple(tokenizer.special),
        )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        if self.special:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            )
            texts = [pattern.sub(_SPECIAL, text) for text in texts]
        data = np.frombuffer(_END.join([*texts, b""]), np.uint8)
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        pre_tokenizer, merger = _get_transducers(self.merges)
        is_boundary = self._pre_token_edges(pre_tokenizer, data)

        totals = np.zeros(len(text_offsets), np.int64)
        total = 0
        pending = 0
        for start in range(0, len(data), self.block_bytes):
            if len(merger) > self.max_compiled:
                merger.forget()
            stop = min(start + self.block_bytes, len(data))
            ends_in_block = slice(
                *np.searchsorted(text_offsets, [start, stop], "right")
            )
            chunk_offsets = np.union1d(
                [*range(start, stop, self.chunk_bytes), stop],
                text_offsets[ends_in_block],
            )
            pending, emitted = _scan_chunks(
                merger, data, is_boundary, chunk_offsets, pending
            )
            totals[ends_in_block] = (
                total
                + emitted[np.searchsorted(chunk_offsets, text_offsets[ends_in_block])]
            )
            total += emitted[-1]
        return np.diff(totals) - len(_END)

    def _pre_token_edges(
        self, pre_tokenizer: PreTokenizer, data: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, with an extra true entry for the end of the data."""
        is_boundary = np.zeros(len(data) + 1, bool)
        start = state = prev_char_start = 0
        while start < len(data):
            stop = min(start + self.block_bytes, len(data))
            while stop < len(data) and data[stop] & 0xC0 == 0x80:
                stop += 1
            char_starts = np.append(
                prev_char_start, start + np.flatnonzero(data[start:stop] & 0xC0 != 0x80)
            )
            cut_flags, state = pre_tokenizer.run(
                _to_symbols(data[start:stop]), state, self.chunk_bytes
            )
            is_boundary[char_starts[1:][cut_flags & CUT_HERE > 0]] = is_boundary[
                char_starts[:-1][cut_flags & CUT_BEFORE > 0]
            ] = True
            start, prev_char_start = stop, char_starts[-1]
        is_boundary[-1] = True
        return is_boundary


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens`, which matches the tokenizers library without added special tokens.

    A special token inside a text counts as one token. Texts are never truncated; null and empty texts give 0. Rows
    are processed independently with no shuffle, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are replaced, and all others are kept.
    """

    def compute_counts(texts: pa.Array) -> list:
        return [
            pc.binary_length(texts),
            counter.count(texts.cast(pa.large_binary()).to_pylist()),
        ]

    return with_arrow_columns(
        docs, text_or_empty(text_col), "n_bytes bigint, n_tokens bigint", compute_counts
    )


@lru_cache(maxsize=1)
def _get_transducers(
    merges: tuple[tuple[bytes, bytes], ...],
) -> tuple[PreTokenizer, MergeTransducer]:
    """Return the transducers, cached per process so that tasks reuse transitions compiled by earlier tasks."""
    return PreTokenizer(), MergeTransducer(merges)


def _to_symbols(data: np.ndarray) -> np.ndarray:
    characters = data.tobytes().decode(errors="surrogateescape")
    code_points = np.frombuffer(
        characters.encode("utf-32-le", "surrogatepass"), np.int32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
    lookup[distinct_code_points] = [
        symbol_of(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup.take(code_points)


def _scan_chunks(
    merger: MergeTransducer,
    data: np.ndarray,
    is_boundary: np.ndarray,
    chunk_offsets: np.ndarray,
    pending: int,
) -> tuple[int, np.ndarray]:
    """Return the number of bytes pending after the last chunk, and the cumulative token count at each chunk offset.

    The state at an offset consists of the few bytes before it, so their count identifies it. Only the *head* of a
    chunk, up to its first pre-token boundary, depends on that state; the tail is processed once.
    """
    n_chunks = len(chunk_offsets) - 1
    origin = chunk_offsets[0] - pending
    boundaries = np.append(
        origin,
        chunk_offsets[0]
        + 1
        + np.flatnonzero(is_boundary[chunk_offsets[0] + 1 : chunk_offsets[-1]]),
    )
    extra_offsets = chunk_offsets[
        (chunk_offsets == chunk_offsets[-1])
        | ~is_boundary[chunk_offsets] & (chunk_offsets > origin)
    ]
    span_offsets = np.insert(
        boundaries, np.searchsorted(boundaries, extra_offsets), extra_offsets
    )[bool(pending) :]
    heads = np.searchsorted(span_offsets, chunk_offsets)

    starts = span_offsets[:-1].copy()
    starts[heads[:-1]] = head_stops = span_offsets[heads[:-1] + 1]
    span_pending, span_emitted = merger.run(
        data, starts, span_offsets[1:], is_boundary[span_offsets[1:]]
    )
    tail_pending = span_pending[heads[1:] - 1]
    tail_emitted = np.add.reduceat(span_emitted, heads[:-1])
    max_pending = (
        chunk_offsets[:-1]
        - boundaries[np.searchsorted(boundaries, chunk_offsets[:-1], "right") - 1]
    )

    lookback = max(_INITIAL_LOOKBACK, pending)
    while True:
        n_states = np.minimum(max_pending, lookback) + 1
        chunk_ids = np.repeat(np.arange(n_chunks), n_states)
        entry_states = concat_ranges(np.zeros(n_chunks, np.int64), n_states)
        exit_states, emitted = merger.run(
            data,
            chunk_offsets[chunk_ids] - entry_states,
            head_stops[chunk_ids],
            is_boundary[head_stops[chunk_ids]],
        )
        exit_states = np.where(
            np.diff(heads)[chunk_ids] > 1, tail_pending[chunk_ids], exit_states
        )
        # An exit state not evaluated for the next chunk leads to the sink state, and the scan retries with double the lookback.
        is_evaluated = exit_states < np.append(n_states, 0)[chunk_ids + 1]
        successor = np.append(
            np.where(
                is_evaluated,
                sizes_to_offsets(n_states)[chunk_ids + 1] + exit_states,
                len(chunk_ids),
            ),
            len(chunk_ids),
        )
        states, totals = prefix_scan(
            successor,
            np.append(emitted + tail_emitted[chunk_ids], 0),
            pending,
            n_chunks,
        )
        if states[-2] < len(chunk_ids):
            return int(exit_states[states[-2]]), totals
        lookback *= 2
