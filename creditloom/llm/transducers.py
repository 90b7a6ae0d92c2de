"""A byte-level BPE tokenizer implemented as two deterministic transducers, with a prefix scan to run them in chunks.

The *pre-tokenizer* reads character classes and marks pre-token boundaries. The *merge transducer* reads the bytes of
a pre-token, and each of its transitions outputs the number of finalised tokens. Both are finite-state because BPE
needs only bounded lookahead (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache
from os.path import commonprefix

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Character classes. The apostrophe and each letter that can follow it in a contraction get their own class.
SYMBOLS = ("edge", "blank", "space", "letter", "digit", "sign", *"'stmdrvel")
# Pre-tokenizer states: the initial state, a run of one character class, whitespace, or a partial contraction.
_SPLITTER_STATES = (
    "",
    "letter",
    "digit",
    "sign",
    "blank",
    "space",
    "'",
    "'r",
    "'v",
    "'l",
)
_CONTRACTIONS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")

# Boundary flags emitted by the pre-tokenizer: a pre-token starts at the current character, or at the previous one.
CUT_HERE, CUT_BEFORE = 1, 2

_SLOT_BITS = 21


def prefix_scan(
    successor: np.ndarray, emitted: np.ndarray, start: int, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the state maps of consecutive chunks by prefix doubling, in log2(`n_chunks`) vectorised steps.

    Entry states are numbered consecutively across all chunks. Each has a `successor` in the next chunk and a count
    `emitted` on the way there; states after the last chunk map to themselves. Starting from state `start`, return
    the state at the beginning of each chunk and after the last one, with the cumulative count at each of those points.
    """
    states = np.array([start])
    totals = np.zeros(1, np.int64)
    while len(states) <= n_chunks:
        states, totals = np.append(states, successor[states]), np.append(
            totals, totals + emitted[states]
        )
        successor, emitted = successor[successor], emitted + emitted[successor]
    return states[: n_chunks + 1], totals[: n_chunks + 1]


@cache
def symbol_of(character: str) -> int:
    """Return a character's class index. Defers to `tokenizers`, since Unicode versions disagree on new letters."""
    if "\ud800" <= character <= "\udfff":
        return SYMBOLS.index("edge")
    if character == " " or character in SYMBOLS:
        return SYMBOLS.index("blank" if character == " " else character)
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {"letter": "a", "digit": "0", "sign": "!"}.items()
    return SYMBOLS.index(
        next(
            (
                name
                for name, example in examples
                if len(split(example + character)) == 1
            ),
            "space",
        )
    )


class PreTokenizer:
    """The byte-level pre-tokenizer, precompiled into next-state and boundary tables indexed by symbol and state."""

    def __init__(self) -> None:
        transitions = [
            _pre_tokenize_step(state, symbol)
            for symbol in SYMBOLS
            for state in _SPLITTER_STATES
        ]
        self._next = np.array(
            [_SPLITTER_STATES.index(state) for state, _ in transitions], np.uint8
        )
        self._cuts = np.array([flags for _, flags in transitions], np.uint8)

    def run(
        self, symbols: np.ndarray, state: int, chunk_size: int
    ) -> tuple[np.ndarray, int]:
        """Return each symbol's boundary flags and the final state. Processing is vectorised across chunks."""
        n_states = len(_SPLITTER_STATES)
        n_chunks = len(symbols) // chunk_size + 1
        rows = (
            np.pad(
                symbols * np.uint8(n_states), (0, n_chunks * chunk_size - len(symbols))
            )
            .reshape(n_chunks, -1)
            .T.copy()
        )
        state_maps = np.repeat(
            np.arange(n_states, dtype=np.uint8)[:, None], n_chunks, axis=1
        )
        for row in rows:
            state_maps = self._next.take(state_maps + row)

        successor = np.append(
            state_maps.T + n_states * np.arange(1, n_chunks + 1)[:, None],
            [n_chunks * n_states] * n_states,
        )
        entry_states, _ = prefix_scan(
            successor, np.zeros_like(successor), state, n_chunks
        )
        states = (entry_states[:-1] % n_states).astype(np.uint8)
        for row in rows:
            row += states
            states = self._next.take(row)
        transitions = rows.T.ravel()
        return self._cuts.take(transitions[: len(symbols)]), int(
            transitions[len(symbols)] % n_states
        )


def _pre_tokenize_step(state: str, symbol: str) -> tuple[str, int]:
    """Return the next state and the boundary flags for one symbol.

    Pre-tokens are contractions and runs of one character class. The last space before a run belongs to that run.
    """
    if state + symbol in _CONTRACTIONS:
        return "", 0
    if state == "'":
        return (
            (state + symbol, 0)
            if state + symbol in _SPLITTER_STATES
            else _pre_tokenize_step("sign", symbol)
        )
    if state.startswith("'"):
        next_state, flags = _pre_tokenize_step("letter", symbol)
        return next_state, flags | CUT_BEFORE

    char_class = "sign" if symbol == "'" else "letter" if len(symbol) == 1 else symbol
    start_state = {"edge": "", "'": "'"}.get(symbol, char_class)
    if state not in ("blank", "space") or char_class == "edge":
        return (state, 0) if char_class == state else (start_state, CUT_HERE)
    if char_class in ("blank", "space"):
        return char_class, 0
    return (
        (char_class, CUT_BEFORE)
        if state == "blank"
        else (start_state, CUT_BEFORE | CUT_HERE)
    )


class MergeTransducer:
    """BPE merges compiled into a transducer whose state is the pending bytes that later input could still re-merge.

    There are far too many states to enumerate, so transitions are compiled lazily on first use and cached in a
    hash table. State 0 has no pending bytes.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._ranks: dict[tuple[bytes, bytes], int] = {}
        self._parts: dict[bytes, tuple[bytes, bytes, int]] = {
            bytes([byte]): (b"", b"", -1) for byte in range(256)
        }
        vocabulary = set(self._parts)
        for rank, (left, right) in enumerate(merges):
            if left not in vocabulary or right not in vocabulary:
                raise ValueError(
                    "every merge must come after those that make its parts"
                )
            vocabulary.add(left + right)
            if (
                left in self._parts
                and right in self._parts
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right], self._parts[left + right] = rank, (
                    left,
                    right,
                    rank,
                )
        self._unfinished = {
            token[:end] for token in self._parts for end in range(len(token))
        }
        self.forget()

    def __len__(self) -> int:
        """Return the number of cached tokenisations, one per state and transition, as a measure of memory use."""
        return len(self._token_ends)

    def forget(self) -> None:
        """Clear all cached states and transitions to free memory."""
        self._pending, self._numbers = [b""], {b"": 0}
        self._token_ends: dict[bytes, tuple[int, ...]] = {b"": (0,)}
        self._outputs = np.zeros((1, 2), np.int64)
        self._keys, self._moves = np.full(1 << _SLOT_BITS, -1), np.zeros(
            1 << _SLOT_BITS, np.int64
        )

    def run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        ends_word: np.ndarray,
    ) -> np.ndarray:
        """Process spans of `data` in lockstep from state 0, and return their pending byte and emitted token counts.

        A span flagged in `ends_word` also flushes its pending bytes as tokens, leaving none pending.
        """
        order = np.argsort((starts - stops).astype(np.int16), kind="stable")
        offsets = starts[order]
        lengths = (stops - starts)[order]
        states, emitted = np.zeros((2, len(order)), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            transitions = self._take(
                states[:n_active] << 8 | data.take(offsets[:n_active] + step)
            )
            states[:n_active] = transitions >> 16
            emitted[:n_active] += transitions & 0xFFFF

        new_outputs = [
            (len(pending), len(self._ends(pending)) - 1)
            for pending in self._pending[len(self._outputs) :]
        ]
        self._outputs = (
            np.concatenate([self._outputs, new_outputs])
            if new_outputs
            else self._outputs
        )
        (pending_bytes, pending_tokens), is_word_end = (
            self._outputs[states].T,
            ends_word[order],
        )
        results = np.empty((2, len(order)), np.int64)
        results[:, order] = (
            pending_bytes * ~is_word_end,
            emitted + pending_tokens * is_word_end,
        )
        return results

    def _take(self, keys: np.ndarray) -> np.ndarray:
        """Map each `state << 8 | byte` key to `next_state << 16 | n_tokens`, compiling transitions on a cache miss."""
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _SLOT_BITS
        ).view(np.int64)
        transitions = self._moves.take(slots)
        if len(misses := np.flatnonzero(self._keys.take(slots) != keys)):
            new_keys, first_index, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            compiled = np.fromiter(
                map(self._compile, new_keys.tolist()), np.int64, len(new_keys)
            )
            transitions[misses] = compiled[inverse]
            target_slots, key_index = np.unique(
                slots[misses[first_index]], return_index=True
            )
            self._keys[target_slots], self._moves[target_slots] = (
                new_keys[key_index],
                compiled[key_index],
            )
        return transitions

    def _compile(self, key: int) -> int:
        """Compile one transition. A token is final once it appears whichever partial token later bytes complete."""
        buffer = self._pending[key >> 8] + bytes([key & 0xFF])
        candidates = [
            self._ends(buffer[:start])
            for start in range(len(buffer) + 1)
            if buffer[start:] in self._unfinished
        ]
        final_ends = commonprefix(candidates)
        pending = buffer[final_ends[-1] :]
        state = self._numbers.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        return state << 16 | len(final_ends) - 1

    def _ends(self, word: bytes) -> tuple[int, ...]:
        """Return 0 and the end offset of each token in `word`.

        For each prefix, exactly one last token is compatible with the tokenisation of the bytes before it.
        """
        memo, prefix_len = self._token_ends, len(word)
        while word[:prefix_len] not in memo:
            prefix_len -= 1
        for stop in range(prefix_len + 1, len(word) + 1):
            for start in range(stop):
                if (token := word[start:stop]) in self._parts:
                    prefix_ends = memo[word[:start]]
                    if not start or self._stay_apart(
                        word[prefix_ends[-2] : start], token
                    ):
                        memo[word[:stop]] = (*prefix_ends, stop)
                        break
        return memo[word]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as the same two tokens.

        Undoes their merges in reverse order, checking that no merge across the boundary would apply first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (_, tail, left_rank), (head, _, right_rank) = (
                self._parts[left],
                self._parts[right],
            )
            if left_rank > right_rank:
                left, rank_limit = tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = head, right_rank + 1
            else:
                return True
        return False
