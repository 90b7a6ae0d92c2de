"""Byte-level BPE tokenisation using forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so text can be split between them,
just as it is at pre-token boundaries. The resulting fragments are short and highly repetitive, so each batch
deduplicates them, encodes the distinct fragments together with vectorised merges, and concatenates the token ids.
"""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    decode_code_points,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
    text_or_empty,
    with_arrow_columns,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _SPACE = range(5)
_NO_MERGE = np.iinfo(np.int32).max


def encode(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise `text_col` into `token_ids`. With `round_trip`, also decode the ids into a `decoded` column.

    The ids match those of the tokenizers library without added special tokens. Text is never truncated; null and
    empty strings produce an empty list. Rows are encoded independently, so duplicates are preserved and empty input
    gives empty output. Existing columns with the output names are replaced, and all others are kept.
    """

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if round_trip else [ids]

    schema_ddl = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return with_arrow_columns(docs, text_or_empty(text_col), schema_ddl, encode_chunk)


def decode(
    docs: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the token ids in `ids_col` into a `decoded` column.

    A null list decodes to the empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    valid_ids = F.filter(
        F.coalesce(ids_col, F.array()),
        lambda token_id: token_id.between(0, len(tokenizer.tokens) - 1),
    )
    return with_arrow_columns(
        docs,
        valid_ids.cast("array<int>"),
        "decoded string",
        lambda id_lists: [tokenizer.decode(id_lists)],
    )


class ByteBpe:
    """Vectorised byte-level BPE tokenizer, built from the vocabulary and merges of a tokenizers library file."""

    def __init__(self, spec: dict) -> None:
        _validate_byte_bpe_spec(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(symbol_to_byte.__getitem__, token))
            for token, token_id in vocabulary.items()
        }
        self.special = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }
        self.byte_ids = np.array([vocabulary[symbol] for symbol in alphabet])

        self.joinable = np.zeros((256, 256), bool)
        self.joinable[
            tuple(
                zip(
                    *{
                        pair
                        for token in id_to_bytes.values()
                        for pair in pairwise(token)
                    },
                    strict=True,
                )
            )
        ] = True

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        pair_keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self.pairs, self.ranks = np.unique(pair_keys, return_index=True)
        self.merged = np.array([vocabulary[left + right] for left, right in merges])

        id_to_bytes |= {token_id: token for token, token_id in self.special.items()}
        self.tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )
        self.kinds = np.zeros(0, np.uint8)

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> ByteBpe:
        """Load a tokenizer file, defaulting to `DEFAULT_TOKENIZER_FILE` in the `$TOKENIZER_DIR` directory."""
        return cls(
            json.loads(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
                ).read_bytes()
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each string into a list of token ids."""
        data, offsets = flatten_bytes(texts)
        boundaries = self.cuts(data, offsets)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._merge(fragments.dictionary).take(fragments.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string."""
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(self.tokens.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no token can span, including the start and end of `data`."""
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans] = True
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_boundary[char_offsets] = self._pre_token_starts(
            decode_code_points(data), is_boundary[char_offsets]
        )
        is_boundary[1:-1] |= ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw_bytes = data.tobytes()
        found_tokens = sorted(
            (token for token in self.special if token in raw_bytes),
            key=len,
            reverse=True,
        )
        if not found_tokens:
            return np.zeros((0, 2), np.int64)
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in pattern.finditer(raw_bytes, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _pre_token_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions where pre-tokens start.

        A pre-token is a contraction or a run of one character class. The last space before a word is part of the word.
        """
        char_classes = self._kinds_of(code_points)
        is_space = char_classes == _SPACE
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            is_space[1:] | (code_points[:-1] != ord(" "))
        )
        is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1] = False
            is_start[positions + 1 + len(suffix)] = True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unicode versions disagree on new letters, so each unseen character is classified by the tokenizers library
        and the result is cached.
        """
        self.kinds = np.pad(
            self.kinds,
            (0, max(0, int(code_points.max(initial=0)) + 1 - len(self.kinds))),
        )
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self.kinds.take(code_points) == _UNSEEN]
        ):
            examples = {_LETTER: "a", _DIGIT: "0", _SYMBOL: "!"}.items()
            self.kinds[code_point] = next(
                (
                    kind
                    for kind, char in examples
                    if len(pre_tokenize(char + chr(code_point))) == 1
                ),
                _SPACE,
            )
        return self.kinds.take(code_points)

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment, repeatedly applying its lowest-ranked merge until none remain."""
        data, offsets = flatten_bytes(fragments)
        ids = self.byte_ids[data]
        fragment_idx = np.repeat(np.arange(len(fragments)), np.diff(offsets))
        finished = [(ids[:0], fragment_idx[:0])]
        for token, token_id in self.special.items():
            if (special_idx := pc.index(fragments, token).as_py()) >= 0:
                finished.append(([token_id], [special_idx]))
                ids = ids[fragment_idx != special_idx]
                fragment_idx = fragment_idx[fragment_idx != special_idx]

        ranks = np.empty(len(ids), np.int32)
        is_stale = np.ones(len(ids), bool)
        while len(ids):
            is_last = np.append(fragment_idx[1:] != fragment_idx[:-1], True)
            positions = np.flatnonzero(is_stale & ~is_last)
            ranks[positions] = self._rank_of(ids[positions], ids[positions + 1])
            ranks[is_last] = _NO_MERGE
            bounds = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((ids[~is_active], fragment_idx[~is_active]))

            positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[positions] = self.merged[ranks[positions]]
            is_stale = np.zeros(len(ids), bool)
            is_stale[positions] = is_stale[positions - 1] = True
            is_active[positions + 1] = False
            remaining = np.flatnonzero(is_active)
            ids = ids[remaining]
            fragment_idx = fragment_idx[remaining]
            ranks = ranks[remaining]
            is_stale = is_stale[remaining]

        ids, fragment_idx = map(np.concatenate, zip(*finished, strict=True))
        sizes = np.bincount(fragment_idx, minlength=len(fragments))
        return to_list_array(
            ids[np.argsort(fragment_idx, kind="stable")].astype(np.int32),
            sizes_to_offsets(sizes),
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.minimum(
            np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
        )
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in 'aaaa'), starting with the leftmost."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) == 1, 0, positions)
    )
    return positions[(positions - run_start) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Return each byte's symbol in tokenizer files: visible bytes map to themselves, the rest to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _validate_byte_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    unsupported += [
        added[key]
        for added in spec["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, dropout, affixes or prefix space"
        )
