"""Classify URLs with wildcard rules, all matched in one pass by a single Shift-And automaton.

Each rule state is one bit in a bit vector of 64-bit words (Baeza-Yates and Gonnet, 1992). Each URL byte shifts the
vector by one and masks it with the states that the byte can enter. Wildcards are states with self-loops.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import flatten_bytes, with_arrow_columns
from creditloom.session import SizeLimitExceededError

ALLOW, BLOCK = "allow", "block"

# A canonical URL is '.' + host + separator + path. Neither part can contain the separator, so no wildcard spans both.
_HOST_PATH_SEPARATOR = "#"
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`.

    `*` matches any sequence of characters, and `?` matches a single character.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or _HOST_PATH_SEPARATOR in self.name:
            raise ValueError(f"{self} is not a rule")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The glob pattern to match against a full canonical URL."""
        host = re.sub("[A-Z]+", lambda match: match[0].lower(), self.host)
        return f"*.{host}{_HOST_PATH_SEPARATOR}{self.path}*"


# Keyword blocklist for gambling, adult, drug-selling, advertising and spam hosts.
UNWANTED_HOST_RULES = tuple(
    UrlRule(BLOCK, host)
    for host in (
        "*casino*",
        "*poker*",
        "*-bets.*",
        "*porn*",
        "adult-*",
        "*-pills.*",
        "ads.*",
        "ads-*",
        "spam-*",
    )
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    fallback_rules: Sequence[UrlRule] = UNWANTED_HOST_RULES,
    url_col: str = "url",
    max_states: int = 1 << 20,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` (or else the matching `fallback_rule`) and `verdict` columns.

    The longest matching rule takes precedence, and block rules win ties. URLs that match no rule are allowed.
    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the path runs up to `?`
    or `#`. Both are empty if the URL is null, empty or has no `://`. Long URLs are never truncated.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the output names are overwritten. The automaton is sent to every task and uses 64 bytes per state, up to
    `max_states` states.
    """
    ranked = [*_sort_by_precedence(rules), *_sort_by_precedence(fallback_rules)]
    automaton = GlobAutomaton([rule.glob for rule in ranked], max_states)
    rule_names = pa.array(
        [rule.name for rule in ranked[: len(rules)]]
        + [None] * (len(fallback_rules) + 1),
        "string",
    )
    fallback_names = pa.array(
        [None] * len(rules) + [rule.name for rule in ranked[len(rules) :]] + [None],
        "string",
    )
    verdicts = pa.array([rule.verdict for rule in ranked] + [ALLOW])

    def classify_batch(urls: pa.Array) -> list[pa.Array]:
        match_indexes = automaton.first_matches(urls)
        return [
            rule_names.take(match_indexes),
            fallback_names.take(match_indexes),
            verdicts.take(match_indexes),
        ]

    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    canonical_url = F.concat(
        F.lit("."), "host", F.lit(_HOST_PATH_SEPARATOR), "path"
    ).cast("binary")
    return with_arrow_columns(
        parsed_df,
        canonical_url,
        "rule string, fallback_rule string, verdict string",
        classify_batch,
    )


class GlobAutomaton:
    """Shift-And bitmasks for a set of globs.

    Each glob has a start bit that no byte can enter, so shifts never carry over from the previous glob.
    """

    def __init__(self, globs: Sequence[str], max_states: int) -> None:
        patterns = [glob.encode() for glob in globs]
        state_counts = np.array(
            [1 + len(pattern) - pattern.count(b"*") for pattern in patterns], np.int64
        )
        if state_counts.sum() > max_states:
            raise SizeLimitExceededError(
                f"the rules have more than {max_states:,} states"
            )
        self.finals = np.cumsum(state_counts) - 1
        n_words = int(state_counts.sum()) // 64 + 1
        self.start = np.zeros(n_words, np.uint64)
        self.enters, self.keeps = np.zeros((2, 256, n_words), np.uint64)

        is_wildcard_match = np.arange(256) != ord(_HOST_PATH_SEPARATOR)
        is_utf8_continuation = np.arange(256) & 0xC0 == 0x80
        for pattern, state in zip(
            patterns, (self.finals - state_counts + 1).tolist(), strict=True
        ):
            self.start[state // 64] |= np.uint64(1 << state % 64)
            for symbol in pattern:
                state += symbol != ord("*")
                word = state // 64
                bit = np.uint64(1 << state % 64)
                if symbol == ord("*"):
                    self.keeps[is_wildcard_match, word] |= bit
                elif symbol == ord("?"):
                    self.enters[is_wildcard_match & ~is_utf8_continuation, word] |= bit
                    self.keeps[is_utf8_continuation, word] |= bit
                else:
                    self.enters[symbol, word] |= bit

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        match_indexes = np.empty(len(texts), np.int64)
        batch_size = max(1, _WORDS_PER_BATCH // len(self.start))
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            states = self._run(data, offsets[rows], lengths[rows])
            accepted = (
                states[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64) & 1
            )
            match_indexes[rows] = np.pad(
                accepted, ((0, 0), (0, 1)), constant_values=1
            ).argmax(axis=1)
        return match_indexes

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's final state vector. Texts must be sorted longest first, so active rows form a prefix."""
        states = np.tile(self.start, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            previous = states[:n_active]
            symbols = data[starts[:n_active] + position]
            shifted = previous << 1
            shifted[:, 1:] |= previous[:, :-1] >> 63
            states[:n_active] = (
                shifted & self.enters[symbols] | previous & self.keeps[symbols]
            )
        return states


def _sort_by_precedence(rules: Sequence[UrlRule]) -> list[UrlRule]:
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
