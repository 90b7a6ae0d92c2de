"""Extract terms from texts and find the highest-scoring passage of each text for given term weights.

A term is a word or a prefix stem, which also matches other forms of the word. The candidate passages are the full
text and all sliding windows of `WINDOW_WORDS` words, twice that size and so on, at every start position.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import to_list_array, flatten_lists, sizes_to_offsets

STEM_LENGTHS = (4, 5, 6, 7)
WINDOW_WORDS = 200

# Sums use fixed-point arithmetic at this resolution, so that they do not depend on summation order.
EVIDENCE_RESOLUTION = 2.0**-32


class Passages(NamedTuple):
    """One passage per text: its total `evidence`, its start position across all texts, and its length in words."""

    evidence: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class TermOccurrences(NamedTuple):
    """The text row index, word position across all texts, and vocabulary index of each term occurrence."""

    vocabulary: pa.Array
    rows: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    text_lengths: np.ndarray

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows and terms of the sorted distinct (row, term) pairs, and each occurrence's pair index."""
        pairs, inverse = np.unique(self.rows << 32 | self.terms, return_inverse=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, inverse

    def worst_passages(self, weights: np.ndarray) -> Passages:
        """Return each text's passage with the highest weighted sum of saturated TFs. Ties go to the full text."""
        [nonzero] = np.nonzero(weights[self.terms])
        occurrences = self._replace(
            rows=self.rows[nonzero],
            places=self.places[nonzero],
            terms=self.terms[nonzero],
        )
        (rows, terms, inverse), lengths = occurrences.cells(), self.text_lengths
        text_evidence = np.bincount(
            rows,
            weights[terms]
            * saturated_term_frequency(np.bincount(inverse), lengths[rows]),
            len(lengths),
        )
        text_starts = sizes_to_offsets(lengths)[:-1]
        passages = Passages(
            text_evidence.astype(float), text_starts.copy(), lengths.copy()
        )

        order = np.argsort(occurrences.terms, kind="stable")
        window_size = WINDOW_WORDS
        while len(order := order[lengths[occurrences.rows[order]] > window_size]):
            rows = occurrences.rows[order]
            positions = occurrences.places[order]
            evidence = _compute_window_evidence(
                positions + window_size * rows,
                occurrences.terms[order].astype(np.int64),
                weights,
                window_size,
            )
            ranked = np.lexsort([positions, -evidence, rows])
            best = ranked[np.diff(rows[ranked], prepend=-1) != 0]
            best = best[evidence[best] > passages.evidence[rows[best]]]
            updated_rows = rows[best]
            passages.evidence[updated_rows], passages.sizes[updated_rows] = (
                evidence[best],
                window_size,
            )
            passages.starts[updated_rows] = np.maximum(
                positions[best] + 1 - window_size, text_starts[updated_rows]
            )
            window_size *= 2
        return passages


def saturated_term_frequency(
    counts: np.ndarray | int, n_words: np.ndarray | int
) -> np.ndarray:
    """Return a BM25-style saturated TF. It saturates more slowly in long passages, where chance matches are likelier."""
    return 4 * counts / (counts + 2 + n_words / 50)


def find_term_occurrences(
    texts: pa.Array,
    unstemmed_words: Sequence[str],
    known_terms: Sequence[str] | None = None,
) -> TermOccurrences:
    """Find occurrences of `known_terms`, or of all terms by default. Words are lowercased runs of letters and digits.

    Stems end in '-'. Words in `unstemmed_words` are not stemmed.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_words = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    words = token_words.flatten()
    stemmable = pc.if_else(
        pc.is_in(words, pa.array(unstemmed_words, pa.string())), "", words
    )
    forms = [pc.if_else(pc.equal(words, ""), None, words)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(stemmable, 0, length), "-", ""
        )
        forms.append(
            pc.if_else(pc.less(pc.utf8_length(stemmable), length), None, stems)
        )
    vocabulary = (
        pa.concat_arrays(forms).drop_null().unique()
        if known_terms is None
        else pa.array(known_terms, pa.string())
    )

    term_ids = (
        pc.index_in(pa.concat_arrays(forms), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
        .T
    )
    term_offsets = sizes_to_offsets((term_ids >= 0).sum(axis=1))[
        token_words.offsets.to_numpy()
    ]
    terms, token_offsets = flatten_lists(
        to_list_array(term_ids[term_ids >= 0], term_offsets).take(
            encoded_tokens.indices
        )
    )
    lengths = pc.list_value_length(tokens).to_numpy()
    rows = np.repeat(
        np.arange(len(texts)), np.diff(token_offsets[sizes_to_offsets(lengths)])
    )
    return TermOccurrences(
        vocabulary,
        rows,
        np.repeat(np.arange(len(token_offsets) - 1), np.diff(token_offsets)),
        terms,
        lengths,
    )


def _compute_window_evidence(
    positions: np.ndarray, terms: np.ndarray, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the sliding window's evidence just after each occurrence enters it.

    Evidence changes only when an occurrence enters or leaves, by its marginal contribution to its term's evidence.
    Occurrences must be sorted by term and position, and texts must be at least one window apart.
    """
    keys = terms * (positions.max() + window_size + 1) + positions
    ranks = np.arange(len(positions))
    n_preceding = ranks - np.searchsorted(keys, keys - window_size, "right")
    n_following = np.searchsorted(keys, keys + window_size) - ranks - 1
    counts = np.array([[n_following, n_preceding + 1], [n_following + 1, n_preceding]])
    after, before = np.rint(
        weights[terms]
        * saturated_term_frequency(counts, window_size)
        / EVIDENCE_RESOLUTION
    ).astype(np.int64)
    # At each window position, process exit events before entry events.
    event_order = np.argsort(
        np.append(positions + window_size, positions), kind="stable"
    )
    running_total = np.empty(2 * len(positions))
    running_total[event_order] = (
        np.cumsum((after - before).ravel()[event_order]) * EVIDENCE_RESOLUTION
    )
    return running_total[len(positions) :]
