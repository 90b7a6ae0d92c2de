"""Language identification with a byte-level bidirectional GRU.

Texts are split into overlapping windows so that windows from many texts can be batched through the network.
Each byte's probabilities use context from both sides, even at a window boundary, and are mean-pooled to give
the probabilities for the text.

An extra label is trained on random non-ASCII bytes. It is never predicted, but it absorbs probability mass for
text in an unknown script, which would otherwise be assigned to a known language with high confidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.constants import lookup_literal
from creditloom.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    text_or_empty,
    with_arrow_columns,
)
from creditloom.llm.gru import PAD, ByteGru, train_byte_gru

UNDETERMINED = "und"

# Bytes labelled per window, and extra bytes read on each side to warm up the hidden state.
WINDOW_BYTES, CONTEXT_BYTES = 256, 32

# Segments per training step, and bytes per segment.
BATCH, STRETCH_BYTES = 64, 128

# Limit on windows times labels per inference batch, so that the network's working arrays fit in the CPU cache.
_LABELS_PER_BATCH = 2560


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `languages` is in label order and excludes the final unknown-script label. If it is empty, `network` is None.
    """

    languages: tuple[str, ...]
    network: ByteGru | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, its mean probability, and the fraction of bytes labelled with it."""
        if self.network is None:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        windows, text_indices = build_byte_windows(texts)
        probability_sums, votes = np.zeros((2, len(texts), len(self.languages) + 1))
        labelled_span = slice(CONTEXT_BYTES, -CONTEXT_BYTES)
        batch_size = max(1, _LABELS_PER_BATCH // probability_sums.shape[1])
        for start in range(0, len(text_indices), batch_size):
            batch = slice(start, start + batch_size)
            is_byte = windows[labelled_span, batch] != PAD
            probabilities = self.network.probabilities(windows[:, batch])[
                :, labelled_span
            ]
            is_top_label = probabilities == probabilities.max(axis=0)
            np.add.at(
                probability_sums,
                text_indices[batch],
                (probabilities * is_byte).sum(axis=1).T,
            )
            np.add.at(
                votes, text_indices[batch], (is_top_label & is_byte).sum(axis=1).T
            )

        rows = np.arange(len(texts))
        best_labels = probability_sums[:, :-1].argmax(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        byte_weight = has_letter / np.maximum(pc.binary_length(texts).to_numpy(), 1)
        languages = np.where(
            has_letter, np.array(self.languages)[best_labels], UNDETERMINED
        )
        return (
            languages,
            np.minimum(probability_sums[rows, best_labels] * byte_weight, 1.0),
            votes[rows, best_labels] * byte_weight,
        )


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 8_000,
    units: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full `text` and `lang` of at most `sample_size` documents, roughly balanced across languages.

    Any number of languages is supported, provided the sample has a row for each. `doc_id` is used only for sampling,
    and the model does not depend on the file layout. Rows with a null language or no letters are ignored. If no rows
    remain, the model predicts `und` for every text.
    """
    sample = sample_training_segments(docs, sample_size, steps * BATCH, seed)
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    segments, _ = build_byte_windows(
        pc.list_flatten(sample["stretches"]).combine_chunks(), STRETCH_BYTES, 0
    )
    noise = _generate_unknown_script(np.random.default_rng(seed))
    labels = np.append(
        labels[pc.list_parent_indices(sample["stretches"])],
        np.full(noise.shape[1], len(languages)),
    )
    network = train_byte_gru(
        np.hstack([segments, noise]), labels, units, steps, BATCH, seed
    )
    return LanguageModel(tuple(languages.tolist()), network)


def sample_training_segments(
    docs: DataFrame, sample_size: int, n_segments: int, seed: int
) -> pa.Table:
    """Return each sampled document's `lang` and training segments (`stretches`), about `n_segments` in total.

    Each text is divided into equal parts, and one segment starts at a random offset in each, so any byte can be
    sampled. Segments are extracted on the executors to avoid collecting long texts to the driver.
    """
    labelled_docs = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(sample_size)
        .collect()
    )
    docs_per_lang, segments_per_lang = (
        total / max(len(lang_counts), 1) for total in (sample_size, n_segments)
    )
    sample_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    lang_count = lookup_literal(F.col("lang"), lang_counts, float("inf"))
    sample_rank = F.shiftrightunsigned(sample_hash, 11) / 2.0**53 * lang_count
    segments_per_doc = F.ceil(
        segments_per_lang / F.least(lang_count, F.lit(docs_per_lang))
    )
    sampled_docs = labelled_docs.select(
        sample_rank, "lang", sample_hash, segments_per_doc, F.col("text").cast("binary")
    )
    sampled_docs = sampled_docs.toDF("place", "lang", "draw", "parts", "data").where(
        F.col("place") < docs_per_lang
    )

    def extract_segment(data: Column, index: Column) -> Column:
        relative_offset = (
            index + F.shiftrightunsigned(F.xxhash64("draw", index), 11) / 2.0**53
        ) / F.col("parts")
        start = F.floor(
            relative_offset * F.greatest(F.length(data) - STRETCH_BYTES + 1, F.lit(1))
        )
        return F.substr(data, start.cast("int") + 1, F.lit(STRETCH_BYTES))

    def extract_segments(data: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda index: extract_segment(data, index),
        )

    # Bind the text to a lambda argument so that it is copied out of the row once, rather than once per segment.
    sample = sampled_docs.select(
        "place",
        "lang",
        F.transform(F.array("data"), extract_segments)[0].alias("stretches"),
    )
    return sample.orderBy("place", "lang").limit(sample_size).toArrow()


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its mean probability `lang_score`, and `lang_share`, the fraction of bytes labelled with it.

    Texts are never truncated. A null text or one without letters gets `und` and 0 for both metrics. Ties go to the
    language that sorts first. Rows are processed independently, so duplicates are preserved and empty input gives
    empty output. Existing columns with the output names are overwritten, and all others are preserved.
    """
    output_schema = "lang_pred string, lang_score double, lang_share double"
    return with_arrow_columns(docs, text_or_empty(text), output_schema, model.predict)


def build_byte_windows(
    texts: pa.Array, size: int = WINDOW_BYTES, context: int = CONTEXT_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into windows of `size` bytes plus `context` bytes on each side.

    Return the padded bytes with shape (position, window), and the index of each window's source text.
    """
    data, offsets = flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // size)
    text_starts = sizes_to_offsets(window_counts * size + 2 * context)
    symbols = np.full(text_starts[-1] + size + 2 * context, PAD, np.int16)
    symbols[concat_ranges(text_starts[:-1] + context, np.diff(offsets))] = data
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_starts = text_starts[text_indices] + size * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    return (
        sliding_window_view(symbols, size + 2 * context)[window_starts].T.copy(),
        text_indices,
    )


def _generate_unknown_script(rng: np.random.Generator, count: int = 1024) -> np.ndarray:
    """Generate segments of synthetic words made of random non-ASCII bytes."""
    symbols = rng.integers(0x80, 0x100, (STRETCH_BYTES, count), np.int16)
    return np.where(rng.random(symbols.shape) < 0.1, ord(" "), symbols)
