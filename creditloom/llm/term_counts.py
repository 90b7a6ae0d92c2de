"""Count the frequent terms of each language per source, using one scan and one shuffle.

A translation table lowercases letters and replaces separators with spaces in one pass. A per-document counter gives
both term counts and that document's contribution to the document frequencies. Most terms are rare, so there are nearly
as many counts as words. Counts are therefore pre-aggregated in each task and shuffled as arrays, one row per hash bucket.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    PIECE_BYTES,
    to_list_array,
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    iter_rows,
    text_or_empty,
)

# Terms are runs of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 else ord(chr(b).lower() if chr(b).isalpha() else " ")
    for b in range(256)
)

_PACKED_COUNTS_SCHEMA = (
    "lang string, bucket bigint, "
    "terms array<binary>, documents array<int>, widths array<int>, sources array<bigint>, uses array<bigint>"
)
TERM_COUNT_SCHEMA = "lang string, term string, source_id bigint, uses bigint, lang_uses bigint, is_first boolean"

# Approximate number of counts a task buffers before aggregating them.
_BUFFERED_COUNTS = 1 << 20
# The bucket count scales with the input, so that each bucket holds at most a small fraction of a partition's data.
_BUCKETS_PER_PARTITION = 4


class _TermCounts(NamedTuple):
    """Per-term document frequency and number of sources (`widths`), with flattened source ids and counts (`uses`)."""

    terms: pa.Array
    documents: np.ndarray
    widths: np.ndarray
    sources: np.ndarray
    uses: np.ndarray


def common_term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count `uses` by `lang`, `term` and `source_id`, for terms in at least `min_documents` documents of a language.

    `docs` must have `text`, a non-null `lang` and a non-null numeric `source_id`. Zero counts are omitted. Each row
    also has the term's total for the language in `lang_uses`, and one row per term is flagged `is_first`.
    """

    def aggregate_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            terms, *numeric_columns = (
                batch[name].flatten() for name in _TermCounts._fields
            )
            parts.append(
                _TermCounts(terms, *(column.to_numpy() for column in numeric_columns))
            )
            if sum(len(part.uses) for part in parts[1:]) > _BUFFERED_COUNTS:
                parts = [_merge_counts(parts)]
        yield from _build_frequent_term_table(
            key[0], _merge_counts(parts), min_documents
        ).to_batches(1 << 16)

    limit_arrow_batch_size(docs)
    texts = docs.select(
        "lang", "source_id", text_or_empty("text").cast("binary").alias("text")
    )
    packed = texts.mapInArrow(
        partial(_count, _BUCKETS_PER_PARTITION * texts.rdd.getNumPartitions()),
        _PACKED_COUNTS_SCHEMA,
    )
    return packed.groupBy("lang", "bucket").applyInArrow(
        aggregate_bucket, TERM_COUNT_SCHEMA
    )


def count_document_terms(text: bytes) -> Counter[bytes]:
    """Count the terms in a UTF-8 text. Long texts are processed in chunks split at term boundaries."""
    normalised = text.translate(_TERM_TRANSLATION_TABLE)
    counts = Counter()
    start = 0
    while start < len(normalised):
        stop = normalised.find(b" ", start + PIECE_BYTES) + 1 or len(normalised)
        counts.update(normalised[start:stop].split())
        start = stop
    return counts


def _count(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_lang, buffer_size = defaultdict(list), 0
    for lang, source_id, text in iter_rows(batches):
        if counts := count_document_terms(text):
            terms = pa.array(list(counts), pa.binary())
            by_lang[lang].append(
                (source_id, terms, np.fromiter(counts.values(), np.int64, len(counts)))
            )
            # Estimate memory in units of counts: each array's overhead is a few dozen, and long terms cost extra.
            buffer_size += 32 + max(len(counts), terms.get_total_buffer_size() // 32)
        if buffer_size > _BUFFERED_COUNTS:
            yield from (
                _pack_counts(name, by_lang.pop(name), buckets) for name in list(by_lang)
            )
            buffer_size = 0
    yield from (
        _pack_counts(name, by_lang.pop(name), buckets) for name in list(by_lang)
    )
    pa.default_memory_pool().release_unused()


def _pack_counts(
    lang: str, doc_counts: Sequence[tuple[int, pa.Array, np.ndarray]], buckets: int
) -> pa.RecordBatch:
    """Aggregate per-document counts and pack them into one row per hash bucket."""
    sources, terms, term_freqs = zip(*doc_counts, strict=True)
    source_ids = np.repeat(sources, list(map(len, term_freqs)))
    ones = np.ones(len(source_ids), np.int32)
    counts = _merge_counts(
        [
            _TermCounts(
                pa.concat_arrays(terms),
                ones,
                ones,
                source_ids,
                np.concatenate(term_freqs),
            )
        ]
    )

    term_buckets = (
        np.fromiter(map(crc32, counts.terms.to_numpy(zero_copy_only=False)), np.int64)
        % buckets
    )
    order, (bucket_ids, bucket_sizes) = np.argsort(term_buckets), np.unique(
        term_buckets, return_counts=True
    )
    widths = counts.widths[order]
    offsets = sizes_to_offsets(bucket_sizes)
    pair_indices = concat_ranges(sizes_to_offsets(counts.widths)[order], widths)
    term_columns = (
        counts.terms.take(order),
        counts.documents[order].astype(np.int32),
        widths.astype(np.int32),
    )
    pair_columns = counts.sources[pair_indices], counts.uses[pair_indices]
    list_columns = [to_list_array(values, offsets) for values in term_columns]
    list_columns += [
        to_list_array(values, sizes_to_offsets(widths)[offsets])
        for values in pair_columns
    ]
    return pa.record_batch(
        [pa.repeat(lang, len(bucket_ids)), bucket_ids, *list_columns],
        ["lang", "bucket", *_TermCounts._fields],
    )


def _merge_counts(parts: Sequence[_TermCounts]) -> _TermCounts:
    """Merge partial counts, summing document frequencies by term and occurrences by (term, source) pair."""
    terms, *numeric_columns = zip(*parts, strict=True)
    doc_freqs, widths, sources, term_freqs = map(np.concatenate, numeric_columns)
    terms = pa.concat_arrays(terms).dictionary_encode()
    sources = pa.array(sources).dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    n_sources = len(sources.dictionary)
    pairs, inverse = np.unique(
        np.repeat(term_ids * n_sources, widths) + sources.indices.to_numpy(),
        return_inverse=True,
    )
    total_doc_freqs = np.zeros(len(terms.dictionary), np.int64)
    total_term_freqs = np.zeros(len(pairs), np.int64)
    np.add.at(total_doc_freqs, term_ids, doc_freqs.astype(np.int64))
    np.add.at(total_term_freqs, inverse, term_freqs)
    pair_sources = sources.dictionary.to_numpy()[pairs % n_sources]
    return _TermCounts(
        terms.dictionary,
        total_doc_freqs,
        np.bincount(pairs // n_sources),
        pair_sources,
        total_term_freqs,
    )


def _build_frequent_term_table(
    lang: pa.Scalar, counts: _TermCounts, min_documents: int
) -> pa.Table:
    term_starts = sizes_to_offsets(counts.widths)[:-1]
    frequent = np.flatnonzero(counts.documents >= min_documents)
    pair_indices = concat_ranges(term_starts[frequent], counts.widths[frequent])
    term_ids = np.repeat(frequent, counts.widths[frequent])
    columns = {
        "lang": pa.repeat(lang, len(pair_indices)),
        "term": counts.terms.take(term_ids).cast(pa.string()),
        "source_id": counts.sources[pair_indices],
        "uses": counts.uses[pair_indices],
        "lang_uses": np.add.reduceat(counts.uses, term_starts)[term_ids],
        "is_first": pair_indices == term_starts[term_ids],
    }
    return pa.table(columns)
