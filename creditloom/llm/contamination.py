"""Detect exact and approximate copies of benchmark passages in documents using the q-gram lemma.

A passage of n characters that occurs in a text with at most k edits retains at least n + 1 - q(k + 1) of its
q-grams, on at most k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006). Shared q-grams
are counted in overlapping diagonal bands, using a sliding window over the item, and only passages that reach this
threshold are aligned. The filter has no false negatives, and the alignment verifies each candidate.

Each item is also split into tiles. By the pigeonhole principle, any copy of the full item has a tile with at most
its proportional share of the edits, so each matched tile seeds an alignment of the full item.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    decode_code_points,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    text_or_empty,
    with_arrow_columns,
)
from creditloom.llm.staging import stored
from creditloom.sources.files import temporary_folder

log = logging.getLogger(__name__)

_MATCHES_TYPE = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"
_HITS_AT_ONCE = 2_000_000
_BANDS_PER_BATCH = 4096
_CHARS_PER_STEP = 20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for approximate matching. Matching ignores case and collapses whitespace.

    An item's passages are the full item and every run of `passage_chars` characters or `passage_words` words, at
    any offset. Passages have at least `min_chars` characters, since shorter ones would match by chance. The maximum
    edit distance is `edit_rate` times the passage length.
    """

    passage_chars: int = 100
    min_chars: int = 32
    edit_rate: float = 0.08
    q: int = 9
    passage_words: int = 13

    def __post_init__(self) -> None:
        if (self.shared_grams(np.arange(self.min_chars, self.window + 1)) < 1).any():
            raise ValueError(
                "these edits could destroy every q-gram of a passage; lower q or the edit rate"
            )

    @property
    def window(self) -> int:
        """The maximum length of an item segment over which q-grams are counted."""
        return max(self.passage_chars, 2 * self.min_chars - 1)

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.floor(length * self.edit_rate + 1e-9).astype(np.int64)

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a passage of this length shares with any match."""
        return length + 1 - self.q * (self.edits(length) + 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
    shard_chars: int = 2_000_000,
) -> DataFrame:
    """Add a `contaminated` flag and `matches`, the character spans of the text that match a benchmark item.

    Each match has `item_id`, `start`, `end`, and the `edits` of its closest passage. The benchmark index is sent to
    every task to avoid shuffling documents. A benchmark larger than `shard_chars` takes one pass per shard, and only
    the matches are materialised. Items that are too short to search for are counted in a warning.

    Texts are never truncated. Null or empty texts and items produce no matches, nor does an empty benchmark.
    Duplicate items are deduplicated, and distinct items with the same text all match. Rows are processed
    independently, so duplicate rows are preserved and empty input gives empty output. Existing columns with the
    output names are overwritten.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    ).distinct()
    is_short = F.length(F.trim(F.regexp_replace("text", r"\s+", " "))).between(
        1, config.min_chars - 1
    )
    n_chars, n_short = items.agg(F.sum(F.length("text")), F.count_if(is_short)).first()
    if n_short:
        log.warning(
            "%d benchmark items have under %d characters and are not searched for",
            n_short,
            config.min_chars,
        )
    n_shards = max(1, math.ceil((n_chars or 0) / shard_chars))

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        index = PassageIndex(
            shard_items["item_id"].to_pylist(), shard_items["text"].to_pylist(), config
        )
        return with_arrow_columns(
            df, text_or_empty(text_col), f"matches {_MATCHES_TYPE}", index.search
        )

    result = search_shard(docs, 0).drop("contaminated")
    if n_shards > 1:
        digest = F.unhex(F.sha2(text_or_empty(text_col), 256))
        with temporary_folder(docs.sparkSession, "matches") as temp_dir:
            for shard in range(1, n_shards):
                hits = (
                    search_shard(docs.select(text_col), shard)
                    .select(digest, F.explode("matches"))
                    .toDF("digest", "hit")
                )
                hits.distinct().write.mode("append").parquet(temp_dir)
            by_digest = (
                docs.sparkSession.read.schema(hits.schema)
                .parquet(temp_dir)
                .groupBy("digest")
            )
            extra_matches = stored(by_digest.agg(F.collect_list("hit").alias("more")))
        lookup = extra_matches.select(F.struct("*").alias("contaminated"))
        all_matches = F.concat("matches", F.coalesce("contaminated.more", F.array()))
        result = result.join(
            lookup, digest == F.col("contaminated.digest"), "left"
        ).withColumn("matches", all_matches)
    return result.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


class PassageIndex:
    """An inverted q-gram index over benchmark items, along with their segments (passages and tiles)."""

    def __init__(
        self, item_ids: list[int | None], texts: list[str], config: MatchConfig
    ) -> None:
        self.matching, self.item_ids = config, item_ids
        code_points, self.offsets, _ = _normalise_texts(
            pa.array([text.strip() for text in texts], pa.string())
        )
        self.points, self.sizes = np.pad(code_points, (0, config.window)), np.diff(
            self.offsets
        )
        self.step = int(config.edits(config.window)) + 1

        searchable = np.flatnonzero(self.sizes >= config.min_chars)
        item_starts = self.offsets[searchable]
        sizes = self.sizes[searchable]
        segments = [
            _parts(code_points[start : start + size], config)
            for start, size in zip(item_starts, sizes, strict=True)
        ]
        counts = np.array(
            [item_segments.shape[1] for item_segments in segments], np.int64
        )
        starts, self.lengths, is_tile = np.hstack(
            [np.zeros((3, 0), np.int32), *segments]
        )
        self.starts = starts + np.repeat(item_starts, counts)
        self.is_tile = is_tile.astype(bool)
        # For each item character, the lowest shared q-gram threshold among that item's segments.
        self.fewest = np.ones(len(code_points), np.int32)
        self.fewest[concat_ranges(item_starts, sizes)] = np.repeat(
            [config.shared_grams(item_segments[1]).min() for item_segments in segments],
            sizes,
        )

        # Postings are sorted by hash slot. Collisions only add candidate hits, so they cause no false negatives.
        postings = concat_ranges(item_starts, sizes - config.q + 1)
        self.bits = min(24, max(10, len(postings).bit_length() + 7))
        slots = _hash_qgrams(code_points, config.q, self.bits)[postings]
        order = np.argsort(slots)
        self.slots, list_starts = np.unique(slots[order], return_index=True)
        self.bounds = np.append(list_starts, len(slots))
        self.entries = postings[order].astype(np.int32)

    def search(self, texts: pa.Array) -> list[list[list[tuple]]]:
        """Return a single column with each text's matches, merging overlapping spans from the same item."""
        code_points, offsets, original_positions = _normalise_texts(texts)
        raw_matches = set(self._copies(code_points, offsets))

        merged = []
        for row, item, start, end, edits in sorted(raw_matches):
            if merged and merged[-1][:2] == (row, item) and start <= merged[-1][3]:
                _, _, start, prev_end, prev_edits = merged.pop()
                end = max(end, prev_end)
                edits = min(edits, prev_edits)
            merged.append((row, item, start, end, edits))

        matches = [[] for _ in range(len(texts))]
        original_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        for row, item, start, end, edits in merged:
            first, last = (
                original_positions[[start, end - 1]] - original_offsets[row]
            ).tolist()
            matches[row].append((self.item_ids[item], first, last + 1, edits))
        return [matches]

    def _copies(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (row, item, start, end, edits) for each matched passage, including full-item matches."""
        seen_bands, exact_match_keys = set(), set()
        for rows, segments, diagonals in self._full_bands(code_points, offsets):
            starts = self.starts[segments]
            is_tile = self.is_tile[segments]
            items = np.searchsorted(self.offsets, starts, "right") - 1
            item_diagonals = diagonals - (starts - self.offsets[items])
            widths = np.full(len(rows), 4 * self.step)
            bands = np.array(
                [
                    rows,
                    items,
                    starts,
                    self.lengths[segments],
                    diagonals - self.step,
                    widths,
                ]
            )

            seeds = np.flatnonzero(is_tile)[
                self._align(code_points, offsets, bands[:, is_tile])[0]
            ]
            item_bands = {
                self._whole_band(*seed)
                for seed in np.array([rows, items, item_diagonals]).T[seeds].tolist()
            }
            _, item_matches = self._align(
                code_points,
                offsets,
                np.array(sorted(item_bands - seen_bands), np.int64).reshape(-1, 6).T,
            )
            seen_bands |= item_bands
            yield from item_matches

            # Skip passages in the band of an exact match of the full item, since they are already covered.
            for row, item, start, _, edits in item_matches:
                exact_match_keys.update(
                    (row, item, start - shift)
                    for shift in range(2 * self.step)
                    if not edits
                )
            keys = zip(
                rows.tolist(), items.tolist(), item_diagonals.tolist(), strict=True
            )
            is_new = np.array([key not in exact_match_keys for key in keys], bool)
            yield from self._align(code_points, offsets, bands[:, is_new & ~is_tile])[1]

    def _whole_band(self, row: int, item: int, diagonal: int) -> tuple[int, ...]:
        """Return the band covering any full-item match through a tile's band. Nearby tiles map to the same band."""
        step = int(self.matching.edits(self.sizes[item])) + 1
        return (
            row,
            item,
            self.offsets[item],
            self.sizes[item],
            (diagonal // step - 1) * step,
            3 * step + 2 * self.step,
        )

    def _full_bands(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (rows, segments, lowest diagonals) for bands where a segment meets its q-gram threshold.

        A band is two adjacent bins of `step` diagonals, so all hits of a segment match fall within a single band.
        """
        q = self.matching.q
        stride = len(self.points)
        max_distance = self.matching.window - self.matching.q
        # Shift each text's diagonals past those of the previous text so that no window spans two texts.
        gap = self.matching.window + 2 * self.step
        shifted_offsets = offsets + gap * np.arange(len(offsets))
        for text_positions, postings in self._hits(code_points):
            bins = (
                text_positions
                + gap * (np.searchsorted(offsets, text_positions, "right") - 1)
                - postings
            ) // self.step
            # Sorting by band and then by item position makes each segment's hits contiguous.
            keys = np.sort(
                np.concatenate(
                    [bins * stride + postings, (bins - 1) * stride + postings]
                )
            )
            threshold_idx = np.arange(len(keys)) + self.fewest[keys % stride] - 1
            candidates = np.flatnonzero(
                (threshold_idx < len(keys))
                & (keys.take(threshold_idx, mode="clip") - keys <= max_distance)
            )
            for batch_start in range(0, len(candidates), _BANDS_PER_BATCH):
                # A segment is counted from its first hit, so it must start after the previous hit.
                hits = candidates[batch_start : batch_start + _BANDS_PER_BATCH]
                bands, item_positions = np.divmod(keys[hits], stride)
                lookback = np.where(
                    hits > 0,
                    np.minimum(keys[hits] - keys[hits - 1], max_distance + 1),
                    max_distance + 1,
                )
                range_starts, range_ends = np.searchsorted(
                    self.starts, [item_positions - lookback, item_positions], "right"
                )
                segments = concat_ranges(range_starts, range_ends - range_starts)
                hits, bands, item_positions = np.repeat(
                    [hits, bands, item_positions], range_ends - range_starts, axis=1
                )
                starts = self.starts[segments]
                lengths = self.lengths[segments]
                counts = (
                    np.searchsorted(
                        keys, bands * stride + starts + lengths - q, "right"
                    )
                    - hits
                )
                if (
                    meets_threshold := counts >= self.matching.shared_grams(lengths)
                ).any():
                    min_diagonals = bands[meets_threshold] * self.step
                    rows = (
                        np.searchsorted(
                            shifted_offsets,
                            min_diagonals
                            + item_positions[meets_threshold]
                            + 2 * self.step,
                            "right",
                        )
                        - 1
                    )
                    yield rows, segments[meets_threshold], min_diagonals + starts[
                        meets_threshold
                    ] - gap * rows

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of q-gram hits, in bounded chunks that overlap by one window."""
        is_occupied = np.zeros(1 << self.bits, bool)
        is_occupied[self.slots] = True
        slots = _hash_qgrams(code_points, self.matching.q, self.bits)
        positions = np.flatnonzero(is_occupied.take(slots))
        posting_lists = np.searchsorted(self.slots, slots[positions])
        sizes = self.bounds[posting_lists + 1] - self.bounds[posting_lists]
        cumulative_hits, start = np.cumsum(sizes), 0
        while start < len(positions):
            stop = max(
                start + 1,
                np.searchsorted(
                    cumulative_hits, cumulative_hits[start] + _HITS_AT_ONCE
                ),
            )
            chunk = slice(
                start,
                np.searchsorted(
                    positions, positions[stop - 1] + self.matching.window + self.step
                ),
            )
            yield np.repeat(positions[chunk], sizes[chunk]), self.entries[
                concat_ranges(self.bounds[posting_lists[chunk]], sizes[chunk])
            ]
            start = stop

    def _align(
        self, code_points: np.ndarray, offsets: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return a mask of the bands that match within their edit budget, and (row, item, start, end, edits) for each.

        Each column of `bands` holds a text row, an item, a span's start and length, the lowest diagonal and a width.
        """
        rows, items, starts, lengths, min_diagonals, widths = bands
        text_starts = offsets[rows]
        text_ends = offsets[rows + 1]
        budgets = self.matching.edits(lengths)
        alignment_args = np.array(
            [text_starts, text_ends, starts, lengths, min_diagonals]
        )
        best = np.array([text_starts, text_starts, budgets + 1])
        # Bucket bands by length, and use smaller batches for the longer ones.
        buckets = np.ceil(
            np.log2(np.maximum(lengths / self.matching.window, 1))
        ).astype(np.int64)
        fits_in_text = text_ends - text_starts >= lengths - budgets
        for bucket in np.unique(buckets[fits_in_text]).tolist():
            indices = np.flatnonzero(fits_in_text & (buckets == bucket))
            batch_size = max(1, _BANDS_PER_BATCH >> bucket)
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                best[:, batch] = self._best_alignments(
                    code_points, *alignment_args[:, batch], int(widths[batch].max())
                )
        within_budget = best[2] <= budgets
        return within_budget, list(
            map(tuple, np.vstack([rows, items, best]).T[within_budget].tolist())
        )

    def _best_alignments(
        self,
        code_points: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_diagonals: np.ndarray,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and edit distance of each item span's best banded alignment on `width` diagonals.

        All bands advance one item character at a time. Each DP cell is encoded as edits * width + start. A band is
        dropped once it is complete or exceeds its budget, since the edit count never decreases.
        """
        # A narrow dtype and power-of-two skips keep the work to a few vectorised passes per row.
        edit_cost = np.min_scalar_type((int(lengths.max()) + 2 * width) * width).type(
            width
        )
        last_row = np.repeat(
            np.arange(width, dtype=edit_cost.dtype)[:, None], len(starts), axis=1
        )
        budgets = self.matching.edits(lengths)
        active = np.arange(len(starts))
        n_processed = 0
        skips = [1 << power for power in range(int(budgets.max()).bit_length())]
        while len(active):
            dp_row = last_row.take(active, axis=1)
            remaining = lengths[active] - n_processed
            pattern = self.points.take(
                starts[active] + n_processed + np.arange(_CHARS_PER_STEP)[:, None],
                mode="clip",
            )
            positions = (
                min_diagonals[active]
                + n_processed
                + np.arange(_CHARS_PER_STEP + width)[:, None]
            )
            # Normalisation replaces code point 0, so it is a safe sentinel for positions outside the text.
            text = np.where(
                (positions >= text_starts[active]) & (positions < text_ends[active]),
                code_points.take(positions, mode="clip"),
                0,
            )
            for i in range(min(_CHARS_PER_STEP, remaining.max())):
                next_row = dp_row + edit_cost * (text[i : i + width] != pattern[i])
                np.minimum(next_row[:-1], dp_row[1:] + edit_cost, out=next_row[:-1])
                # Power-of-two skips combine to cover any run of text insertions within the budget.
                for skip in skips:
                    np.minimum(
                        next_row[skip:],
                        next_row[:-skip] + skip * edit_cost,
                        out=next_row[skip:],
                    )
                dp_row = (
                    next_row
                    if i < remaining.min()
                    else np.where(i < remaining, next_row, dp_row)
                )
            last_row[:, active], n_processed = dp_row, n_processed + _CHARS_PER_STEP
            active = active[
                (remaining > _CHARS_PER_STEP)
                & (dp_row.min(axis=0) // edit_cost <= budgets[active])
            ]
        edits, start = np.divmod(last_row.min(axis=0).astype(np.int64), width)
        return (
            np.maximum(min_diagonals + start, text_starts),
            np.minimum(min_diagonals + lengths + last_row.argmin(axis=0), text_ends),
            edits,
        )


def _parts(item: np.ndarray, config: MatchConfig) -> np.ndarray:
    """Return the starts, lengths and tile flags of an item's tiles and sliding-window passages, sorted by start."""
    size = len(item)
    n_tiles = min(math.ceil(size / config.passage_chars), size // config.min_chars)
    tile_bounds = np.arange(n_tiles + 1) * size // n_tiles
    window_starts = np.arange(size - config.passage_chars + 1)

    word_bounds = np.concatenate([[-1], np.flatnonzero(item == ord(" ")), [size]])
    word_starts = word_bounds[: -config.passage_words] + 1
    span_lengths = np.maximum(
        word_bounds[config.passage_words :] - word_starts, config.min_chars
    )
    is_short = (span_lengths < config.passage_chars) & (
        word_starts + span_lengths <= size
    )

    starts = np.concatenate([tile_bounds[:-1], window_starts, word_starts[is_short]])
    lengths = np.concatenate(
        [
            np.diff(tile_bounds),
            np.full(len(window_starts), config.passage_chars),
            span_lengths[is_short],
        ]
    )
    return np.array([starts, lengths, np.arange(len(starts)) < n_tiles], np.int32)[
        :, np.argsort(starts)
    ]


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase and collapse whitespace. Return the code points, text offsets and original character positions."""
    lowered = pc.utf8_lower(texts)
    code_points = decode_code_points(flatten_bytes(lowered)[0])
    offsets = sizes_to_offsets(pc.utf8_length(lowered).to_numpy())
    is_space = (code_points <= ord(" ")) | (code_points == ord("\N{NO-BREAK SPACE}"))
    keep_mask = np.ones(len(code_points) + 1, bool)
    keep_mask[1:-1] = ~(is_space[1:] & is_space[:-1])
    keep_mask[offsets] = True
    original_positions = np.flatnonzero(keep_mask[:-1])
    return (
        np.where(is_space, ord(" "), code_points)[original_positions],
        np.searchsorted(original_positions, offsets),
        original_positions,
    )


def _hash_qgrams(code_points: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Return a `bits`-bit hash of the q-gram at each position."""
    count = max(0, len(code_points) - q + 1)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> (32 - bits)
