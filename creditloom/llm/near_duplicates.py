"""Near-duplicate detection using bottom-k sketches (Broder, 1997).

1. Hash each text's word shingles with a single hash function and keep the k smallest hashes as its sketch.
   Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Build an inverted index on sketch values to find overlapping sketches. Only a sketch's rarest values are
   indexed, so a passage shared by many documents creates a long posting list only if it dominates them.
3. Estimate each pair's similarity from the k smallest values in the union of its sketches, and drop low estimates.
4. Cluster the remaining pairs into candidate groups, which `find_exact_edges` verifies on the full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import quoted
from creditloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    text_or_empty,
    with_arrow_columns,
)
from creditloom.llm.components import connected_components
from creditloom.llm.jaccard import find_exact_edges
from creditloom.llm.staging import broadcast_if_small, stored
from creditloom.sources.files import temporary_folder


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`. A pair
    exactly at the threshold is missed with probability below `miss_chance`, and more similar pairs far less often.
    The other settings only affect performance: posting lists longer than `short_list` skip pair generation and go
    to exact verification as groups, which are split further and compared in blocks of about `block_shingles`.
    """

    percent: int = 80
    words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-8
    short_list: int = 16
    block_shingles: int = 1 << 19

    @property
    def min_shared(self) -> int:
        """Minimum values that matching texts share in a full union sketch, except with probability `miss_chance`."""
        k = self.sketch_size
        p = self.percent / 100
        cumulative_prob = 0.0
        for n_shared in range(k):
            cumulative_prob += (
                math.comb(k, n_shared) * p**n_shared * (1 - p) ** (k - n_shared)
            )
            if cumulative_prob > self.miss_chance:
                return max(1, n_shared)
        return k


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` for each row.

    Texts are split on ASCII whitespace with A-Z lower-cased, and shingles are compared by 64-bit hash. Texts are
    never truncated, and one with too few words for a shingle becomes a single shingle. Null and blank texts have no
    shingles and match nothing. A row with a null id matches nothing, has a null component and is kept. Duplicate
    rows are preserved, and empty input gives empty output. Only `doc_id` and `text` are read.
    """

    def compute_sketches(texts: pa.Array) -> tuple[list, list, pa.Array]:
        shingle_sets = compute_shingle_sets(texts, similarity.words)
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        return (
            list(map(len, shingle_sets)),
            digests,
            _sets_to_list_array(
                [shingles[: similarity.sketch_size] for shingles in shingle_sets]
            ),
        )

    texts_df = docs.select("doc_id", "text")
    with temporary_folder(docs.sparkSession, "near-duplicates") as work_dir:
        sketch_schema = "n_shingles bigint, digest binary, sketch array<bigint>"
        sketches = stored(
            with_arrow_columns(
                texts_df, text_or_empty("text"), sketch_schema, compute_sketches
            ).drop("text"),
            work_dir,
        )
        is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        by_digest = sketches.where(is_matchable).groupBy("digest")
        representatives = stored(
            by_digest.agg(
                F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")
            ),
            work_dir,
        )

        groups = connected_components(
            _find_candidate_edges(representatives.drop("digest"), similarity, work_dir),
            work_dir,
        )
        members = groups.toDF("doc_id", "group").union(
            groups.select("root", "root").distinct()
        )
        candidates = texts_df.join(
            broadcast_if_small(stored(members, work_dir)), "doc_id"
        ).distinct()
        sets_df = with_arrow_columns(
            candidates,
            text_or_empty("text"),
            "shingles array<bigint>",
            lambda texts: [
                _sets_to_list_array(compute_shingle_sets(texts, similarity.words))
            ],
        )
        sets_df = stored(
            sets_df.select(
                "group", "doc_id", "shingles", F.size("shingles").alias("size")
            ),
            work_dir,
        )
        edges = find_exact_edges(
            sets_df.where("size > 0"),
            similarity.percent,
            similarity.block_shingles,
            work_dir,
        )

        clusters = representatives.select("digest", "node").join(
            connected_components(edges, work_dir), "node", "left"
        )
        component_id = F.when(is_matchable, F.coalesce("root", "node")).otherwise(
            F.col("doc_id")
        )
        clustered_docs = (
            sketches.drop("sketch")
            .join(clusters, "digest", "left")
            .withColumn("component_id", component_id)
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return stored(
            clustered_docs.select(
                "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, with all columns, deduplicated by non-null `doc_id`."""
    by_id = (
        cluster_near_duplicates(docs, similarity)
        .where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    by_id = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    flagged_ids = stored(by_id.where("NOT kept OR rows > 1"))
    result = docs.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )

    duplicate_ids = flagged_ids.where("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicates_by_id = docs.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        result = result.unionByName(
            duplicates_by_id.agg(F.max_by(F.struct("*"), "text").alias("row")).select(
                "row.*"
            )
        )
    return result.select(*map(quoted, docs.columns))


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `shingle_size`-word shingles."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded_words = (
        tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded_words.dictionary.to_pylist()), np.uint64
    )
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )

    # Zero-pad each text so that one with too few words still produces a single shingle.
    starts = sizes_to_offsets(word_counts + shingle_size)
    word_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    word_hashes[concat_ranges(starts[:-1], word_counts)] = vocab_hashes[
        encoded_words.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes ^= hashes >> 32
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = hashes.view(np.int64)
    return [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(starts, shingle_counts, strict=False)
    ]


def _find_candidate_edges(
    sketches: DataFrame, similarity: SimilarityConfig, work_dir: str
) -> DataFrame:
    """Return edges `a`, `b` connecting all sketches with high enough estimated similarity, with possible false positives."""
    k = similarity.sketch_size
    min_shared = similarity.min_shared
    postings = stored(
        _build_prefix_postings(sketches, min_shared / k, work_dir), work_dir
    )
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("node").alias("head")
    )
    shared_postings = postings.join(
        stored(list_stats.where("length > 1"), work_dir), "value"
    )
    is_short = F.col("length") <= similarity.short_list

    short_lists = (
        shared_postings.where(is_short)
        .groupBy("value")
        .agg(F.array_sort(F.collect_set("node")).alias("nodes"))
    )
    candidate_pairs = (
        short_lists.select("nodes", F.posexplode("nodes").alias("earlier", "b"))
        .select(F.explode(F.slice("nodes", 1, F.col("earlier"))).alias("a"), "b")
        .distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
    )
    union_sketch = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, k)
    shared_values = F.array_intersect(
        F.array_intersect("sketch_a", "sketch_b"), union_sketch
    )
    similar_pairs = candidate_pairs.where(
        F.size(shared_values) * k >= F.size(union_sketch) * min_shared
    )
    return similar_pairs.select("a", "b").union(
        shared_postings.where(~is_short).select("head", "node")
    )


def _build_prefix_postings(
    sketches: DataFrame, min_overlap_ratio: float, work_dir: str
) -> DataFrame:
    """Return `node`, `value` postings for the shortest rarest-first prefix that any similar sketch must overlap.

    Under any global ordering, sets that share m values overlap within the first size - m + 1 values of each.
    Values unique to one sketch sort first and need no posting list.
    """
    values = sketches.select(
        "node", F.size("sketch").alias("size"), F.explode("sketch").alias("value")
    )
    frequencies = stored(values.groupBy("value").count().where("count > 1"), work_dir)
    by_sketch = values.join(frequencies, "value").groupBy("node", "size")
    sorted_values = by_sketch.agg(
        F.sort_array(F.collect_set(F.struct("count", "value"))).alias("shared")
    )
    prefix_length = (
        F.size("shared")
        - F.ceil(F.col("size") * min_overlap_ratio - 1e-9).cast("int")
        + 1
    )
    return sorted_values.where(prefix_length > 0).select(
        "node", F.explode(F.slice("shared.value", 1, prefix_length)).alias("value")
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))
