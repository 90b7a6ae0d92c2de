"""Exact k-nearest-neighbour search by cosine similarity, as a block join of queries against the corpus.

Within a tile, dot products of int8 codes estimate each cosine up to a known quantisation error. A pair is a candidate
if its upper bound reaches the query's k-th best lower bound. Candidates are rescored in double precision, and heaps
merge the top k across tiles. No true neighbour can be pruned, so recall is 1.

The corpus is shuffled once and materialised. Query blocks are then broadcast to it, and each task emits only its
top k per query. Computation therefore scales with queries times corpus size, but shuffle volume does not.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import map_partitions_to_rows, iter_rows
from creditloom.llm.staging import stored
from creditloom.session import new_scratch_dir
from creditloom.sources.files import temporary_folder

_MAX_PRODUCTS_PER_TILE = 1 << 21
_TASKS_PER_CORE = 4
# Allows for single-precision rounding error when computing the bounds themselves.
_ROUNDING_TOLERANCE = 1e-5
_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 5, block_values: int = 1 << 21
) -> DataFrame:
    """Return each query's `k` nearest `corpus` rows as `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Only `vec_id` and `embedding` are read from either input. A query block holds about `block_values` vector
    elements, which bounds the broadcast size. A query never matches its own id, and ties go to the smaller id.

    Null ids are ignored, as are vectors that are null, empty, all zero or contain a null or non-finite value. Only
    vectors of the same dimension are compared. Duplicate ids are resolved by keeping the smallest vector.
    A query with fewer than `k` candidates returns all of them, and empty input gives empty output.
    """
    spark = corpus.sparkSession
    output_dir = new_scratch_dir(corpus.sparkSession, "neighbours")
    with temporary_folder(spark, "vectors") as work_dir:
        queries, corpus = stored(_select_valid_vectors(queries), work_dir), stored(
            _select_valid_vectors(corpus), work_dir
        )
        corpus = corpus.coalesce(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        n_blocks = max(
            1,
            math.ceil(
                (queries.agg(F.sum(F.size("vector"))).first()[0] or 0) / block_values
            ),
        )
        for block_index in range(n_blocks):
            block = spark.sparkContext.broadcast(
                queries.where(
                    F.pmod(F.xxhash64("id"), n_blocks) == block_index
                ).toArrow()
            )
            local_top_k = map_partitions_to_rows(
                corpus,
                "query_id bigint, vec_id bigint, score double",
                partial(_search_partition, block, k),
            )
            by_query = local_top_k.repartition("query_id").sortWithinPartitions(
                "query_id"
            )
            map_partitions_to_rows(
                by_query, _NEIGHBOUR_SCHEMA, partial(_merge, k)
            ).write.mode("append").parquet(output_dir)
            block.destroy()
    return spark.read.schema(_NEIGHBOUR_SCHEMA).parquet(output_dir)


def quantise_int8(
    unit_vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's int8 codes, its dequantisation scale, and the L2 norm of its quantisation error."""
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return codes, scales.astype(np.float32), errors.astype(np.float32)


class _VectorBlock(NamedTuple):
    """Vectors of the same dimension, one per row, with their quantised form."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _group_by_dimension(table: pa.Table) -> dict[int, _VectorBlock]:
    """Build one block per dimension. Vectors are scaled by a power of two to avoid overflow without changing cosines."""
    dims = pc.list_value_length(table["vector"]).to_numpy()
    blocks = {}
    for dim in np.unique(dims).tolist():
        dim_rows = table.filter(dims == dim)
        vectors = (
            pc.list_flatten(dim_rows["vector"])
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        blocks[dim] = _VectorBlock(
            dim_rows["id"].to_numpy(),
            vectors,
            norms,
            *quantise_int8(vectors / norms[:, None]),
        )
    return blocks


def _search_partition(
    block: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Return the top `k` rows of a corpus partition for each query in the broadcast block."""
    queries_by_dim = _group_by_dimension(block.value)
    heaps = defaultdict(list)
    for batch in batches:
        for dim, corpus in _group_by_dimension(pa.table(batch)).items():
            queries_per_tile = max(1, _MAX_PRODUCTS_PER_TILE // len(corpus.ids))
            for start in range(
                0,
                len(queries_by_dim[dim].ids) if dim in queries_by_dim else 0,
                queries_per_tile,
            ):
                _search_tile(
                    _VectorBlock(
                        *(
                            field[start : start + queries_per_tile]
                            for field in queries_by_dim[dim]
                        )
                    ),
                    corpus,
                    k,
                    heaps,
                )
    return (
        (query_id, ~inverted_id, score)
        for query_id, heap in heaps.items()
        for score, inverted_id in heap
    )


def _search_tile(
    queries: _VectorBlock,
    corpus: _VectorBlock,
    k: int,
    heaps: dict[int, list[tuple[float, int]]],
) -> None:
    """Rescore a tile's candidates and push them onto the per-query min-heaps, which keep the worst neighbour on top."""
    # NumPy has no fast integer matmul, but floating-point arithmetic is exact for integers this small.
    exact_dtype = np.float32 if corpus.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = queries.codes.astype(exact_dtype) @ corpus.codes.T.astype(exact_dtype)
    estimates = products * queries.scales[:, None] * corpus.scales
    is_self_match = queries.ids[:, None] == corpus.ids
    estimates[is_self_match] = -np.inf
    error_bounds = queries.errors[:, None] * (1 + corpus.errors) + (
        corpus.errors + _ROUNDING_TOLERANCE
    )

    query_heaps = [heaps[query_id] for query_id in queries.ids.tolist()]
    thresholds = np.array(
        [heap[0][0] if len(heap) == k else -np.inf for heap in query_heaps]
    )
    if len(corpus.ids) >= k and np.isinf(thresholds).any():
        thresholds = np.maximum(
            thresholds, np.partition(estimates - error_bounds, -k, axis=1)[:, -k]
        )
    is_candidate = (estimates + error_bounds >= thresholds[:, None]) & ~is_self_match
    for query_index in np.flatnonzero(is_candidate.any(axis=1)):
        rows, heap = np.flatnonzero(is_candidate[query_index]), query_heaps[query_index]
        dots = (corpus.vectors[rows] * queries.vectors[query_index]).sum(axis=1)
        cosines = dots / (corpus.norms[rows] * queries.norms[query_index])
        inverted_ids = ~corpus.ids[rows]
        top_k = np.lexsort([inverted_ids, cosines])[-k:]
        for entry in zip(
            cosines[top_k].tolist(), inverted_ids[top_k].tolist(), strict=True
        ):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)


def _merge(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for query_id, rows in groupby(iter_rows(batches), key=lambda row: row[0]):
        nearest = heapq.nsmallest(k, rows, key=lambda row: (-row[2], row[1]))
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (_, vec_id, score) in enumerate(nearest, 1)
        )
