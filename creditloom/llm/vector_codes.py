"""Compress vectors with product quantisation (Jégou et al., 2011), trained by incremental k-means (Lloyd) iterations.

Each subvector stores its assigned centroid and the exact distance to it. After a codebook update, distances to
unchanged centroids stay the same, so none of them can be closer than an assigned centroid that is also unchanged.
Those subvectors are compared only with the centroids that moved; the rest search their full codebook again.

All arithmetic is on integers, so results match standard Lloyd iterations for any file layout. Vectors are never
shuffled: each iteration maps over a materialised table and replaces it, and only per-centroid sums are shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arrays import to_matrix
from creditloom.functions.cleaning import quoted
from creditloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    limit_arrow_batch_size,
    with_arrow_columns,
)
from creditloom.llm.staging import stored
from creditloom.sources.files import temporary_folder

_MAX_DISTANCES_PER_BATCH = 1 << 18

_NEAREST_SQL = """
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
    FROM cells JOIN {books} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""
_KMEANS_UPDATE_SQL = f"""
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, any_value(y)) AS y
    FROM ({_NEAREST_SQL}) JOIN cells USING (vec_id, part) RIGHT JOIN {{books}} USING (part, entry, place) GROUP BY ALL
"""
# Standard Lloyd iterations with the default config. Assumes all vectors have the same length, divisible by 16.
VECTOR_CODES_SQL = f"""
WITH kept AS (FROM embeddings WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
numbers AS (
    SELECT vec_id, len(embedding) // 16 AS width, generate_subscripts(embedding, 1) - 1 AS place, unnest(embedding) AS x
    FROM kept
),
cells AS (SELECT vec_id, place // width AS part, place, floor(256 * x::DOUBLE)::BIGINT AS x FROM numbers),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM kept QUALIFY entry < 64),
seeded AS (SELECT part, entry, place, x AS y FROM cells JOIN seeds USING (vec_id)),
moved_once AS ({_KMEANS_UPDATE_SQL.format(books="seeded")}),
moved_twice AS ({_KMEANS_UPDATE_SQL.format(books="moved_once")}),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({_NEAREST_SQL.format(books="moved_twice")}) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM moved_twice) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""


@dataclass(frozen=True)
class QuantiserConfig:
    """Product quantisation settings.

    Vectors are split into `parts` subvectors, each encoded as one of `entries` centroids (at most 256).
    A component x is converted to the integer floor(`scale` * x).
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if not (self.parts > 0 and 0 < self.entries <= 256):
            raise ValueError("a code has at least one part, and a byte for each")


class Assignment(NamedTuple):
    """The nearest centroid's index and squared distance, for each vector and subspace."""

    indexes: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids (`entries`), indexed by subspace, centroid and dimension, and their `scale` factor.

    Dimensions beyond the vector `length` are zero padding in the last subspaces.
    """

    entries: np.ndarray
    scale: int
    length: int | None = None

    def digest(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals, which identifies this codebook version."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def assign(self, vectors: np.ndarray) -> Assignment:
        """Assign integer vectors to their nearest centroids by exhaustive search."""
        initial = Assignment(*np.zeros((2, len(vectors), len(self.entries)), np.int64))
        return self.reassign(vectors, initial, np.ones(self.entries.shape[:2], bool))

    def reassign(
        self, vectors: np.ndarray, previous: Assignment, has_moved: np.ndarray
    ) -> Assignment:
        """Update the `previous` assignment, given which centroids have moved since. Ties go to the lower index."""
        indexes = previous.indexes.astype(np.int64)
        distances = previous.distances.copy()
        subvectors = vectors.reshape(len(vectors), len(self.entries), -1)
        for subspace, (codebook, moved) in enumerate(
            zip(self.entries, has_moved, strict=True)
        ):
            index = indexes[:, subspace]
            distance = distances[:, subspace]
            active = np.flatnonzero(moved)
            if not len(active):
                continue
            stale = np.flatnonzero(moved[index])
            stable = np.flatnonzero(~moved[index])
            index[stale], distance[stale] = _nearest(
                subvectors[stale, subspace], codebook
            )
            candidate, new_distance = _nearest(
                subvectors[stable, subspace], codebook[active]
            )
            is_better = (new_distance < distance[stable]) | (
                new_distance == distance[stable]
            ) & (active[candidate] < index[stable])
            index[stable[is_better]], distance[stable[is_better]] = (
                active[candidate[is_better]],
                new_distance[is_better],
            )
        return Assignment(indexes, distances)


def compress(
    df: DataFrame, config: QuantiserConfig = QuantiserConfig()
) -> tuple[DataFrame, Codebooks]:
    """Replace `embedding` with its `code` (one byte per subvector) and squared `error`, and also return the codebooks.

    Centroids are initialised from the rows with the smallest `vec_id`, so a small table gives smaller codebooks. Rows
    with the same id are ordered by vector, and null ids sort last. Each iteration moves a centroid to the floored mean
    of its subvectors; unused centroids are unchanged. Ties go to the lower index. Duplicate rows all count towards
    training and are all encoded.

    Vectors that are null, empty, or contain a null or non-finite value are dropped. Vectors are zero-padded to a
    multiple of `parts`. A vector that differs from the most common length, or has a value large enough to overflow
    64-bit distances, is excluded from training and keeps its row with null `code` and `error`. An error that overflows
    64 bits is also null. With no training data, the codebooks are empty. Existing columns with the output names are
    overwritten, and all others are preserved.
    """
    passthrough_cols = [
        quoted(name)
        for name in df.columns
        if name.lower() not in ("embedding", "code", "error")
    ]
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_df = df.where(is_finite & (F.size("embedding") > 0))
    row_length = _encodable_length(config)
    length_counts = valid_df.groupBy(row_length.alias("length")).count()
    lengths = [
        row.length
        for row in length_counts.sort(
            F.col("length") == 0, F.desc("count"), "length"
        ).take(2)
    ]
    unencoded_exprs = *passthrough_cols, "binary(NULL) AS code", "bigint(NULL) AS error"
    if not any(lengths):
        return valid_df.selectExpr(*unencoded_exprs), Codebooks(
            np.zeros((config.parts, 0, 0), np.int64), config.scale
        )

    length, *other_lengths = lengths
    scaled = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * config.scale)
    )
    padded = F.concat(
        scaled, F.array_repeat(F.lit(0).cast("bigint"), -length % config.parts)
    )
    train_df = valid_df.where(row_length == length).select(
        F.struct(*passthrough_cols).alias("row"), padded.alias("vector")
    )
    encoded_df, books = _train_and_encode(train_df, config, length)
    return (
        encoded_df.union(
            valid_df.where(row_length != length).selectExpr(*unencoded_exprs)
        )
        if other_lengths
        else encoded_df
    ), books


def decode_vectors(encoded_df: DataFrame, books: Codebooks) -> DataFrame:
    """Add the `embedding` reconstructed from `code`, or null if the code is invalid for these codebooks."""
    n_subspaces, n_centroids, _ = books.entries.shape

    def decode_batch(codes: pa.Array) -> list[list]:
        def decode(code: bytes) -> np.ndarray | None:
            if len(code) != n_subspaces or max(code) >= n_centroids:
                return None
            return (
                books.entries[range(n_subspaces), list(code)].ravel()[: books.length]
                + 0.5
            ) / books.scale

        return [list(map(decode, codes.to_pylist()))]

    return with_arrow_columns(
        encoded_df,
        F.coalesce("code", F.lit(b"")),
        "embedding array<double>",
        decode_batch,
    )


def _encodable_length(config: QuantiserConfig) -> Column:
    """Return the vector length, or 0 if its values are large enough for a squared distance to reach 2 ** 63."""
    length = F.size("embedding")
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    max_distance = (
        2
        * (max_abs.cast("double") * config.scale + 1)
        * F.sqrt(F.ceil(length / config.parts))
    )
    return F.when(max_distance < 2**31.5, length).otherwise(0)


def _train_and_encode(
    rows: DataFrame, config: QuantiserConfig, length: int
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks and encode `rows`, which hold an integer `vector` and a `row` struct of passthrough columns."""
    seeds = (
        rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        .limit(config.entries)
        .select("vector")
        .collect()
    )
    centroids = np.reshape(seeds, (len(seeds), config.parts, -1)).swapaxes(0, 1).copy()
    books = Codebooks(centroids, config.scale, length)

    limit_arrow_batch_size(rows)
    rows = _assign_codes(rows, books, None)
    with ExitStack() as stack:
        for _ in range(config.rounds):
            with stack.pop_all():
                rows = stored(
                    rows,
                    stack.enter_context(
                        temporary_folder(rows.sparkSession, "vector-codes")
                    ),
                )
            previous_books, books = books, _updated(rows, books)
            has_moved = (books.entries != previous_books.entries).any(axis=2)
            if not has_moved.any():
                break
            rows = _assign_codes(rows, books, has_moved)
        error = F.aggregate("distances", F.lit(0).cast("bigint"), F.try_add).alias(
            "error"
        )
        return stored(rows.select("row.*", "code", error)), books


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each subvector's nearest centroid. Ties go to the lower index."""
    indexes, distances = np.empty((2, len(parts)), np.int64)
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(entries))
    for start in range(0, len(parts), batch_size):
        batch = slice(start, start + batch_size)
        partial_distances = (
            np.square(entries).sum(axis=1) - 2 * parts[batch] @ entries.T
        )
        indexes[batch] = partial_distances.argmin(axis=1)
        distances[batch] = partial_distances.min(axis=1) + np.square(parts[batch]).sum(
            axis=1
        )
    return indexes, distances


def _assign_codes(
    rows: DataFrame, books: Codebooks, has_moved: np.ndarray | None
) -> DataFrame:
    """Compute `code` and `distances` with `books`, updating existing values incrementally if `has_moved` is given."""

    def assign(vectors: pa.Array, *previous_cols: pa.Array) -> pa.Array:
        if has_moved is None:
            assignment = books.assign(to_matrix(vectors))
        else:
            previous = Assignment(
                _codes_to_indexes(previous_cols[0]), to_matrix(previous_cols[1])
            )
            assignment = books.reassign(to_matrix(vectors), previous, has_moved)
        offsets = np.arange(len(vectors) + 1) * len(books.entries)
        columns = to_binary_array(
            assignment.indexes.astype(np.uint8).ravel(), offsets
        ), to_list_array(assignment.distances.ravel(), offsets)
        return pa.StructArray.from_arrays(columns, ["code", "distances"])

    input_cols = ["vector"] if has_moved is None else ["vector", "code", "distances"]
    assignment_col = F.arrow_udf(assign, "code binary, distances array<bigint>")(
        *input_cols
    )
    return rows.select("row", "vector", assignment_col.alias("found")).select(
        "row", "vector", "found.*"
    )


def _updated(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Return the codebooks after one k-means update. Tasks pre-aggregate, so large clusters do not cause skew."""
    shape = books.entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, math.prod(shape)), np.int64)
        for batch in filter(len, batches):
            centroid_ids = _codes_to_indexes(batch["code"]) + shape[1] * np.arange(
                shape[0]
            )
            flat_indexes = (
                centroid_ids[..., None] * shape[2] + np.arange(shape[2])
            ).ravel()
            np.add.at(sums, flat_indexes, to_matrix(batch["vector"]).ravel())
            counts += np.bincount(flat_indexes, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": used, "total": sums[used], "parts": counts[used]}
        )

    partial_sums = rows.select("vector", "code").mapInArrow(
        sum_partition, "cell bigint, total bigint, parts bigint"
    )
    sums = partial_sums.groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(38, 0)")), F.sum("parts")
    )
    centroids = books.entries.copy()
    for flat_index, total, count in sums.collect():
        centroids.flat[flat_index] = int(total) // count
    return replace(books, entries=centroids)


def _codes_to_indexes(codes: pa.Array) -> np.ndarray:
    return flatten_bytes(codes)[0].reshape(len(codes), -1)
