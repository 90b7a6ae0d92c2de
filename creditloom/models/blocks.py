"""Cache training rows as NumPy blocks for iterative learners that make many passes over the same data.

Each pass aggregates every partition into a few arrays of partial sums and combines them with a tree reduction, as
MLlib's learners do. Unless the sums are small, the final reduction also runs on an executor, so the amount of data
collected to the driver does not grow with the number of partitions.

This is the only module that uses the RDD API. With DataFrames, each of a hundred passes would replan the query and
convert every row to Arrow again, which costs more than the computation itself.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, repeat
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from creditloom.session import get_shared_dir

Block = dict[str, np.ndarray]
Sums = list[np.ndarray]
T = TypeVar("T")

# Limits on the count and total size of partial sums per reducer. Exceeding either adds a level to the reduction tree.
FAN_IN = 32
MAX_FAN_IN_BYTES = 256 * 2**20

# Partial sums up to this total size are collected directly to the driver, which saves a stage.
DRIVER_BYTES = 2**19

# Truncate the lineage after this many updates to bound recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 10


class CachedBlocks:
    """Context manager that packs a DataFrame into blocks, batch by batch, and caches them until exit.

    With `many_passes`, the blocks are also checkpointed, so neither a pass nor recovery from a lost executor
    carries the lineage of the source query. Otherwise they are cached compressed, because uncompressed doubles
    would take many times the space of the source files.
    """

    def __init__(
        self,
        df: DataFrame,
        pack_fn: Callable[[pa.RecordBatch], Iterable[Block]],
        many_passes: bool = True,
    ) -> None:
        get_shared_dir(df.sparkSession)
        packed = _pack_batches(
            df, pack_fn, _serialise_block if many_passes else _compress_block
        )
        self._blocks = (packed.map(pickle.loads) if many_passes else packed).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._is_compressed = not many_passes
        if many_passes:
            self._blocks.checkpoint()
        self._replaced: list[RDD[Block]] = []
        self._updates = 0

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def total(
        self,
        aggregate_fn: Callable[[Iterator[Block]], Sums],
        merge_ops: Sequence[np.ufunc] = (),
        finalise_fn: Callable[[Sums], T] = list,
    ) -> T:
        """Apply `aggregate_fn` to each partition in one pass and merge the arrays with `merge_ops` (default: addition).

        Return `finalise_fn` of the merged arrays. It runs at the final reducer to avoid transferring large sums again.
        """
        partial_sums = self._readable().mapPartitionsWithIndex(
            lambda index, blocks: [(index, aggregate_fn(blocks))]
        )
        result = _reduce_partial_sums(
            partial_sums, aggregate_fn(iter(())), merge_ops, finalise_fn
        )
        self._release_replaced()
        return result

    def update(self, transform_fn: Callable[[Block], Block]) -> None:
        """Lazily transform every block. The next pass materialises the new blocks and unpersists the old ones."""
        self._replaced.append(self._blocks)
        self._blocks = (
            self._readable()
            .map(transform_fn)
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )
        self._is_compressed = False
        self._updates += 1
        if self._updates % CHECKPOINT_INTERVAL == 0:
            self._blocks.checkpoint()

    def close(self) -> None:
        """Unpersist all cached blocks."""
        self._release_replaced()
        self._blocks.unpersist()

    def _readable(self) -> RDD[Block]:
        return (
            self._blocks.map(_decompress_block) if self._is_compressed else self._blocks
        )

    def _release_replaced(self) -> None:
        while self._replaced:
            self._replaced.pop().unpersist()


def coalesce_blocks(
    blocks: Iterable[Block], n_rows: int, group_key: str | None = None
) -> Iterator[Block]:
    """Merge a task's blocks into blocks of about `n_rows` rows to amortise fixed per-block overhead.

    Arrays are concatenated along the first axis. The `group_key` entry is a scalar, and blocks with different
    values for it are never merged.
    """

    def flush_buffer(buffer: list[Block]) -> Block:
        block = {
            name: np.concatenate([part[name] for part in buffer])
            for name in buffer[0]
            if name != group_key
        }
        block = buffer[0] | block
        buffer.clear()
        return block

    buffers: dict[int, list[Block]] = defaultdict(list)
    for block in blocks:
        buffer = buffers[int(block[group_key]) if group_key else 0]
        buffer.append(block)
        if sum(len(part["label"]) for part in buffer) >= n_rows:
            yield flush_buffer(buffer)
    yield from map(flush_buffer, filter(None, buffers.values()))


def _pack_batches(
    df: DataFrame,
    pack_fn: Callable[[pa.RecordBatch], Iterable[Block]],
    serialise_fn: Callable[[Block], bytes],
) -> RDD[bytes]:
    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for block in pack_fn(batch):
                yield pa.record_batch({"block": [serialise_fn(block)]})

    return df.mapInArrow(serialise_batches, "block binary").rdd.map(
        lambda row: bytes(row.block)
    )


def _serialise_block(block: Block) -> bytes:
    return pickle.dumps(block, pickle.HIGHEST_PROTOCOL)


def _compress_block(block: Block) -> bytes:
    """Pickle and compress a block, prefixing it with its uncompressed length as an 8-byte header."""
    pickled = _serialise_block(block)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _decompress_block(stored: bytes) -> Block:
    return pickle.loads(
        pa.decompress(
            memoryview(stored)[8:], int.from_bytes(stored[:8]), "zstd", asbytes=True
        )
    )


def _reduce_partial_sums(
    partial_sums: RDD[tuple[int, Sums]],
    zeros: Sums,
    merge_ops: Sequence[np.ufunc],
    finalise_fn: Callable[[Sums], T],
) -> T:
    """Tree-reduce the partial sums in partition index order, so floating-point rounding is deterministic."""

    def merge_sums(left: Sums, right: Sums) -> Sums:
        return [
            op(a, b)
            for a, b, op in zip(
                left, right, chain(merge_ops, repeat(np.add)), strict=False
            )
        ]

    def merge_in_order(
        index: int, indexed_sums: Iterable[tuple[int, Sums]]
    ) -> list[tuple[int, Sums]]:
        return [
            (
                index,
                reduce(
                    merge_sums,
                    (sums for _, sums in sorted(indexed_sums, key=itemgetter(0))),
                ),
            )
        ]

    n_bytes = max(1, sum(array.nbytes for array in zeros))
    n_partitions = partial_sums.getNumPartitions()
    if not n_partitions:
        return finalise_fn(zeros)
    fan_in = max(2, min(FAN_IN, MAX_FAN_IN_BYTES // n_bytes))
    while n_partitions > fan_in or (
        n_partitions > 1 and n_partitions * n_bytes > DRIVER_BYTES
    ):
        n_partitions = math.ceil(n_partitions / fan_in)
        repartitioned = partial_sums.partitionBy(
            n_partitions, lambda index: index // fan_in
        )
        partial_sums = repartitioned.mapPartitionsWithIndex(merge_in_order)
    if n_partitions == 1:
        partial_sums = partial_sums.mapValues(finalise_fn)
    collected = partial_sums.collect()
    # Shuffle files from every pass would otherwise accumulate until the driver runs garbage collection.
    partial_sums.cleanShuffleDependencies()
    return (
        collected[0][1]
        if n_partitions == 1
        else finalise_fn(merge_in_order(0, collected)[0][1])
    )
