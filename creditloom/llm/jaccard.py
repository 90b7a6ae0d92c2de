"""Exact Jaccard similarity edges within candidate groups, without materialising all pairs of a group.

Each group is partitioned into blocks, and each pair of blocks forms a tile. A matrix product computes all
intersection sizes in a tile, and the task emits only a spanning forest of the edges. Most groups fit in one tile.
Larger groups are first pruned in linear time: sets with too many unique shingles are dropped, and "settled" sets,
which match the group's pivot (its most representative set), are not compared with each other. Neither are "weak"
sets, which share too few shingles for any two of them to match, such as pages generated from one template.

Groups that are still too large are split on further shingles, as long as that shuffles fewer sets than tiling would.
Two matching sets share one of their rarest few shingles, then one of the next few, and so on (prefix filtering:
Chaudhuri et al., 2006). Each set is assigned to one subgroup per such shingle, so no edge is lost.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.constants import constant_array
from creditloom.llm.arrays import flatten_lists
from creditloom.llm.components import find_local_roots
from creditloom.llm.staging import broadcast_if_small, stored

# Approximate cap on sets per block, however small the sets are. This bounds the size of a tile's matrix.
_MAX_SETS_PER_BLOCK = 1024
_MAX_MATRIX_CELLS = 1 << 21
# Skip splitting a group if tiling replicates each set at most this many times.
_LOW_REPLICATION_FACTOR = 3

# Inclusive range of kinds that each kind is compared with: 0 = unsettled and weak, 1 = unsettled, 2 = settled,
# 3 = settled and weak.
_PARTNER_KIND_RANGES = ((1, 2), (0, 3), (0, 1), (1, 1))


def find_exact_edges(
    sets_df: DataFrame, percent: int, block_shingles: int, work_dir: str
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all in-group pairs at least `percent` similar.

    `sets_df` has `group`, `doc_id`, distinct `shingles` and their `size`. Intermediate tables go in `work_dir`.
    """
    load = F.greatest(F.col("size") / block_shingles, F.lit(1 / _MAX_SETS_PER_BLOCK))
    large_groups = stored(
        sets_df.groupBy("group")
        .agg(F.sum(load).alias("load"))
        .where("load > 1")
        .select("group"),
        work_dir,
    )
    single_block_cols = {"block": F.lit(0), "low": F.lit(0), "high": F.lit(0)}
    if large_groups.isEmpty():
        return _tile_links(sets_df.withColumns(single_block_cols), percent)

    large_groups = broadcast_if_small(large_groups)
    large_group_sets = sets_df.join(large_groups, "group", "left_semi")
    shared_shingles = _find_shared_shingles(large_group_sets, work_dir)
    large_group_sets = stored(
        _with_pivot_edges(large_group_sets, shared_shingles, percent, work_dir),
        work_dir,
    )
    is_settled = F.col("settled")
    is_weak = F.col("weak")
    kind = (
        F.when(~is_settled & is_weak, 0)
        .when(~is_settled, 1)
        .when(~is_weak, 2)
        .otherwise(3)
    )
    members = _split_groups(
        large_group_sets.withColumns({"kind": kind, "load": load}),
        shared_shingles,
        percent,
        work_dir,
    )

    tiles = sets_df.join(large_groups, "group", "left_anti").withColumns(
        single_block_cols | {"group": F.xxhash64("group")}
    )
    tiles = tiles.unionByName(_replicate_to_tiles(members).select(*tiles.columns))
    return _tile_links(tiles, percent).union(
        large_group_sets.where("settled").select("doc_id", "pivot")
    )


def _find_shared_shingles(sets_df: DataFrame, work_dir: str) -> DataFrame:
    """Return one row per set and shingle, for shingles that occur in more than one set of the group.

    `count` is the number of sets that contain the shingle, and `holders` is a hash of their ids.
    """
    exploded = sets_df.select(
        "group", "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    aggregates = F.count("*").alias("count"), F.bit_xor(F.xxhash64("doc_id")).alias(
        "holders"
    )
    frequencies = stored(
        exploded.groupBy("group", "shingle").agg(*aggregates).where("count > 1"),
        work_dir,
    )
    return exploded.join(frequencies, ["group", "shingle"])


def _with_pivot_edges(
    sets_df: DataFrame, shared_shingles: DataFrame, percent: int, work_dir: str
) -> DataFrame:
    """Drop sets that cannot match any other, then add the group's `pivot` and a `settled` flag for sets matching it.

    An intersection is at most either set's `shared` count, and a union includes all of the other set's unique
    shingles. A set is `weak` if those bounds rule out a match with a set that has the same counts. `spare` is the
    maximum number of its shingles that can be missing from a matching set, even the smallest possible one.
    """
    by_set = shared_shingles.groupBy("group", "doc_id", "size")
    overlap_stats = by_set.agg(
        F.count("*").alias("shared"),
        (F.sum("count") / F.col("size")).alias("typicality"),
    )
    overlap_stats = stored(
        overlap_stats.where(100 * F.col("shared") >= percent * F.col("size")), work_dir
    )
    candidates = sets_df.join(overlap_stats, ["group", "doc_id", "size"])

    most_typical = F.max(F.struct("typicality", "doc_id", "shingles"))
    shared = F.col("shared")
    size = F.col("size").cast("bigint")
    min_aggregates = F.min(size - shared).alias("least_own"), F.min(size).alias(
        "least_size"
    )
    pivots = candidates.groupBy("group").agg(most_typical.alias("top"), *min_aggregates)
    pivots = pivots.selectExpr(
        "* EXCEPT (top)", "top.doc_id AS pivot", "top.shingles AS pivot_shingles"
    )
    matchable = candidates.join(stored(pivots, work_dir), "group").where(
        100 * shared >= percent * (size + F.col("least_own"))
    )
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "bigint"
    )
    is_settled = (100 + percent) * intersection_size >= percent * (
        size + F.size("pivot_shingles")
    )
    is_weak = (100 + percent) * shared < 2 * percent * size
    min_match_size_sql = f"greatest(least_size, {percent}L * size div 100)"
    max_missing = F.expr(
        f"(100L * size - {percent} * {min_match_size_sql}) div {100 + percent} AS spare"
    )
    return matchable.select(
        *sets_df.columns,
        "pivot",
        is_settled.alias("settled"),
        is_weak.alias("weak"),
        max_missing,
    )


def _split_groups(
    sets_df: DataFrame, shared_shingles: DataFrame, percent: int, work_dir: str
) -> DataFrame:
    """Split groups while that lowers the tiling cost, and return the sets with their group's block `starts`.

    Only ids are shuffled during splitting, and the shingles are joined back at the end. With shingles sorted rarest
    first, the next one that a set shares with a match in its group lies between positions `first` and `last`.
    """
    sets_df = sets_df.withColumn("group", F.xxhash64("group"))
    members = sets_df.selectExpr(
        "group", "doc_id", "kind", "load", "0 AS first", "spare AS last"
    )
    tilings = stored(_plan_tilings(members), work_dir)
    is_costly = F.col("cost") > _LOW_REPLICATION_FACTOR * F.col("total_load")
    if tilings.where(is_costly).isEmpty():
        return sets_df.join(tilings, "group")

    costly_groups = tilings.where(is_costly).select(F.col("group").alias("costly"))
    runs = stored(
        _runs(
            shared_shingles.join(
                costly_groups, F.xxhash64("group") == F.col("costly"), "semi"
            )
        ),
        work_dir,
    )
    final_dfs = []
    while True:
        costly_members = members.join(
            tilings.where(is_costly), "group", "semi"
        ).withColumnRenamed("group", "parent")
        subgroups = costly_members.join(runs, "doc_id").where(
            "place BETWEEN first AND last"
        )
        subgroup_exprs = (
            "xxhash64(parent, holders) AS group",
            "place + length AS first",
            "last + length AS last",
        )
        subgroups = stored(
            subgroups.selectExpr("parent", "doc_id", "kind", "load", *subgroup_exprs),
            work_dir,
        )
        subgroup_tilings = _plan_tilings(subgroups, "parent")
        split_costs = subgroup_tilings.groupBy(F.col("parent").alias("group")).agg(
            F.sum("cost").alias("split_cost")
        )
        cost_comparison = tilings.where(is_costly).join(split_costs, "group", "left")
        groups_to_split = stored(
            cost_comparison.where("coalesce(split_cost, 0) < 0.9 * cost").select(
                "group"
            ),
            work_dir,
        )
        final_dfs.append(
            members.join(
                tilings.join(groups_to_split, "group", "anti"), "group"
            ).select("group", "doc_id", "starts")
        )
        members = subgroups.drop("parent")
        tilings = stored(
            subgroup_tilings.join(groups_to_split.toDF("parent"), "parent").drop(
                "parent"
            ),
            work_dir,
        )
        if tilings.where(is_costly).isEmpty():
            final_dfs.append(
                members.join(tilings, "group").select("group", "doc_id", "starts")
            )
            return reduce(DataFrame.union, final_dfs).join(
                sets_df.drop("group"), "doc_id"
            )


def _runs(shared_shingles: DataFrame) -> DataFrame:
    """Run-length encode each set's shingles by `holders`, rarest first, giving each run's `place` and `length`.

    Each set ends with an empty sentinel run, which groups sets that are similar enough without further overlap.
    """
    runs = shared_shingles.groupBy("doc_id", "size", "count", "holders").agg(
        F.count("*").alias("length")
    )
    descending_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("count"), F.desc("holders")
    )
    positioned_runs = runs.withColumn(
        "place", F.col("size") - F.sum("length").over(descending_window)
    )
    sentinel_runs = positioned_runs.where("place + length = size").selectExpr(
        "doc_id", "0L", "size", "0L"
    )
    return positioned_runs.select("doc_id", "holders", "place", "length").union(
        sentinel_runs
    )


def _plan_tilings(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each kind's block `starts` and the shuffle `cost` in blocks, for each group that needs a tile."""
    loads = [
        F.sum(F.when(F.col("kind") == kind, F.col("load")).otherwise(0))
        for kind in range(len(_PARTNER_KIND_RANGES))
    ]
    starts = list(
        accumulate((F.ceil(load).cast("int") for load in loads), initial=F.lit(0))
    )
    cost = sum(
        load * (starts[last + 1] - starts[first])
        for load, (first, last) in zip(loads, _PARTNER_KIND_RANGES, strict=True)
    )
    total_load = F.sum("load")
    group_stats = members.groupBy("group", *extra_keys).agg(
        total_load.alias("total_load"),
        F.when(total_load > 1, F.array(*starts)).alias("starts"),
        F.when(total_load > 1, cost).when(cost > 0, total_load).alias("cost"),
        F.count("*").alias("members"),
    )
    return group_stats.where("cost > 0 AND members > 1")


def _replicate_to_tiles(sets_df: DataFrame) -> DataFrame:
    """Assign each set to a `block` and replicate it to that block's tiles. A group with null `starts` is one block.

    In all other groups, no tile pairs two blocks of settled sets or two blocks of weak sets.
    """
    starts, kind = F.col("starts"), F.col("kind")
    partner_range = constant_array(_PARTNER_KIND_RANGES, "array<int>")[kind]
    block = starts[kind] + F.pmod(F.hash("doc_id"), starts[kind + 1] - starts[kind])
    first = F.zeroifnull(starts[partner_range[0]])
    last = F.zeroifnull(starts[partner_range[1] + 1] - 1)
    assigned = sets_df.withColumn("block", F.zeroifnull(block))
    assigned = assigned.withColumn(
        "other", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    return assigned.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    id_type = tiles.schema["doc_id"].dataType.simpleString()
    by_tile = tiles.groupBy("group", "low", "high")
    return by_tile.applyInArrow(
        lambda tile: _build_spanning_forest(tile, percent), f"a {id_type}, b {id_type}"
    )


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each non-root document to the smallest id in its connected component within the tile."""
    tile = tile.sort_by("doc_id")
    shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == tile["low"][0].as_py())
    right = np.flatnonzero(blocks == tile["high"][0].as_py())

    intersections = _count_intersections(shingles, sizes, left, right)
    a, b = np.nonzero(
        (100 + percent) * intersections >= percent * (sizes[left, None] + sizes[right])
    )
    roots = find_local_roots(len(tile), left[a], right[b])
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "a": tile["doc_id"].take(non_roots),
            "b": tile["doc_id"].take(roots[non_roots]),
        }
    )


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each `left` set shares with each `right` set other than itself, via binary matrix products."""
    order = np.argsort(shingles)
    is_repeat = np.concatenate(
        [[False], shingles[order[1:]] == shingles[order[:-1]], [False]]
    )
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersections = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    chunk_width = max(1, min(n_columns, _MAX_MATRIX_CELLS // len(sizes)))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros((len(sizes), chunk_width), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        intersections += (matrix[left] @ matrix[right].T).astype(np.int64)
    return intersections
