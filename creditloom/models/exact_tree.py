"""Exact greedy fitting of the first boosting tree: every value and category is considered at every node."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arrays import to_matrix
from creditloom.functions.cleaning import (
    typed_array_sql,
    filled_category,
    filled_number,
    number_literal,
    quoted,
    text_literal,
)
from creditloom.functions.constants import constant_array
from creditloom.models.blocks import Block, CachedBlocks
from creditloom.models.exact_search import (
    SplitCandidate,
    HistogramGrid,
    GridLimits,
    LevelHistograms,
    GradientFn,
    winner,
)
from creditloom.models.objective import Objective
from creditloom.operators.roles import ColumnRoles
from creditloom.operators.splits import select_best_splits
from creditloom.session import run_in_parallel, create_local_df, ensure_parallelism

# Every initial prediction is 0.5, so a row's gradient g is 0.5 - label and its hessian h is 0.25.
START, HESSIAN = 0.5, 0.25

# Approximate size limit for the histograms that a task returns for the widest level.
MAX_HISTOGRAM_BYTES = 32 * 2**20

TREE_SCHEMA = (
    "node_no int, n_rows bigint, n_positive bigint, node_value double, "
    "column_name string, category string, split_value double, gain double"
)


def fit_first_tree(
    df: DataFrame,
    roles: ColumnRoles,
    max_depth: int = 6,
    objective: Objective = Objective(),
    limits: GridLimits = GridLimits(),
) -> DataFrame:
    """Fit the tree level by level and return one row per node, with its row counts, value and split.

    Node n has children 2n and 2n + 1. Rows go right if they match the split's `category`, or their value is at
    least its `split_value`. Ties in gain go to the earliest column, then the lowest value.
    """
    bins_per_node = (
        MAX_HISTOGRAM_BYTES // np.dtype(complex).itemsize // 2 ** max(max_depth - 1, 0)
    )
    bin_budget = {
        "exact_cells": bins_per_node // 2,
        "buckets": max(1, bins_per_node // 4 // max(1, len(roles.numeric))),
    }
    grid = HistogramGrid.fit(
        df,
        roles.numeric,
        limits._replace(
            **{k: min(getattr(limits, k), n) for k, n in bin_budget.items()}
        ),
    )
    numeric_sql = (
        f"{typed_array_sql(map(filled_number, roles.numeric), 'DOUBLE')} AS numbers"
    )
    categorical_sql = (
        f"{typed_array_sql(map(filled_category, roles.categorical), 'STRING')} AS texts"
    )
    input_df = ensure_parallelism(df, roles.key)
    gradient_exprs = (f"{START}D - {quoted(roles.label)} AS g", f"{HESSIAN}D AS h")
    splits: dict[int, SplitCandidate] = {}
    with CachedBlocks(
        input_df.selectExpr(numeric_sql, categorical_sql, *gradient_exprs),
        partial(_build_blocks, grid),
        many_passes=False,
    ) as blocks:
        sums = {
            1: complex(
                *(
                    total or 0
                    for total in df.selectExpr(*gradient_exprs)
                    .agg(F.sum("g"), F.sum("h"))
                    .first()
                )
            )
        }
        level = [1]
        for _ in range(max_depth):
            level = [node for node in level if _is_splittable(sums[node], objective)]
            if not level:
                break
            # Scanning the categorical columns and the few numeric split columns reads far less than a full cached copy.
            node_sql = f"{_node_index_sql(splits, level, roles)} AS node"
            routed_df = input_df.selectExpr(
                categorical_sql, *gradient_exprs, node_sql
            ).where("node >= 0")
            gradient_fn = partial(
                _compute_node_gradients,
                _resolve_split_conditions(splits, roles, grid),
                level,
            )
            searches = {
                roles.numeric: partial(
                    _best_numeric_splits,
                    blocks,
                    gradient_fn,
                    len(level),
                    grid,
                    objective,
                ),
                roles.categorical: partial(
                    _best_categorical_splits,
                    routed_df,
                    [sums[node] for node in level],
                    objective,
                ),
            }
            search_results = run_in_parallel(
                df.sparkSession,
                {columns: search for columns, search in searches.items() if columns},
            )
            best_splits = _select_best_splits(search_results, len(level), roles)
            splits |= {
                node: split
                for node, split in zip(level, best_splits, strict=True)
                if split
            }
            level = [
                2 * node + side for node in level if node in splits for side in (0, 1)
            ]
            sums |= {child: splits[child // 2].left for child in level[0::2]}
            sums |= {
                child: sums[child // 2] - splits[child // 2].left
                for child in level[1::2]
            }

    def build_node_row(node: int) -> tuple:
        split = splits.get(node)
        n_rows = sums[node].imag / HESSIAN
        node_stats = (
            node,
            round(n_rows),
            round(START * n_rows - sums[node].real),
            objective.step(sums[node]),
        )
        if split is None:
            return *node_stats, None, None, None, None
        category, split_value = (
            (split.value, None) if isinstance(split.value, str) else (None, split.value)
        )
        return (
            *node_stats,
            roles.features[split.position],
            category,
            split_value,
            split.gain,
        )

    return create_local_df(
        df.sparkSession, map(build_node_row, sorted(sums)), TREE_SCHEMA
    )


def _is_splittable(sums: complex, objective: Objective) -> bool:
    """Return whether a node contains both classes and enough rows for two children."""
    return (
        abs(sums.real) < START * sums.imag / HESSIAN
        and sums.imag >= 2 * objective.min_child_hessian
    )


def _node_index_sql(
    splits: Mapping[int, SplitCandidate],
    level: Sequence[int],
    roles: ColumnRoles,
    node: int = 1,
) -> str:
    """Build SQL for the index in `level` of the node that a row reaches, or -1 if it is not in `level`."""
    if node not in splits:
        return str(level.index(node) if node in level else -1)
    name = roles.features[splits[node].position]
    value = splits[node].value
    if name in roles.categorical:
        goes_right = f"{filled_category(name)} = {text_literal(value)}"
    else:
        goes_right = f"{filled_number(name)} >= {number_literal(value)}"
    left, right = (
        _node_index_sql(splits, level, roles, 2 * node + side) for side in (0, 1)
    )
    return f"IF({goes_right}, {right}, {left})"


def _select_best_splits(
    search_results: Mapping[Sequence[str], dict[int, SplitCandidate]],
    n_nodes: int,
    roles: ColumnRoles,
) -> list[SplitCandidate | None]:
    """Return each node's best split across column groups, with its position remapped to `roles.features`."""
    candidates: list[list[SplitCandidate]] = [[] for _ in range(n_nodes)]
    for columns, splits in search_results.items():
        for node, split in splits.items():
            candidates[node].append(
                split._replace(position=roles.features.index(columns[split.position]))
            )
    return list(map(winner, candidates))


def _build_blocks(grid: HistogramGrid, batch: pa.RecordBatch) -> Iterator[Block]:
    """Yield a block with numeric features binned and categories dictionary-encoded against its own `texts` mapping."""
    encoded = batch["texts"].flatten().dictionary_encode()
    yield (grid.block(to_matrix(batch["numbers"])) if grid.edges else {}) | {
        "texts": {
            category: index
            for index, category in enumerate(encoded.dictionary.to_pylist())
        },
        "categories": encoded.indices.to_numpy().reshape(len(batch), -1).T,
        "sums": batch["g"].to_numpy() + 1j * batch["h"].to_numpy(),
    }


def _resolve_split_conditions(
    splits: Mapping[int, SplitCandidate], roles: ColumnRoles, grid: HistogramGrid
) -> dict[int, tuple]:
    """Map each split node to the block key, row index, and threshold or category of its condition."""

    def resolve_condition(name: str, value: float | str) -> tuple:
        if name in roles.categorical:
            return "categories", roles.categorical.index(name), value
        return grid.locate(roles.numeric.index(name), value)

    return {
        node: resolve_condition(roles.features[split.position], split.value)
        for node, split in sorted(splits.items())
    }


def _compute_node_gradients(
    conditions: Mapping[int, tuple], level: Sequence[int], block: Block
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each row's index in `level` and its g + ih. Rows already in a leaf get an extra index and zero g + ih."""
    nodes = np.ones(len(block["sums"]), np.intp)
    for node, (block_key, feature_index, value) in conditions.items():
        [rows] = np.nonzero(nodes == node)
        feature_values = block[block_key][feature_index, rows]
        nodes[rows] = 2 * node + (
            feature_values == block["texts"].get(value, -1)
            if block_key == "categories"
            else feature_values >= value
        )
    is_active = np.isin(nodes, level)
    return (
        np.where(is_active, np.searchsorted(level, nodes), len(level)),
        block["sums"] * is_active,
        0.0,
    )


def _best_numeric_splits(
    blocks: CachedBlocks,
    gradient_fn: GradientFn,
    n_nodes: int,
    grid: HistogramGrid,
    objective: Objective,
) -> dict[int, SplitCandidate]:
    splits = LevelHistograms(
        grid, blocks, n_nodes + 1, gradient_fn, objective
    ).best_cuts()
    return {node: split for node, split in enumerate(splits) if split}


def _best_categorical_splits(
    routed_df: DataFrame, totals: Sequence[complex], objective: Objective
) -> dict[int, SplitCandidate]:
    """Return each node's best categorical split. Categories need no ordering, so one aggregation covers any cardinality."""
    node_total = constant_array(
        [(sums.real, sums.imag) for sums in totals], "array<double>"
    )[F.col("node")]
    candidates_df = (
        routed_df.selectExpr("node", "g", "h", "posexplode(texts) AS (position, value)")
        .groupBy("node", "position", "value")
        .agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
        .withColumns({"g_total": node_total[0], "h_total": node_total[1]})
        .selectExpr("*", "g_total - g AS g_before", "h_total - h AS h_before")
    )
    best_df = select_best_splits(
        candidates_df.select("*", objective.gain_column()),
        "node",
        ["position", "value"],
    )
    return {row.node: SplitCandidate.of(row) for row in best_df.collect()}
