"""Exact boosting of decision stumps into an additive scorecard, with one pass over the cached rows per round."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.arrays import to_matrix
from creditloom.functions.cleaning import typed_array_sql, filled_number, quoted
from creditloom.models.blocks import Block, CachedBlocks
from creditloom.models.exact_search import HistogramGrid, GridLimits, LevelHistograms
from creditloom.models.objective import Objective, derivatives, log_losses
from creditloom.operators.roles import ColumnRoles
from creditloom.session import create_local_df, ensure_parallelism

SCORECARD_SCHEMA = "round_no int, column_name string, split_value double, left_value double, right_value double, log_loss double"

# Pending stumps are re-evaluated on every pass until this many accumulate and are added to the cached margins.
STUMPS_PER_UPDATE = 10


class Stump(NamedTuple):
    """A decision stump that adds `left` to the margin if the column at `position` is below `value`, else `right`."""

    position: int
    value: float
    left: float
    right: float


def boost_stumps(
    df: DataFrame,
    roles: ColumnRoles,
    rounds: int = 100,
    objective: Objective = Objective(),
    limits: GridLimits = GridLimits(),
) -> DataFrame:
    """Fit boosted stumps and return one row per round: the numeric split, leaf values and resulting mean log loss.

    Missing values are treated as 0. Ties in gain are broken by column order, then by lowest split value. Boosting
    stops early once no split improves the objective.
    """
    grid = HistogramGrid.fit(df, roles.numeric, limits)
    features_sql = typed_array_sql(map(filled_number, roles.numeric), "DOUBLE")
    train_df = ensure_parallelism(df, roles.key).selectExpr(
        f"{features_sql} AS numbers", f"tinyint({quoted(roles.label)}) AS label"
    )
    stumps: list[Stump] = []
    losses: list[float] = []
    pending_stumps: list[tuple] = []
    with CachedBlocks(train_df, partial(_build_blocks, grid)) as blocks:
        while True:
            if len(pending_stumps) == STUMPS_PER_UPDATE:
                blocks.update(partial(_update_margin, pending_stumps))
                pending_stumps = []
            histograms = LevelHistograms(
                grid,
                blocks,
                1,
                partial(_compute_node_gradients, pending_stumps),
                objective,
            )
            losses.append(histograms.mean_loss)
            split = histograms.best_cuts()[0] if len(stumps) < rounds else None
            if split is None:
                break
            right_sums = histograms.totals[0] - split.left
            stumps.append(
                Stump(
                    split.position,
                    split.value,
                    objective.step(split.left),
                    objective.step(right_sums),
                )
            )
            pending_stumps.append(
                (
                    *grid.locate(split.position, split.value),
                    stumps[-1].left,
                    stumps[-1].right,
                )
            )
    scorecard = [
        (
            round_no,
            roles.numeric[stump.position],
            stump.value,
            stump.left,
            stump.right,
            losses[round_no],
        )
        for round_no, stump in enumerate(stumps, start=1)
    ]
    return create_local_df(df.sparkSession, scorecard, SCORECARD_SCHEMA)


def _build_blocks(grid: HistogramGrid, batch: pa.RecordBatch) -> Iterator[Block]:
    label = batch["label"].to_numpy()
    yield grid.block(to_matrix(batch["numbers"])) | {
        "label": label,
        "margin": np.zeros(len(batch)),
    }


def _update_margin(pending_stumps: Sequence[tuple], block: Block) -> Block:
    increments = (
        np.where(block[matrix][row] < threshold, left, right)
        for matrix, row, threshold, left, right in pending_stumps
    )
    return block | {"margin": sum(increments, block["margin"])}


def _compute_node_gradients(
    pending_stumps: Sequence[tuple], block: Block
) -> tuple[int, np.ndarray, float]:
    """Return the node index (0, since all rows are in the root), the per-row g + ih and the total log loss."""
    margin = _update_margin(pending_stumps, block)["margin"]
    return (
        0,
        derivatives(margin, block["label"]),
        log_losses(margin, block["label"]).sum(),
    )
