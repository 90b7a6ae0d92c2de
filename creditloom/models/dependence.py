"""Partial dependence of a tree ensemble: the mean prediction with a feature fixed for all applicants (Friedman, 2001).

Rescoring each row for every feature and grid point would traverse the trees a thousand times. A tree's output changes
only if the row's decision path splits on the feature, and only from that node down, so each row is traversed once and
only those subtrees are re-evaluated. All grid points share one scan, and only their partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arrays import to_matrix
from creditloom.functions.cleaning import UNKNOWN_CATEGORY
from creditloom.functions.scores import DEFAULT_THRESHOLD
from creditloom.models.objective import probability
from creditloom.models.trees import TreeEnsemble, TreeTraverser
from creditloom.operators.encoding import INPUTS, Encoding
from creditloom.operators.quantiles import values_at_ranks
from creditloom.operators.roles import ColumnRoles
from creditloom.session import create_local_df, ensure_parallelism

POINT_SCHEMA = "point bigint, column_name string, point_no int, category string, number_value double"
_SUM_SCHEMA = "point bigint, n bigint, total double, n_raised bigint, n_lowered bigint"

_ROWS_PER_TASK = 2000
_MAX_SCORES_PER_BATCH = 1 << 21
# Probabilities this close to the threshold are recomputed tree by tree, so rounding error cannot flip the class.
_THRESHOLD_TOLERANCE = 1e-12


class _GridPoint(NamedTuple):
    column_name: str
    point_no: int
    category: str | None
    number_value: float | None


def partial_dependence(
    model: TreeEnsemble, df: DataFrame, roles: ColumnRoles, n_quantiles: int = 10
) -> DataFrame:
    """Compute partial dependence at each grid point of every feature the model splits on.

    Returns the `mean_probability` over all rows with the feature set to that value, and the number of predictions
    that flip to default (`n_raised`) and to non-default (`n_lowered`).

    A categorical column's grid is the categories used in splits. A numeric column's grid is the exact cut points that
    divide its imputed values into `n_quantiles` groups. An empty input produces an empty result.
    """
    encoding = model.encoding(roles)
    points = _build_grid_points(model, df, roles, n_quantiles)
    slots = {name: slot for slot, name in enumerate(encoding.columns)}
    points.sort(key=lambda point: slots[point.column_name])
    indexes = encoding.indexes_of(
        {(point.column_name, point.category or UNKNOWN_CATEGORY) for point in points}
    )

    def encode_point(
        name: str, _: int, category: str | None, value: float | None
    ) -> float:
        return (
            value
            if category is None
            else indexes.get(
                (name, category or UNKNOWN_CATEGORY), encoding.indexes.sizes[name]
            )
        )

    overrides = np.array([slots[point.column_name] for point in points], int), np.array(
        [encode_point(*p) for p in points]
    )
    n_trees = model.n_trees
    link = (lambda raw_score: raw_score / n_trees) if model.averaged else probability
    encoded_df = encoding.compact(
        ensure_parallelism(df, roles.key, _ROWS_PER_TASK), roles.key, []
    )
    grouped_sums = encoded_df.mapInArrow(
        partial(_aggregate_partition, model.walker(encoding), link, *overrides),
        _SUM_SCHEMA,
    ).groupBy("point")
    count_exprs = (F.sum(name).alias(name) for name in ("n_raised", "n_lowered"))
    metrics_df = grouped_sums.agg(
        (F.sum("total") / F.sum("n")).alias("mean_probability"), *count_exprs
    )
    points_df = create_local_df(
        df.sparkSession, [(i, *point) for i, point in enumerate(points)], POINT_SCHEMA
    )
    return points_df.join(metrics_df, "point").drop("point")


def _build_grid_points(
    model: TreeEnsemble, df: DataFrame, roles: ColumnRoles, n_quantiles: int
) -> list[_GridPoint]:
    split_columns: dict[str, set[str | None]] = {}
    for node in model.nodes:
        if node.split_value is not None:
            split_columns.setdefault(node.column_name, set()).add(node.category)
    categories = {
        name: sorted(split_columns[name] - {None})
        for name in roles.categorical
        if name in split_columns
    }
    numeric_columns = [name for name in roles.numeric if name in split_columns]
    numeric_df = df.select(Encoding(numeric_columns).inputs())
    _, quantiles = values_at_ranks(
        numeric_df, lambda n: (np.arange(1, n_quantiles) * n - 1) // n_quantiles
    )
    values = dict(zip(numeric_columns, quantiles, strict=False))
    return [
        *(
            _GridPoint(name, i, category, None)
            for name in categories
            for i, category in enumerate(categories[name], 1)
        ),
        *(
            _GridPoint(name, i, None, float(x))
            for name in values
            for i, x in enumerate(values[name], 1)
        ),
    ]


def _aggregate_partition(
    traverser: TreeTraverser,
    link: Callable[[np.ndarray], np.ndarray],
    slots: np.ndarray,
    values: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums per grid point. Point i sets input `slots[i]` to `values[i]`; `slots` must be sorted."""
    probability_sum, (n_rows, n_raised, n_lowered) = np.zeros(len(slots)), np.zeros(
        (3, len(slots)), np.int64
    )
    chunk_size = max(1, _MAX_SCORES_PER_BATCH // max(len(slots), 1))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            inputs = to_matrix(batch[INPUTS].slice(start, chunk_size))
            base_scores, shifts = _compute_score_shifts(
                traverser, inputs, slots, values
            )
            probabilities = link(base_scores[:, None] + shifts)
            borderline = np.flatnonzero(
                (np.abs(probabilities - DEFAULT_THRESHOLD) < _THRESHOLD_TOLERANCE)
                & (shifts != 0)
            )
            for offset in range(0, len(borderline), chunk_size):
                row, point = np.divmod(
                    borderline[offset : offset + chunk_size], len(slots)
                )
                modified_inputs = inputs[row]
                modified_inputs[np.arange(len(row)), slots[point]] = values[point]
                probabilities[row, point] = link(traverser.total(modified_inputs))
            was_default = link(base_scores) > DEFAULT_THRESHOLD
            n_rows += len(inputs)
            probability_sum += probabilities.sum(axis=0)
            n_raised += (probabilities[~was_default] > DEFAULT_THRESHOLD).sum(axis=0)
            n_lowered += (probabilities[was_default] <= DEFAULT_THRESHOLD).sum(axis=0)
    if n_rows.any():
        sums = {
            "n": n_rows,
            "total": probability_sum,
            "n_raised": n_raised,
            "n_lowered": n_lowered,
        }
        yield pa.record_batch({"point": np.arange(len(slots)), **sums})


def _compute_score_shifts(
    traverser: TreeTraverser, inputs: np.ndarray, slots: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's raw score and a (row, grid point) matrix of the change in that score."""
    (n_rows, width), flat_inputs = inputs.shape, inputs.ravel()
    base_scores = np.zeros(n_rows)
    shifts = np.zeros(n_rows * len(slots))
    split_slots = np.where(
        traverser.successors[::2] != traverser.successors[1::2], traverser.slot, -1
    )
    first_point = np.searchsorted(slots, split_slots)
    n_points = np.searchsorted(slots, split_slots, "right") - first_point
    for path in traverser.paths(inputs):
        leaf_values = traverser.value.take(path[-1])
        path_slots = split_slots.take(path)
        base_scores += leaf_values
        for depth, nodes in enumerate(path[:-1]):
            repeats = n_points.take(nodes) * (
                path_slots[:depth] != path_slots[depth]
            ).all(axis=0)
            row = np.repeat(np.arange(n_rows), repeats)
            node = np.repeat(nodes, repeats)
            point = np.arange(len(row)) + np.repeat(
                first_point.take(nodes) + repeats - repeats.cumsum(), repeats
            )
            point_slot = slots.take(point)
            point_value = values.take(point)
            row_start = row * width
            for _ in path[depth + 1 :]:
                slot = traverser.slot.take(node)
                node = traverser.step(
                    node,
                    np.where(
                        slot == point_slot,
                        point_value,
                        flat_inputs.take(row_start + slot),
                    ),
                )
            np.add.at(
                shifts,
                row * len(slots) + point,
                traverser.value.take(node) - leaf_values.take(row),
            )
    return base_scores, shifts.reshape(n_rows, len(slots))
