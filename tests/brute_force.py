"""Naive single-machine reference implementations of the training algorithms, used as test oracles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def mean_log_loss(probability: np.ndarray, label: np.ndarray) -> float:
    return float(-np.log(np.where(label == 1, probability, 1 - probability)).mean())


def enumerate_splits(
    features: pd.DataFrame, row_mask: np.ndarray
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield (split condition, right-child mask) for each distinct value of each column within `row_mask`."""
    for name, column in features.items():
        for value in sorted(set(column[row_mask])):
            if isinstance(value, str):
                yield (name, value, None), (column == value).to_numpy()
            else:
                yield (name, None, value), (column >= value).to_numpy()


def grow_tree(
    get_splits, grad: np.ndarray, hess: np.ndarray, max_depth: int, learning_rate: float
) -> tuple[dict, np.ndarray]:
    """Return {node ID: (row mask, value, split, gain)} and each row's leaf value. Ties go to the earliest split."""
    nodes, leaf_values = {}, np.zeros(len(grad))

    def score_node(row_mask: np.ndarray) -> float:
        return grad[row_mask].sum() ** 2 / (hess[row_mask].sum() + 1)

    def grow_node(node_id: int, row_mask: np.ndarray) -> None:
        leaf_values[row_mask] = value = (
            -learning_rate * grad[row_mask].sum() / (hess[row_mask].sum() + 1)
        )
        nodes[node_id] = (row_mask, value, None, None)
        candidates = [
            (
                score_node(row_mask & right_mask)
                + score_node(row_mask & ~right_mask)
                - score_node(row_mask),
                split,
                right_mask,
            )
            for split, right_mask in (
                get_splits(row_mask) if node_id < 2 ** max_depth else ()
            )
            if min(
                hess[row_mask & right_mask].sum(), hess[row_mask & ~right_mask].sum()
            )
            >= 1
        ]
        best_gain = max((gain for gain, _, _ in candidates), default=0)
        if best_gain > 1e-6:
            gain, split, right_mask = next(
                candidate
                for candidate in candidates
                if candidate[0] >= best_gain * (1 - 1e-9)
            )
            nodes[node_id] = (row_mask, value, split, gain)
            grow_node(2 * node_id, row_mask & ~right_mask)
            grow_node(2 * node_id + 1, row_mask & right_mask)

    grow_node(1, np.ones(len(grad), bool))
    return nodes, leaf_values


def fit_ridge_logistic(
    design: np.ndarray, label: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression with an L2 penalty on standardised inputs. Return the coefficients, intercept last."""
    non_constant = np.ptp(design, axis=0) > 0
    std = design.std(axis=0, ddof=1)
    inputs = np.column_stack(
        [design[:, non_constant] / std[non_constant], np.ones(len(design))]
    )
    ridge = np.diag([penalty * len(design)] * non_constant.sum() + [0])
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = sigmoid(inputs @ weights)
        weights -= np.linalg.solve(
            inputs.T * (p * (1 - p)) @ inputs + ridge,
            inputs.T @ (p - label) + ridge @ weights,
        )
    coefficients = np.zeros(design.shape[1])
    coefficients[non_constant] = weights[:-1] / std[non_constant]
    return np.append(coefficients, weights[-1])
