"""Fit logistic regression with an intercept: one model, or several configurations that share passes over the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from creditloom.models.design import Design
from creditloom.models.linear import LinearModel
from creditloom.models.newton import OptimizationProblem, solve
from creditloom.models.training_set import TrainingSet


class FitConfig(NamedTuple):
    """The training folds and a ridge `penalty` on the coefficients of the standardised features.

    With `balanced`, rows are weighted so that both classes have equal total weight, without resampling.
    """

    folds: Sequence[int] = (0,)
    penalty: float = 0.0
    balanced: bool = False
    tolerance: float = 1e-6


def fit_logistic(training_set: TrainingSet, balanced: bool = False) -> LinearModel:
    """Fit an unpenalised logistic regression on all rows of `training_set`."""
    with Design(training_set) as design:
        [weights] = fit_configs(design, [FitConfig(balanced=balanced)])
    return LinearModel.of(training_set.encoding, weights)


def fit_configs(design: Design, configs: Sequence[FitConfig]) -> list[np.ndarray]:
    """Return the fitted weights for each configuration."""
    problems = [
        _with_ridge_penalty(design, _build_problem(design, config), config)
        for config in configs
    ]
    return [fit.weights for fit in solve(design, problems)]


def intercept_only_weights(
    width: int, n_positive: float, n_negative: float
) -> np.ndarray:
    """Return initial solver weights that predict the smoothed default rate for every row."""
    return np.append(
        np.zeros(width - 1), math.log((n_positive + 0.5) / (n_negative + 0.5))
    )


def _build_problem(design: Design, config: FitConfig) -> OptimizationProblem:
    """Build the unpenalised problem for `config`, initialised at the intercept-only model."""
    n_rows, n_positive = design.counts(config.folds)
    if not n_rows:
        raise ValueError("there are no rows to train on")
    n_negative = n_rows - n_positive
    positive_weight = (
        n_negative / n_positive
        if config.balanced and n_positive and n_negative
        else 1.0
    )
    initial_weights = intercept_only_weights(
        design.width, positive_weight * n_positive, n_negative
    )
    return OptimizationProblem(
        initial_weights, config.folds, positive_weight, tolerance=config.tolerance
    )


def _with_ridge_penalty(
    design: Design, problem: OptimizationProblem, config: FitConfig
) -> OptimizationProblem:
    if not config.penalty:
        return problem
    n_rows, n_positive = design.counts(config.folds)
    total_weight = n_rows + (problem.positive_weight - 1) * n_positive
    return replace(
        problem,
        precision=design.diagonal(
            config.penalty * total_weight * design.variances(config.folds)
        ),
    )
