"""Newton's method for logistic regression of any dimension, taking about ten steps where L-BFGS needs a hundred.

Each step solves the Newton system by preconditioned conjugate gradients. The preconditioner is the exact hessian
for numeric features and frequent categories, and its diagonal for rare categories. With no rare categories it is
exact, so a step costs one pass over the data; otherwise each conjugate gradient iteration costs another pass,
which aggregates a vector with one entry per weight.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from creditloom.models.curvature import StructuredHessian
from creditloom.models.design import Derivatives, Design, EvaluationPoint

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Relative increases in the objective below this are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12

# Maximum change per step in the weight of a binary feature, in log odds.
MAX_STEP_SIZE = 8.0

# Ridge term, relative to each feature's curvature, that selects the minimum-norm step among equivalent ones.
RIDGE = 1e-9

# Conjugate gradients stop once only this fraction of a step's possible improvement remains.
STEP_TOLERANCE = 1e-8


@dataclass(frozen=True)
class OptimizationProblem:
    """Minimise the total log loss over `folds`, plus tilt' d + d' precision d / 2, where d = w - centre.

    The solver is initialised at `start`. Positive rows (defaults) have weight `positive_weight`. The fit converges
    at the first step that is expected to lower the objective by less than `tolerance` per row.
    """

    start: np.ndarray
    folds: Sequence[int] = (0,)
    positive_weight: float = 1.0
    centre: np.ndarray | float = 0.0
    precision: StructuredHessian | None = None
    tilt: np.ndarray | float = 0.0
    tolerance: float = 1e-12


@dataclass(frozen=True)
class FitResult:
    """Fitted weights, with the hessian of the total log loss (the information matrix) before the last step."""

    weights: np.ndarray
    information: StructuredHessian

    def standard_errors(self) -> np.ndarray | None:
        """Return the standard errors of an unpenalised fit, or None if the hessian is singular or not fully dense."""
        scale = np.sqrt(self.information.diagonal())
        if not (self.information.is_whole and (scale > 0).all()):
            return None
        scaled = self.information.dense / np.outer(scale, scale)
        return (
            np.sqrt(np.diag(np.linalg.inv(scaled))) / scale
            if np.linalg.eigvalsh(scaled)[0] > 1e-12
            else None
        )


def solve(design: Design, problems: Sequence[OptimizationProblem]) -> list[FitResult]:
    """Minimise all problems. At each step, those that have not converged share one pass to compute derivatives."""
    states = active_states = [_SolverState(design, problem) for problem in problems]
    n_steps = 0
    while active_states and n_steps < MAX_ITERATIONS:
        for state, derivatives in zip(
            active_states,
            design.derivatives([s.point for s in active_states]),
            strict=True,
        ):
            state.advance(derivatives)
        active_states = [state for state in active_states if not state.has_converged]
        n_steps += 1
    log.info(
        "fitted %d logistic models in %d steps; %d did not converge",
        len(problems),
        n_steps,
        len(active_states),
    )
    return [state.best for state in states]


class _SolverState:
    """The state of one problem between passes: the next point to evaluate and the best result so far."""

    def __init__(self, design: Design, problem: OptimizationProblem) -> None:
        self.design, self.problem = design, problem
        self.precision = problem.precision or design.diagonal(np.zeros(design.width))
        self.point = EvaluationPoint(
            problem.start, problem.folds, problem.positive_weight
        )
        self.best: FitResult | None = None
        self.lowest = np.inf
        self.has_overshot = self.has_converged = False

    def advance(self, derivatives: Derivatives) -> None:
        """Take a Newton step from the evaluated point, or backtrack halfway if the objective increased."""
        problem = self.problem
        weights = self.point.weights
        penalty_gradient = self.precision.times(weights - problem.centre)
        objective = derivatives.loss + (problem.tilt + penalty_gradient / 2) @ (
            weights - problem.centre
        )
        if self.best and not objective <= self.lowest + ROUNDING_TOLERANCE * abs(
            self.lowest
        ):
            self.point = self.point._replace(weights=(weights + self.best.weights) / 2)
            self.has_overshot = True
            return
        gradient = derivatives.gradient + problem.tilt + penalty_gradient
        step = self._step(derivatives, gradient)
        self.has_converged = step @ gradient / 2 <= problem.tolerance * max(
            derivatives.rows, 1
        )
        self.point, self.lowest = self.point._replace(weights=weights - step), objective
        self.best = FitResult(
            self.point.weights if self.has_converged else weights, derivatives.hessian
        )

    def _step(self, derivatives: Derivatives, gradient: np.ndarray) -> np.ndarray:
        """Return the minimum-norm Newton step with respect to centred and scaled features.

        A column's one-hot indicators are collinear with the intercept, so the step is not unique. This one keeps
        constant features at weight 0 and centres each column's weights on 0, so unseen categories score as average.
        """
        regularizer = self.precision.plus(
            self.design.diagonal(self._damping(derivatives, gradient))
        )
        hessian = derivatives.hessian.plus(regularizer)
        intercept = np.append(np.zeros(len(gradient) - 1), 1.0)
        intercept_row = derivatives.intercept_row + regularizer.times(intercept)
        if intercept_row[-1] <= 0:
            return np.zeros(len(gradient))
        means = intercept_row / intercept_row[-1]
        centred_diagonal = hessian.diagonal() - means * intercept_row
        is_active = centred_diagonal > 1e-11 * hessian.diagonal()
        ridge = RIDGE * centred_diagonal * is_active
        precondition = _build_preconditioner(
            hessian, means, np.where(is_active, centred_diagonal, 0)
        )

        def undo_centring(vector: np.ndarray) -> np.ndarray:
            return vector - intercept * (means @ vector)

        def matvec(vector: np.ndarray) -> np.ndarray:
            uncentred = undo_centring(vector)
            return (
                self.design.hessian_times(self.point, uncentred)
                + regularizer.times(uncentred)
                + ridge * vector
            ) * is_active

        rhs = (gradient - means * gradient[-1]) * is_active
        step = (
            precondition(rhs)
            if hessian.is_whole
            else _conjugate_gradients(matvec, precondition, rhs)
        )
        step = undo_centring(step) + intercept * gradient[-1] / intercept_row[-1]

        # Raising all weights of a column and lowering the intercept changes no prediction, so the data cannot guide
        # the iterations along this null-space direction. Solve for it directly, without another pass.
        for indices in self.design.partly_paired_columns:
            if np.isclose(
                derivatives.intercept_row[indices].sum(),
                derivatives.intercept_row[-1],
                rtol=1e-12,
                atol=0,
            ):
                direction = -intercept
                direction[indices] = is_active[indices]
                penalty_product = regularizer.times(direction) + ridge * direction
                if is_active[indices].any():
                    step += (
                        direction
                        * (
                            direction @ (gradient - derivatives.gradient)
                            - penalty_product @ step
                        )
                        / (penalty_product @ direction)
                    )
        return step

    def _damping(self, derivatives: Derivatives, gradient: np.ndarray) -> np.ndarray:
        """Return diagonal damping that keeps a binary feature's step below `MAX_STEP_SIZE` and shrinks with the gradient.

        The loss of a rare category is nearly flat on one side, where an undamped step would overshoot badly.
        Large joint steps across several features are often correct, so they are damped only after an overshoot.
        """
        diagonal = derivatives.hessian.diagonal()
        is_binary = np.isclose(diagonal, derivatives.intercept_row, rtol=1e-9, atol=0)
        min_curvature = np.abs(gradient) / MAX_STEP_SIZE
        return is_binary * (
            min_curvature
            if self.has_overshot
            else np.maximum(min_curvature - diagonal, 0)
        )


def _build_preconditioner(
    hessian: StructuredHessian, means: np.ndarray, centred_diagonal: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that solves the centred `hessian` system for features with a nonzero `centred_diagonal`."""
    [active] = np.nonzero(centred_diagonal[hessian.paired])
    indices = hessian.paired[active]
    scale = np.sqrt(centred_diagonal[hessian.paired[active]])
    centred = hessian.dense[np.ix_(active, active)] - np.outer(
        means[indices], hessian.dense[-1, active]
    )
    scaled = centred / np.outer(scale, scale) + RIDGE * np.eye(len(active))

    def precondition(residual: np.ndarray) -> np.ndarray:
        solution = np.divide(
            residual,
            centred_diagonal,
            out=np.zeros(len(centred_diagonal)),
            where=centred_diagonal > 0,
        )
        solution[indices] = np.linalg.solve(scaled, residual[indices] / scale) / scale
        return solution

    return precondition


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = precondition(rhs)
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if sq_norm <= STEP_TOLERANCE * initial_sq_norm:
            break
        product = matvec(direction)
        if (curvature := direction @ product) <= 0:
            break
        solution = solution + sq_norm / curvature * direction
        residual = residual - sq_norm / curvature * product
        preconditioned = precondition(residual)
        previous_sq_norm = sq_norm
        sq_norm = residual @ preconditioned
        direction = preconditioned + sq_norm / previous_sq_norm * direction
    return solution
