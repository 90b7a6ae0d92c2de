"""Online logistic regression, updated from each micro-batch of newly labelled applications.

Each model version stores its weights and the `FisherInformation` of all rows trained on so far. That
matrix summarises those rows as a quadratic penalty (a Laplace approximation), so a few Newton steps on
the new rows alone approximate retraining on the full history. For a correction, the contribution of
the retracted rows is first subtracted from the penalty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.models.curvature import FisherInformation
from creditloom.models.design import Design, EvaluationPoint
from creditloom.models.linear import LinearModel
from creditloom.models.newton import OptimizationProblem, solve
from creditloom.models.training_set import TrainingSet
from creditloom.operators.encoding import INPUTS
from creditloom.operators.roles import ColumnRoles
from creditloom.session import create_local_df
from creditloom.sources.batches import BatchStore
from creditloom.streaming.matching import join_outcomes_changelog
from creditloom.streaming.runtime import materialize_before_write, start

VERSION_SCHEMA = (
    "version bigint, n_new bigint, n_corrected bigint, n_learned bigint, loss_before double, loss_after double, "
    "weights array<double>, information array<double>"
)

# Fold IDs within a micro-batch: inserted changelog rows, and the retracted rows that they replace.
_LEARNED, _RETRACTED = 0, 1


@dataclass(frozen=True)
class _ModelState:
    n_learned: int
    weights: np.ndarray
    information: FisherInformation


class OnlineModel:
    """A logistic model with the terms of `initial` that stores a version for each micro-batch with new labels.

    The model trains on an application once it has both a message and an outcome, and again when either is
    corrected. `damping` is the precision of a prior centred on the previous weights; it keeps rare categories
    from getting extreme weights. `memory` is a forgetting factor: values below 1 down-weight earlier rows
    by that factor on every update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: LinearModel,
        roles: ColumnRoles,
        damping: float = 5.0,
        memory: float = 1.0,
    ) -> None:
        self.spark = spark
        self.path = path
        self.damping = damping
        self.memory = memory
        self._key, (self.encoding, weights) = roles.key, initial.as_vector(roles)
        zero_information = np.zeros((len(weights), len(self.encoding.numeric) + 1))
        self._initial = _ModelState(
            0, weights, FisherInformation(self.encoding.sizes, zero_information)
        )
        self._versions = BatchStore(spark, f"{path}/versions", VERSION_SCHEMA)

    def start(
        self, feed: DataFrame, outcomes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start training on the joined streams. An application's message and outcome may arrive in either order."""
        changelog_df = join_outcomes_changelog(
            self.encoding.prepared(feed, self._key), self.encoding.inputs(), outcomes
        )
        writer = changelog_df.writeStream.foreachBatch(
            materialize_before_write(self._apply)
        )
        return start(self.spark, writer, f"{self.path}/checkpoint", every)

    def current(self) -> LinearModel:
        """Return the latest model version."""
        return LinearModel.of(self.encoding, self._state().weights)

    def history(self) -> DataFrame:
        """Return each version's new and corrected row counts, and their mean log loss before and after the update."""
        return self._versions.read().drop("weights", "information")

    def _state(self, before: float = math.inf) -> _ModelState:
        row = self._versions.read_last(before).first()
        if row is None:
            return self._initial
        information = FisherInformation(
            self.encoding.sizes, np.reshape(row.information, (len(row.weights), -1))
        )
        return _ModelState(row.n_learned, np.array(row.weights), information)

    def _apply(self, changelog_df: DataFrame, batch_id: int) -> None:
        if not changelog_df.isEmpty():
            training_set = TrainingSet(
                changelog_df.withColumnRenamed("detail", INPUTS), self.encoding
            )
            self._versions.add(self._learn(training_set, batch_id), batch_id)

    def _learn(self, training_set: TrainingSet, batch_id: int) -> DataFrame:
        """Fit the next version, starting from the last one before `batch_id` so that replays are idempotent."""
        state = self._state(before=batch_id)
        prior_information = state.information.scaled(self.memory)
        linear_term = 0.0
        with Design(
            training_set, f"IF(sign > 0, {_LEARNED}, {_RETRACTED})", n_folds=2
        ) as design:
            n_rows = design.counts([_LEARNED])[0]
            n_corrected = design.counts([_RETRACTED])[0]
            if n_corrected:
                retracted_point = EvaluationPoint(state.weights, [_RETRACTED], 1.0)
                prior_information = prior_information.without(
                    self.memory * design.number_cells(retracted_point)
                )
                linear_term = (
                    -self.memory * design.derivatives([retracted_point])[0].gradient
                )
            # Scale damping by the second moment for numeric features, and by 1 for indicators and the intercept.
            scale = design.means([_LEARNED, _RETRACTED]) ** 2 + design.variances(
                [_LEARNED, _RETRACTED]
            )
            scale[: sum(self.encoding.sizes)] = 1
            precision = prior_information.curvature(design.paired).plus(
                design.diagonal(self.damping * scale)
            )
            problem = OptimizationProblem(
                state.weights,
                [_LEARNED],
                centre=state.weights,
                precision=precision,
                tilt=linear_term,
            )
            [fit] = solve(design, [problem])
            losses = (
                design.losses([state.weights, fit.weights], [_LEARNED, _LEARNED])
                / n_rows
            )
            information = prior_information.plus(
                design.number_cells(EvaluationPoint(fit.weights, [_LEARNED], 1.0))
            )
        n_new = n_rows - n_corrected
        row = (
            batch_id,
            n_new,
            n_corrected,
            state.n_learned + n_new,
            *losses,
            fit.weights,
            information.cells.ravel(),
        )
        return create_local_df(self.spark, [row], VERSION_SCHEMA)
