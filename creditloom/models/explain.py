"""Explainability for logistic models: coefficients, per-row reason codes and permutation importance."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.hashing import SEED
from creditloom.functions.scores import sigmoid
from creditloom.models.design import Design
from creditloom.models.linear import INTERCEPT, LinearModel
from creditloom.models.newton import OptimizationProblem, solve
from creditloom.models.training_set import encode
from creditloom.operators.cells import column_name, join_column_names
from creditloom.operators.encoding import Encoding
from creditloom.operators.roles import ColumnRoles
from creditloom.session import create_local_df

# Bounds on the average number of rows per ring (window partition) in `permutation_importance`.
MIN_RING, MAX_RING = 100, 100_000


def coefficients(
    df: DataFrame, roles: ColumnRoles, columns: Sequence[str]
) -> DataFrame:
    """Return maximum-likelihood coefficients and standard errors for the numeric `columns` and an intercept.

    The standard errors are null if the solution is not unique.
    """
    with Design(encode(df, roles, encoding=Encoding(columns))) as design:
        [fit] = solve(
            design, [OptimizationProblem(np.zeros(design.width), tolerance=1e-20)]
        )
    std_errors = fit.standard_errors()
    rows = zip(
        [*columns, INTERCEPT],
        fit.weights,
        [None] * design.width if std_errors is None else std_errors,
        strict=True,
    )
    return create_local_df(
        df.sparkSession, rows, "term string, coefficient double, std_error double"
    )


def reason_codes(
    model: LinearModel, df: DataFrame, roles: ColumnRoles, max_reasons: int = 3
) -> DataFrame:
    """Return the columns that increase each row's margin most, ranked within the row with ties broken by name."""
    prepared_df, unsorted_contributions = model.contributions(df, roles)
    contributions = dict(sorted(unsorted_contributions.items()))
    contributions_df = prepared_df.select(
        roles.key,
        F.array(*contributions.values()).cast("array<double>").alias("values"),
    )
    # Sorting the negated contributions in ascending order puts the largest first and breaks ties by position.
    ranked_sql = "sort_array(filter(transform(values, (v, i) -> struct(-v AS negated, i AS position)), r -> r.negated < 0))"
    return (
        contributions_df.selectExpr(
            roles.key,
            f"posexplode(slice({ranked_sql}, 1, {max_reasons})) AS (place, reason)",
        )
        .selectExpr(
            roles.key,
            "place + 1 AS reason_no",
            "reason.position",
            "-reason.negated AS contribution",
        )
        .select(
            roles.key, "reason_no", column_name(list(contributions)), "contribution"
        )
    )


def permutation_importance(
    model: LinearModel, df: DataFrame, roles: ColumnRoles, seed: int = SEED
) -> DataFrame:
    """Return the model's Brier score and its increase when each feature is permuted across rows.

    Rows are hashed into groups of bounded size ("rings"), and each takes the next row's value, wrapping around.
    This permutes the whole column, with every other row an equally likely source. It needs one shuffle of the
    contributions, shared by all columns, whereas a global permutation needs two sorts and a join.
    """
    prepared_df, contributions = model.contributions(df, roles)
    n_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_rings = max(
        1, min(8 * parallelism, n_rows // MIN_RING), math.ceil(n_rows / MAX_RING)
    )
    contributions_df = prepared_df.select(
        roles.as_label(),
        F.pmod(F.xxhash64(F.lit(f"{seed}:ring"), roles.key), F.lit(n_rings)).alias(
            "ring"
        ),
        F.xxhash64(F.lit(f"{seed}:seat"), roles.key).alias("seat"),
        F.array(*contributions.values()).cast("array<double>").alias("own"),
    )
    ring_window = (
        Window.partitionBy("ring")
        .orderBy("seat")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    permuted = F.coalesce(
        F.lead("own").over(Window.partitionBy("ring").orderBy("seat")),
        F.first("own").over(ring_window),
    )
    margin = F.aggregate("own", F.lit(float(model.intercept)), lambda acc, x: acc + x)
    exploded_df = contributions_df.select(
        "label", "own", margin.alias("margin"), permuted.alias("donated")
    ).select(
        "label", "own", "margin", F.posexplode("donated").alias("position", "donated")
    )
    base_error = sigmoid(F.col("margin")) - F.col("label")
    permuted_error = sigmoid(
        F.col("margin") + (F.col("donated") - F.col("own")[F.col("position")])
    ) - F.col("label")
    importance_df = exploded_df.groupBy("position").agg(
        F.avg(base_error * base_error).alias("base_brier"),
        F.avg(permuted_error * permuted_error - base_error * base_error).alias(
            "brier_increase"
        ),
    )
    return join_column_names(importance_df, list(contributions))
