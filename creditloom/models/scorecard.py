"""Credit scorecard: binning, weight of evidence (WoE) encoding, feature selection, fitting and points scaling.

The scorecard is a human-readable table with one row per bin, which is also used to score applications.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import filled_category, number, quoted
from creditloom.functions.constants import lookup_literal, select_tables_to_join
from creditloom.functions.scores import sigmoid
from creditloom.models.design import Design
from creditloom.models.linear import INTERCEPT
from creditloom.models.logistic import intercept_only_weights
from creditloom.models.newton import OptimizationProblem, solve
from creditloom.models.training_set import TrainingSet
from creditloom.operators.cells import column_name
from creditloom.operators.encoding import INPUTS, Encoding
from creditloom.operators.roles import ColumnRoles
from creditloom.operators.screening import categorical_bin_counts, numeric_bin_counts
from creditloom.session import reliable_checkpoint, create_local_df

# A score of 600 corresponds to good:bad odds of 50:1, with 20 points to double the odds (PDO).
BASE_POINTS = 600
BASE_ODDS = 50
POINTS_TO_DOUBLE = 20

SCORECARD_SCHEMA = "column_name string, category string, least_value double, evidence double, points double"
_POINTS_PER_LOG_ODDS = -POINTS_TO_DOUBLE / math.log(2)


def fit_scorecard(
    df: DataFrame, roles: ColumnRoles, min_iv: float = 0.02, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a scorecard with an intercept row for the base points and one row per bin of each selected feature.

    A bin is a `category`, a numeric range starting at `least_value`, or, if both are null, the missing numeric
    values. `evidence` is its WoE: the log ratio of its share of defaults to its share of repaid loans. Features with
    an information value of at least `min_iv` are selected and weighted by logistic regression with `l2_penalty`.
    """
    numeric_counts = numeric_bin_counts(df, roles).select(
        column_name(roles.numeric), "least_value", "n_rows", "n_default"
    )
    categorical_counts = categorical_bin_counts(df, roles).select(
        column_name(roles.categorical),
        F.col("value").alias("category"),
        "n_rows",
        "n_default",
    )
    counts = numeric_counts.unionByName(categorical_counts, allowMissingColumns=True)
    defaults = F.col("n_default") + 0.5
    repaid = F.col("n_rows") - F.col("n_default") + 0.5
    counts = reliable_checkpoint(
        counts.withColumns({"defaults": defaults, "repaid": repaid})
    )
    totals = counts.groupBy("column_name").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("defaults", "repaid"))
    )
    p = F.col("defaults") / F.col("all_defaults")
    q = F.col("repaid") / F.col("all_repaid")
    bins_df = counts.join(F.broadcast(totals), "column_name").withColumn(
        "evidence", F.log(p / q)
    )
    iv_by_feature = dict(
        bins_df.groupBy("column_name").agg(F.sum((p - q) * F.col("evidence"))).collect()
    )
    selected_features = [
        name for name in roles.features if iv_by_feature.get(name, 0) >= min_iv
    ]
    bins_df = bins_df.where(F.col("column_name").isin(selected_features))

    binned_df, woe_cols = _lookup_bin_values(df, bins_df, "evidence")
    inputs = F.array(
        *(F.coalesce(woe_cols[name], F.lit(0.0)) for name in selected_features)
    ).cast("array<double>")
    train_df = binned_df.select(
        inputs.alias(INPUTS), roles.as_label().cast("double").alias("label")
    )
    with Design(TrainingSet(train_df.dropna(), Encoding(selected_features))) as design:
        n_rows, n_default = design.counts()
        ridge = design.diagonal(
            np.append(np.full(len(selected_features), 2 * l2_penalty * n_rows), 0)
        )
        initial_weights = intercept_only_weights(
            design.width, n_default, n_rows - n_default
        )
        *weights, intercept = solve(
            design,
            [OptimizationProblem(initial_weights, precision=ridge, tolerance=1e-20)],
        )[0].weights.tolist()

    weight = lookup_literal(
        F.col("column_name"), dict(zip(selected_features, weights, strict=True)), 0
    )
    base_points = BASE_POINTS + _POINTS_PER_LOG_ODDS * (intercept + math.log(BASE_ODDS))
    intercept_df = create_local_df(
        df.sparkSession, [(INTERCEPT, None, None, None, base_points)], SCORECARD_SCHEMA
    )
    points = _POINTS_PER_LOG_ODDS * weight * F.col("evidence")
    return intercept_df.union(
        bins_df.withColumn("points", points).select(intercept_df.columns)
    )


def apply_scorecard(
    scorecard: DataFrame, df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Score each row, returning `points`, `probability`, `n_features` and `n_ungrouped` (features with no matching bin).

    A numeric value falls in the last bin whose lower bound is at or below it, or in the lowest bin if there is none.
    A value with no matching bin contributes 0 points.
    """
    base_points = scorecard.where(F.col("column_name") == INTERCEPT).first().points
    binned_df, points_cols = _lookup_bin_values(
        df, scorecard.where(F.col("column_name") != INTERCEPT), "points"
    )
    points_df = binned_df.select(
        quoted(roles.key),
        F.array(*points_cols.values()).cast("array<double>").alias("found"),
    )
    total_points = F.aggregate(
        F.array_compact("found"), F.lit(base_points), lambda acc, x: acc + x
    )
    margin = (F.col("points") - BASE_POINTS) / _POINTS_PER_LOG_ODDS - math.log(
        BASE_ODDS
    )
    return points_df.withColumn("points", total_points).select(
        quoted(roles.key),
        F.lit(len(points_cols)).alias("n_features"),
        (len(points_cols) - F.size(F.array_compact("found"))).alias("n_ungrouped"),
        sigmoid(margin).alias("probability"),
        "points",
    )


def _lookup_bin_values(
    df: DataFrame, bins_df: DataFrame, value_col: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` with lookups joined and, per feature, an expression for the matching bin's `value_col` (or null).

    Only numeric bins and category tables small enough to inline are collected to the driver. The rest are joined.
    """
    is_category = F.col("category").isNotNull()
    lookup_sizes = (
        bins_df.where(is_category)
        .groupBy("column_name")
        .agg(F.count("*"), F.sum(F.octet_length("category")))
    )
    joined_features = select_tables_to_join(
        {
            name: (count, n_bytes)
            for name, count, n_bytes in sorted(lookup_sizes.collect())
        }
    )
    inline_bins_df = bins_df.where(
        ~(is_category & F.col("column_name").isin(joined_features))
    )

    category_lookups: dict[str, dict[str, float]] = {}
    numeric_lookups: dict[str, dict[float | None, float]] = {}
    for name, category, lower_bound, bin_value in inline_bins_df.select(
        "column_name", "category", "least_value", value_col
    ).collect():
        lookup, key = (
            (numeric_lookups, lower_bound)
            if category is None
            else (category_lookups, category)
        )
        lookup.setdefault(name, {})[key] = bin_value

    columns = {
        name: _numeric_bin_lookup(name, lookup)
        for name, lookup in numeric_lookups.items()
    }
    for name, lookup in category_lookups.items():
        columns[name] = F.nanvl(
            lookup_literal(F.expr(filled_category(name)), lookup, math.nan),
            F.lit(None).cast("double"),
        )
    for index, name in enumerate(joined_features):
        lookup_df = bins_df.where(F.col("column_name") == name).select(
            "category", value_col
        )
        lookup_df = lookup_df.toDF("_category", f"_group_{index}")
        df = df.join(
            lookup_df, F.expr(filled_category(name)) == F.col("_category"), "left"
        ).drop("_category")
        columns[name] = F.col(f"_group_{index}")
    return df, dict(sorted(columns.items()))


def _numeric_bin_lookup(name: str, bin_values: dict[float | None, float]) -> Column:
    x = F.expr(number(name))
    lower_bounds = sorted(bound for bound in bin_values if bound is not None)
    bin_value = F.lit(bin_values[lower_bounds[0]] if lower_bounds else None).cast(
        "double"
    )
    for bound in lower_bounds[1:]:
        bin_value = F.when(x >= bound, bin_values[bound]).otherwise(bin_value)
    return F.when(
        x.isNull() | F.isnan(x), F.lit(bin_values.get(None)).cast("double")
    ).otherwise(bin_value)
