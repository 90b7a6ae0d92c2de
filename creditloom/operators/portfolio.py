"""Loan portfolio loss simulation with correlated defaults, using the one-factor model (Vasicek, 2002).

A loan defaults if sqrt(r) Z + sqrt(1 - r) E is below the normal quantile of its default probability. Z is the
systematic factor, which takes evenly spaced quantiles across scenarios, and E is the borrower's idiosyncratic shock.

Sampling E for every loan in every scenario would cost O(loans * scenarios). However, one draw determines the value of
Z below which the loan defaults, so a single addition covers many scenarios. The number of draws depends on the loan's
weight in its group: one per scenario if it is one of a few loans, and just one if it is one of millions. Every
scenario is still an exact realization of the model, and the cost grows only with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import filled_category, finite_or_zero, quoted
from creditloom.functions.hashing import SEED, derive_random_bits
from creditloom.operators.lookups import CategoryLookup
from creditloom.session import reliable_checkpoint

# Enough scenarios to keep the standard error of the estimated 99th percentile's rank within 0.06 percentage points.
NUM_SCENARIOS = 1 << 15

# Each group's scenarios are aggregated in slices of this size to spread a large group across several tasks.
_SCENARIOS_PER_SLICE = 1 << 10
_MAX_BUFFERED_GROUPS = 128
_MAX_DRAWS_PER_CHUNK = 1 << 18
# A loan whose default variance p * (1 - p) is below this gets a single draw, regardless of its weight.
_PROBABILITY_EPSILON = 1e-15


def forecast_losses(
    scored_df: DataFrame,
    key: str,
    group_col: str,
    exposure_col: str,
    correlation: float = 0.15,
    percentiles: Sequence[int] = (50, 95, 99),
    seed: int = SEED,
) -> DataFrame:
    """Forecast losses for each category of `group_col`, plus a grand total row with a null category. Returns
    `n_rows`, the total `exposure`, the exact `expected_loss` and the simulated `loss_p<percentile>` columns.

    `scored_df` must contain each loan's default `probability`. A default loses the full exposure, which is treated
    as 0 unless it is finite and positive. Draws are seeded by `key`, so they do not depend on the file layout.
    Empty input returns a single row of zeros.
    """
    if not 0 < correlation < 1:
        raise ValueError("the correlation must lie between 0 and 1")
    loan_exprs = (
        f"{filled_category(group_col)} AS category",
        f"greatest({finite_or_zero(exposure_col)}, 0D) AS exposure",
        "probability",
    )
    loans_df = reliable_checkpoint(
        scored_df.selectExpr(f"xxhash64({quoted(key)}, {seed}) AS draw", *loan_exprs)
    )
    groups_df = reliable_checkpoint(
        loans_df.groupBy("category").agg(
            F.count("*").alias("n_rows"),
            F.sum("exposure").alias("exposure"),
            F.expr("sum(exposure * probability) AS expected_loss"),
            F.expr("sum(exposure * probability * (1 - probability)) AS value"),
        )
    )
    risk_lookup = CategoryLookup.of(
        groups_df.selectExpr(
            "'category' AS column_name", "category", "value", "-n_rows AS rank"
        )
    )
    at_risk_df = risk_lookup.prepared(
        loans_df.where("exposure > 0 AND probability > 0"), "draw"
    )
    inputs_df = at_risk_df.select(
        *loans_df.columns, risk_lookup.value("category", 0.0).alias("at_stake")
    )
    slices_df = inputs_df.mapInArrow(
        partial(_simulate_partition, correlation),
        "category string, slice bigint, losses array<double>",
    )

    # Each task pre-aggregates its slices before the shuffle, both per group and for the grand total.
    sum_losses = vector_to_array(Summarizer.sum(array_to_vector("losses"))).alias(
        "losses"
    )
    exploded_df = slices_df.withColumn(
        "category", F.explode(F.array("category", F.lit(None)))
    )
    by_group = (
        exploded_df.groupBy(F.col("category").alias("group"), "slice")
        .agg(sum_losses)
        .groupBy("group")
    )
    sorted_losses_df = by_group.agg(
        F.sort_array(F.flatten(F.collect_list("losses"))).alias("losses")
    )
    ranks = {
        f"loss_p{percent}": max(math.ceil(percent * NUM_SCENARIOS / 100) - 1, 0)
        for percent in percentiles
    }
    percentiles_df = sorted_losses_df.select(
        "group", *(F.col("losses")[rank].alias(name) for name, rank in ranks.items())
    )

    totals_df = groups_df.drop("value")
    grand_total_df = totals_df.selectExpr(
        "NULL", *(f"coalesce(sum({name}), 0)" for name in totals_df.columns[1:])
    )
    joined_df = totals_df.union(grand_total_df).join(
        percentiles_df, F.col("category").eqNullSafe(F.col("group")), "left"
    )
    capped_losses = (
        f"least(coalesce({name}, 0D), exposure) AS {name}" for name in ranks
    )
    return joined_df.selectExpr(
        f"category AS {quoted(group_col)}", *totals_df.columns[1:], *capped_losses
    )


def _simulate_partition(
    correlation: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        groups = batch["category"].dictionary_encode()
        columns = [
            batch[name].to_numpy()
            for name in ("draw", "probability", "exposure", "at_stake")
        ]
        for group_index, name in enumerate(groups.dictionary.to_pylist()):
            mask = groups.indices.to_numpy() == group_index
            totals[name] = totals.get(name, 0) + _simulate_group_losses(
                correlation, *(column[mask] for column in columns)
            )
            if len(totals) > _MAX_BUFFERED_GROUPS:
                yield _to_sliced_batch(*totals.popitem())
    yield from (_to_sliced_batch(*entry) for entry in totals.items())


def _to_sliced_batch(category: str, losses: np.ndarray) -> pa.RecordBatch:
    slices = pa.ListArray.from_arrays(
        np.arange(0, NUM_SCENARIOS + 1, _SCENARIOS_PER_SLICE, dtype=np.int32), losses
    )
    return pa.record_batch(
        {
            "category": [category] * len(slices),
            "slice": np.arange(len(slices)),
            "losses": slices,
        }
    )


def _simulate_group_losses(
    correlation: float,
    seeds: np.ndarray,
    probability: np.ndarray,
    exposure: np.ndarray,
    group_risk: np.ndarray,
) -> np.ndarray:
    """Simulate per-scenario losses for a batch of loans from one group, starting with the worst systematic factor.

    For a loan with d draws, scenario s uses draw s mod d. This reuse adds at most about `group_risk` / 256 of noise
    to a percentile, where `group_risk` approximates the change in loss per standard deviation of the systematic factor.
    """
    clipped_prob = probability.clip(math.ulp(0), math.nextafter(1, 0))
    threshold = np.fromiter(
        map(NormalDist().inv_cdf, clipped_prob.tolist()), float, len(clipped_prob)
    )
    weight = (
        exposure
        / np.maximum(group_risk, exposure)
        * (probability * (1 - probability) > _PROBABILITY_EPSILON)
    )
    n_draws = 2 ** np.ceil(
        np.log2((2 * NUM_SCENARIOS * weight).clip(1, NUM_SCENARIOS))
    ).astype(int)

    losses = np.zeros(NUM_SCENARIOS)
    for count in np.unique(n_draws):
        draw_idx = np.arange(count)
        loan_idx = np.flatnonzero(n_draws == count)
        loss_deltas = np.zeros(NUM_SCENARIOS + count)
        for chunk in np.array_split(
            loan_idx, math.ceil(len(loan_idx) * count / _MAX_DRAWS_PER_CHUNK)
        ):
            shocks = _box_muller(derive_random_bits(seeds[chunk, None], draw_idx))
            critical_factor = (
                threshold[chunk, None] - math.sqrt(1 - correlation) * shocks
            ) / math.sqrt(correlation)
            n_defaults = (
                np.searchsorted(_systematic_factors(), critical_factor)
                - draw_idx
                + count
                - 1
            ) // count
            np.add.at(
                loss_deltas,
                (n_defaults * count + draw_idx).ravel(),
                np.repeat(exposure[chunk], count),
            )
        losses += loss_deltas.reshape(-1, count)[:0:-1].cumsum(axis=0)[::-1].ravel()
    return losses


@cache
def _systematic_factors() -> np.ndarray:
    return np.fromiter(
        map(NormalDist().inv_cdf, (np.arange(NUM_SCENARIOS) + 0.5) / NUM_SCENARIOS),
        float,
    )


def _box_muller(bits: np.ndarray) -> np.ndarray:
    """Convert 64-bit random integers to standard normal samples using the Box-Muller transform."""
    u1 = ((bits >> 32) + 0.5) / 2**32
    u2 = (bits & 0xFFFFFFFF) / 2**32
    return np.sqrt(-2 * np.log(u1)) * np.cos(2 * math.pi * u2)
