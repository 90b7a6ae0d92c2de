"""Random assignment of rows that depends on their key alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 1234
NUM_BUCKETS = 10_000


def hash_bucket(
    key: str, purpose: str, seed: int = SEED, buckets: int = NUM_BUCKETS
) -> Column:
    """A number below `buckets`, from the first 32 bits of the MD5 of '<seed>:<purpose>:<key>'.

    It is the same on every run, cluster and file layout, and any other tool can recompute it.
    Different purposes give independent numbers, so a sample can be split again.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def derive_random_bits(draws: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
    """Inside a task: 64 fresh random bits for each `turn`, from a 64-bit hash of each row's key."""
    mixed = draws.view(np.uint64) + np.atleast_1d(turn).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> shift) * np.uint64(factor)
    return mixed ^ mixed >> 31
