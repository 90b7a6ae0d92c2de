"""Conversion of array columns to NumPy matrices on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists of doubles to a matrix; null elements become NaN."""
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(rows), len(values) // max(len(rows), 1))
