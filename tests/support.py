"""Shared test helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_reference_sql(sql: str, data_root: str | Path) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables under `data_root`."""
    with duckdb.connect() as connection:
        for path in Path(data_root).glob("*.parquet"):
            files = path if path.is_file() else path / "*.parquet"
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names and rows, ignoring row order. Floats are compared with relative `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of `df` as a sorted list of tuples."""
    return _sorted_rows(df.toArrow())


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(list(labels))
    scores = np.asarray(list(scores))
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    exact_mask = [not pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: Sequence) -> tuple:
        cells = [
            (value is not None, value if value is not None and value == value else 0)
            for value in row
        ]
        return [
            cell for cell, is_exact in zip(cells, exact_mask, strict=True) if is_exact
        ], cells

    return sorted(rows, key=sort_key)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
