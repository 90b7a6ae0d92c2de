"""Schema-valid edge-case variants of the test tables. All injected values are synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from creditloom.catalog import (
    CSV_FILES_TABLE,
    CSV_LINES_TABLE,
    FEED_TABLE,
    OUTCOMES_TABLE,
    TEST_TABLE,
    TRAIN_TABLE,
    TREES_TABLE,
    WEIGHTS_TABLE,
)

TABLES = (
    TRAIN_TABLE,
    TEST_TABLE,
    FEED_TABLE,
    OUTCOMES_TABLE,
    CSV_FILES_TABLE,
    CSV_LINES_TABLE,
    WEIGHTS_TABLE,
    TREES_TABLE,
)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    None,
    "unknown",
    "it's",
    "back\\slash",
    "${env:HOME}",
    "x" * 60_000,
    "Ａ",
    "\U0001f600",
]
EDGE_CASE_NUMBERS = [None, float("nan"), float("inf"), float("-inf"), -0.0, 0.0, 0.5]


def write_edge_case_tables(source: Path, target: Path) -> Path:
    """Copy the tables as three files each, injecting edge-case values and hot keys that hold a third of the rows."""
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in TABLES}
    rng = np.random.default_rng(7)

    def inject_values(
        name: str,
        column: str,
        values: list,
        fraction: float,
        group_key: str | None = None,
    ) -> None:
        """Overwrite a random `fraction` of a column with `values`; rows sharing `group_key` get the same value."""
        table = tables[name]
        groups = (
            np.arange(len(table))
            if group_key is None
            else pd.factorize(table[group_key].to_numpy())[0]
        )
        is_selected = rng.random(len(table)) < fraction
        value_indices = rng.integers(len(values), size=len(table))
        new_values = [
            values[value_indices[g]] if is_selected[g] else old
            for g, old in zip(groups, table[column].to_pylist(), strict=True)
        ]
        column_index = table.schema.get_field_index(column)
        tables[name] = table.set_column(
            column_index, column, pa.array(new_values, table[column].type)
        )

    for name, group_key in (
        (TRAIN_TABLE, None),
        (TEST_TABLE, None),
        (FEED_TABLE, "message_id"),
    ):
        inject_values(name, "outlet_code", ["HOT-000"], 1 / 3, group_key)
        inject_values(name, "ext_risk_2", [0.25], 1 / 3, group_key)
        inject_values(name, "region_density", [0.1], 1, group_key)
        inject_values(name, "ext_risk_1", [None], 1, group_key)
        for column in ("outlet_code", "loan_purpose"):
            inject_values(name, column, EDGE_CASE_STRINGS, 0.08, group_key)
        for column in ("ext_risk_2", "amt_goods", "bld_area_avg"):
            inject_values(name, column, EDGE_CASE_NUMBERS, 0.05, group_key)
    inject_values(
        FEED_TABLE,
        "sk_id_curr",
        [tables[TEST_TABLE]["sk_id_curr"][0].as_py()],
        1 / 3,
        "message_id",
    )
    inject_values(
        FEED_TABLE,
        "sk_id_curr",
        tables[TRAIN_TABLE]["sk_id_curr"][:9].to_pylist(),
        0.05,
        "message_id",
    )
    inject_values(FEED_TABLE, "changed_at", [None], 0.05, "message_id")
    inject_values(
        OUTCOMES_TABLE,
        "sk_id_curr",
        tables[TRAIN_TABLE]["sk_id_curr"][:20].to_pylist(),
        0.1,
        "outcome_id",
    )
    inject_values(OUTCOMES_TABLE, "observed_at", [None], 0.1, "outcome_id")
    inject_values(
        CSV_LINES_TABLE, "line", [tables[CSV_LINES_TABLE]["line"][3].as_py()], 1 / 3
    )
    inject_values(
        CSV_LINES_TABLE,
        "line",
        ["", ",", "7", '"7","1"', "+8,0", "9,01", "99999999999999999999,1", "," * 200],
        0.2,
    )
    inject_values(
        WEIGHTS_TABLE,
        "column_name",
        ["no_such_column", "target", "sk_id_curr", "ext_risk_3"],
        0.1,
    )
    inject_values(WEIGHTS_TABLE, "category", [None, "unknown", "HOT-000"], 0.1)
    inject_values(
        TREES_TABLE,
        "column_name",
        [None, "no_such_column", "target", "outlet_code", "amt_goods"],
        0.03,
    )
    inject_values(TREES_TABLE, "split_value", [None, 0.0, 1.0, 1.5], 0.03)
    for name in (FEED_TABLE, OUTCOMES_TABLE):
        tables[name] = pa.concat_tables(
            [tables[name], *[tables[name].slice(5, 1)] * (len(tables[name]) // 2)]
        )
    is_root = tables[TREES_TABLE]["node_no"].to_numpy() == 1
    tables[TREES_TABLE] = tables[TREES_TABLE].filter(
        is_root | (rng.random(len(is_root)) > 0.02)
    )

    for name, table in tables.items():
        write_part_files(
            table.take(rng.permutation(len(table))), target / f"{name}.parquet", 3
        )
    return target


def write_empty_tables(source: Path, target: Path) -> Path:
    """Copy the model tables and the CSV file list in full, and write all other tables with their schema only."""
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            (
                table
                if name in (CSV_FILES_TABLE, WEIGHTS_TABLE, TREES_TABLE)
                else table.slice(0, 0)
            ),
            target / f"{name}.parquet",
        )
    return target


def write_part_files(
    table: pa.Table, output_dir: Path, n_parts: int, part_indices: range | None = None
) -> None:
    """Split `table` into `n_parts` Parquet files, writing only those in `part_indices` if given."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for part in part_indices or range(n_parts):
        pq.write_table(
            table.take(np.arange(part, len(table), n_parts)),
            output_dir / f"part-{part}.parquet",
        )


def make_applicants(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate a narrow labelled table of applicants.

    It has missing values, ties, a rare flag, a constant column, a duplicate column and edge-case categories.
    """
    rng = np.random.default_rng(seed)
    debt = rng.random(n_rows).round(3)
    age = rng.integers(20, 70, n_rows)
    shop = rng.choice(
        ["web", "a", "b", "c", "", " ", "it's", None],
        n_rows,
        p=[0.35, 0.2, 0.15, 0.1, 0.05, 0.05, 0.05, 0.05],
    )
    margin = (
        5 * (debt - 0.7)
        + 1.5 * (shop == "a")
        - 0.04 * (age - 40)
        + 2 * ((debt < 0.2) & (age > 55))
    )
    return pd.DataFrame(
        {
            "sk_id_curr": np.arange(n_rows) * 7 + 100,
            "target": (rng.random(n_rows) < 1 / (1 + np.exp(-margin))).astype("int64"),
            "debt": np.where(rng.random(n_rows) < 0.05, np.nan, debt),
            "shop": shop,
            "age": age,
            "age_again": age,
            "income": pd.array(
                np.where(rng.random(n_rows) < 0.3, None, rng.lognormal(11, 1, n_rows)),
                "Float64",
            ),
            "rare": (rng.random(n_rows) < 0.02).astype("int64"),
            "constant": 1.0,
            "consent": pd.array(rng.choice([True, False, None], n_rows), "boolean"),
            "region": rng.choice(["north", "south"], n_rows),
        }
    )


def to_spark(spark: SparkSession, pdf: pd.DataFrame, partitions: int = 4) -> DataFrame:
    """Convert `pdf` to a repartitioned Spark DataFrame, preserving the distinction between NaN and null."""
    columns = {
        name: pa.array(pdf[name], from_pandas=pdf[name].dtype != "float64")
        for name in pdf
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def fill_features(pdf: pd.DataFrame) -> pd.DataFrame:
    """Return the feature columns of `pdf` with missing values imputed as they are for the models."""

    def fill_missing(column: pd.Series) -> pd.Series:
        if column.dtype == object:
            return column.fillna("").replace("", "unknown")
        return column.astype("Float64").fillna(0).astype(float)

    return pdf.drop(columns=["sk_id_curr", "target"]).apply(fill_missing)
