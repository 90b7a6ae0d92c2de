"""Inline small lookup tables as literals to avoid a join or UDF."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inlined lookup tables are shipped with every task, so these limits cap their combined size per expression.
MAX_INLINE_KEYS = 10_000
MAX_INLINE_BYTES = 4 * 2**20

MAX_MAP_KEYS = 256
KEYS_PER_BUCKET = 8


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from JSON, so it is sent to the JVM in one call and parsed once by Catalyst."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_literal(
    key_col: Column, table: Mapping[str, float], default: float
) -> Column:
    """Look up a non-null `key_col` in `table` and return its value, or `default` if missing, as a double.

    Spark scans map literals linearly. Above `MAX_MAP_KEYS`, keys are hashed into small buckets,
    which keeps the per-row cost constant regardless of table size.
    """
    if len(table) <= MAX_MAP_KEYS:
        lookup_map = F.map_from_arrays(
            constant_array(table.keys(), "string"),
            constant_array(table.values(), "double"),
        )
        return F.coalesce(F.try_element_at(lookup_map, key_col), F.lit(float(default)))

    buckets: list[list[str]] = [[] for _ in range(len(table) // KEYS_PER_BUCKET + 1)]
    for key in table:
        buckets[zlib.crc32(key.encode()) % len(buckets)].append(key)
    values = [
        [float(default), *(float(table[key]) for key in bucket)] for bucket in buckets
    ]

    bucket_index = (F.crc32(key_col) % len(buckets)).cast("int")
    position = F.array_position(
        constant_array(buckets, "array<string>")[bucket_index], key_col
    ).cast("int")
    return constant_array(values, "array<double>")[bucket_index][position]


def select_tables_to_join(table_sizes: Mapping[str, tuple[int, int]]) -> list[str]:
    """Given (key count, bytes) per table, return the tables to join so that the smaller ones can be inlined."""
    total_keys, total_bytes, tables_to_join = 0, 0, []
    for name, (n_keys, n_bytes) in sorted(
        table_sizes.items(), key=lambda entry: entry[1][0]
    ):
        if (
            total_keys + n_keys <= MAX_INLINE_KEYS
            and total_bytes + n_bytes <= MAX_INLINE_BYTES
        ):
            total_keys = total_keys + n_keys
            total_bytes = total_bytes + n_bytes
        else:
            tables_to_join.append(name)
    return tables_to_join
