"""Helpers for the text operator tests. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_ordered(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect the values of `column`, sorted by `key`."""
    return [
        row[1]
        for row in sorted(df.select(key, column).collect(), key=lambda row: row[0])
    ]


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate `count` random words. Duplicates are possible but unlikely."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
