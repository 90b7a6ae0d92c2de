"""Splittable reader for CSV files with line breaks in quoted fields, with the same parallelism as a text read.

A task that starts in the middle of a file cannot know whether it is inside a quoted field, so it tracks the quote state
for both cases. The driver then resolves the actual state from one summary row per input split (the byte range that a
task reads). Only multiline records are shuffled for reassembly; single-line records stay in their partition.

A line is identified by its split offset and its line number within the split. A record uses the ID of its first line.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.session import reliable_checkpoint, collect_at_most, create_local_df

# Matches a non-blank character. The first line of a file that contains one is the header.
_NON_BLANK_PLACEHOLDER = r"[^\x00-\x20]"

# At the default split size of 128 MB, this limit allows more than 100 TB of input.
MAX_SPLITS = 1_000_000
# A quoted field that spans entire splits totalling more than this many bytes is treated as malformed.
MAX_QUOTED_BYTES = 64 * 2**20

# A quote opens only at the start of a field, and an escaped (doubled) quote does not close it.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)

# `first` is the record's first line number (-1 if in an earlier split); `is_open` is whether the record continues.
_QUOTE_STATE_TYPE = "struct<first: bigint, is_open: boolean>"
_LINE_STATE_SCHEMA = (
    f"number bigint, from_outside {_QUOTE_STATE_TYPE}, from_inside {_QUOTE_STATE_TYPE}"
)
_SPLIT_BOUNDARY_SCHEMA = (
    "file string, split bigint, unfinished array<bigint>, header array<bigint>"
)


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per CSV record under `path`, with columns `file`, `is_header` and `value` (the raw text).

    Records end in LF or CRLF, and line breaks inside quotes are preserved. The files are read eagerly and
    checkpointed. Raises ValueError if a quote is never closed.
    """
    lines = reliable_checkpoint(_with_quote_states(spark.read.text(path, lineSep="\n")))
    lines = lines.join(
        F.broadcast(
            create_local_df(
                spark, _resolve_split_boundaries(lines), _SPLIT_BOUNDARY_SCHEMA
            )
        ),
        ["file", "split"],
    )

    quote_state = F.when(F.isnull("unfinished"), F.col("from_outside")).otherwise(
        F.col("from_inside")
    )
    record_id = F.when(quote_state["first"] < 0, F.col("unfinished")).otherwise(
        F.array("split", quote_state["first"])
    )
    lines = lines.withColumns(
        {"record": record_id, "is_header": record_id.eqNullSafe(F.col("header"))}
    )
    is_single_line = (quote_state["first"] == F.col("number")) & ~quote_state["is_open"]

    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "number", "value")))[
        "value"
    ]
    multiline_df = (
        lines.where(~is_single_line)
        .groupBy("file", "is_header", "record")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    # Spark may push a caller's filter ahead of this one, so partial records are set to null before they are dropped.
    single_line_df = lines.select(
        "file", "is_header", F.when(is_single_line, F.col("value")).alias("value")
    ).dropna(subset="value")
    return single_line_df.union(multiline_df.drop("record")).withColumn(
        "value", F.regexp_replace("value", r"\r\z", "")
    )


def _with_quote_states(text_df: DataFrame) -> DataFrame:
    """Add each line's `file`, `split` and `number`, and its quote state for both possible start states of the split."""
    line = F.col("value")
    lines = text_df.selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    )
    opens_quote = line.rlike(_ENDS_IN_QUOTES_PATTERN)
    stays_open = F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)
    udf_input = F.struct(F.xxhash64("file", "split"), opens_quote, stays_open)
    states_df = lines.withColumn(
        "followed",
        F.arrow_udf(_track_quote_states, _LINE_STATE_SCHEMA).asNondeterministic()(
            udf_input
        ),
    )
    return states_df.select(*lines.columns, "followed.*")


def _track_quote_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    current_split = None
    for batch in filter(len, batches):
        split_ids, opens_quote, stays_open = (
            column.to_numpy(zero_copy_only=False) for column in batch.flatten()
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(batch)]
        ):
            if split_ids[start] != current_split:
                current_split, n_lines, last_states = (
                    split_ids[start],
                    0,
                    [(-1, False), (-1, True)],
                )
            numbers = n_lines + np.arange(stop - start)
            line_states = [
                _propagate_quote_state(
                    numbers, opens_quote[start:stop], stays_open[start:stop], *state
                )
                for state in last_states
            ]
            n_lines, last_states = numbers[-1] + 1, [
                (first[-1], is_open[-1]) for first, is_open in line_states
            ]
            structs = (
                pa.StructArray.from_arrays(arrays, ["first", "is_open"])
                for arrays in line_states
            )
            yield pa.StructArray.from_arrays(
                [numbers, *structs], ["number", "from_outside", "from_inside"]
            )


def _propagate_quote_state(
    numbers: np.ndarray,
    opens_quote: np.ndarray,
    stays_open: np.ndarray,
    first: int,
    is_open: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `first` and `is_open` for consecutive lines, given their values for the preceding line.

    Each line either preserves the quote state, toggles it, or resets it to a fixed value. The state after a line is
    therefore the state after the most recent reset, toggled once for each toggling line since then.
    """
    opens_quote = np.append(is_open, opens_quote)
    stays_open = np.append(is_open, stays_open)
    toggle_counts = np.cumsum(opens_quote & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.arange(len(opens_quote)) * (opens_quote == stays_open)
    )
    in_quotes = (
        opens_quote[last_reset] + toggle_counts - toggle_counts[last_reset]
    ) % 2 == 1
    return (
        np.maximum.accumulate(np.where(in_quotes[:-1], first, numbers)),
        in_quotes[1:],
    )


def _resolve_split_boundaries(lines: DataFrame) -> Iterator[tuple]:
    """Yield one row per split, with the IDs of the record still open at its start (if any) and of its file's header."""
    summary_df = lines.groupBy("file", "split").agg(
        F.max_by(F.struct("from_outside", "from_inside"), "number").alias("last"),
        F.min(
            F.when(
                F.col("value").rlike(_NON_BLANK_PLACEHOLDER), F.array("split", "number")
            )
        ).alias("first_visible"),
        F.sum(F.octet_length("value") + 1).alias("n_bytes"),
    )
    sorted_splits = sorted(
        collect_at_most(summary_df, MAX_SPLITS, "the list of splits"),
        key=lambda row: row[:2],
    )
    for file, splits in groupby(sorted_splits, lambda row: row.file):
        open_record_id = None
        header_id = None
        quoted_bytes = 0
        for row in splits:
            header_id = header_id or row.first_visible
            yield file, row.split, open_record_id, header_id
            end_state = (
                row.last.from_inside if open_record_id else row.last.from_outside
            )
            if not end_state.is_open or end_state.first >= 0:
                open_record_id = (
                    [row.split, end_state.first] if end_state.is_open else None
                )
                quoted_bytes = 0
            elif (quoted_bytes := quoted_bytes + row.n_bytes) > MAX_QUOTED_BYTES:
                break
        if open_record_id:
            raise ValueError(
                f"a quote that opens after byte {open_record_id[0]} of {file} is not closed"
            )
