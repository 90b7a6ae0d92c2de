"""Validation of CSV exports, flagging lines that would break or distort training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.catalog import ID, LABEL_COL
from creditloom.functions.cleaning import typed_array_sql, quoted
from creditloom.session import reliable_checkpoint
from creditloom.sources.csv import (
    CORRUPT_RECORD_COLUMN,
    is_present_sql,
    parse_records,
    cast_field_sql,
)

LINE_ID = "line_id"
LINE = "line"
REASON = "reason"

MAX_BROADCAST_IDS = 1_000_000


def validate_lines(
    lines_df: DataFrame,
    column_types: Mapping[str, str],
    id_col: str = ID,
    label_col: str = LABEL_COL,
) -> DataFrame:
    """Parse each non-empty line into typed fields and set `reason` to its first failed check, or null if valid.

    `lines_df` has the columns `line_id` and `line`; `column_types` is in header order. The reasons are
    'too_many_fields', 'bad_id', 'bad_target' and 'bad_value'.
    """
    names_by_lowercase = {name.lower(): name for name in column_types}
    if id_col.lower() not in names_by_lowercase:
        raise ValueError(f"the header has no column {id_col!r}")
    label_col = names_by_lowercase.get(label_col.lower())
    non_string_cols = [
        name for name, data_type in column_types.items() if data_type != "string"
    ]
    raw_values_sql = typed_array_sql(map(quoted, non_string_cols), "STRING")

    typed_df = parse_records(
        lines_df.select(LINE_ID, LINE), list(column_types)
    ).selectExpr(
        LINE_ID,
        LINE,
        *(
            f"{cast_field_sql(name, data_type)} AS {quoted(name)}"
            for name, data_type in column_types.items()
        ),
        f"{CORRUPT_RECORD_COLUMN} IS NOT NULL AS _too_long",
        (
            f"coalesce({quoted(label_col)} IN ('0', '1'), false) AS _has_label"
            if label_col
            else "true AS _has_label"
        ),
        f"size(filter({raw_values_sql}, text -> {is_present_sql('text')})) AS _present",
    )
    # A failed cast yields null, leaving fewer non-null values than were present before casting.
    not_null_flags_sql = typed_array_sql(
        (f"{quoted(name)} IS NOT NULL" for name in non_string_cols), "BOOLEAN"
    )
    reason_sql = f"""CASE WHEN _too_long THEN 'too_many_fields'
                      WHEN {quoted(names_by_lowercase[id_col.lower()])} IS NULL THEN 'bad_id'
                      WHEN NOT _has_label THEN 'bad_target'
                      WHEN size(array_remove({not_null_flags_sql}, false)) < _present THEN 'bad_value' END"""
    return typed_df.withColumn(REASON, F.expr(reason_sql)).drop(
        "_too_long", "_has_label", "_present"
    )


def flag_duplicate_ids(
    validated_df: DataFrame, id_col: str = ID, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Set `reason` to 'repeated_id' on each valid line whose ID appears on an earlier valid line.

    IDs are counted with map-side aggregation. Up to `max_broadcast` duplicate IDs are broadcast, which avoids
    shuffling the lines. Beyond that, first occurrences are joined back on `line_id`, so a hot ID cannot skew the join.
    """
    valid_df = validated_df.where(F.col(REASON).isNull())
    invalid_df = validated_df.where(F.col(REASON).isNotNull())
    first_lines_df = valid_df.groupBy(id_col).agg(
        F.min(LINE_ID).alias("_first"), F.count("*").alias("_lines")
    )
    duplicate_ids_df = reliable_checkpoint(first_lines_df.where("_lines > 1"))
    if duplicate_ids_df.count() <= max_broadcast:
        joined_df = valid_df.join(F.broadcast(duplicate_ids_df), id_col, "left")
        is_duplicate = F.col(LINE_ID) > F.col("_first")
    else:
        joined_df = valid_df.join(
            first_lines_df.select("_first"), F.col(LINE_ID) == F.col("_first"), "left"
        )
        is_duplicate = F.isnull("_first")
    flagged_df = joined_df.withColumn(REASON, F.when(is_duplicate, "repeated_id"))
    return flagged_df.select(*map(quoted, validated_df.columns)).union(invalid_df)
