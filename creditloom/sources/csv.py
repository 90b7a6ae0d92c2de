"""Read CSV files with headers into typed DataFrames.

Spark parses every field as a string, and this module handles missing values and type inference.
Spark's own inference and casts are too lenient: they accept 'Y' as a boolean, '1d' as a double and
date strings as dates, which would silently change a column's role in the models.

Files are read as raw lines so that conversion, validation and streaming share the same skipping and parsing rules.
Spark's CSV reader would also skip a line of control characters, hiding a corrupt record.

A *records* DataFrame has one string column per header field, plus `CORRUPT_RECORD_COLUMN`, which holds the
raw line if it has more fields than the header and is null otherwise.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creditloom.functions.cleaning import typed_array_sql, quoted, text_literal
from creditloom.session import create_local_df
from creditloom.sources.quoted_lines import (
    _NON_BLANK_PLACEHOLDER,
    read_multiline_records,
)

# Strings treated as missing, in addition to the empty field. 'None' is treated as a regular string.
DEFAULT_NA_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Regexes that match valid literals of each type.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
TYPE_PATTERNS = {
    "tinyint": INTEGER_PATTERN,
    "smallint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "float": DECIMAL_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}

CORRUPT_RECORD_COLUMN = "_excess_line"

# Default pattern for lines to skip: empty lines and lines containing only spaces and tabs.
BLANK_LINE_PATTERN = r"\A[ \t]*+\z"

# Directory next to the converted tables that holds each table's lines with too many fields.
REJECTED = "rejected"

# Quotes are escaped by doubling. Column pruning is disabled because it would stop Spark from detecting extra fields.
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
}
_LINE_COLUMN = "_line"

# Field kinds used for type inference: missing, integer, decimal, boolean and string.
_GAP, _WHOLE, _DECIMAL, _TRUTH, _TEXT = range(5)
# Matches a field that is guaranteed to end at the next unquoted comma.
_SIMPLE_FIELD_PATTERN = r'"(?:[^"\x00]++|"")*+"|[^,"\r\n\x00]*+'


class CsvLines(NamedTuple):
    """The raw data `lines` of a CSV file, excluding the header, and its column `names`."""

    lines: DataFrame
    names: Sequence[str]

    def records(self, skip: str = BLANK_LINE_PATTERN) -> DataFrame:
        """Parse the lines that do not match `skip` into records. Short lines are padded with nulls."""
        return parse_records(self.lines, self.names, _LINE_COLUMN, skip).drop(
            _LINE_COLUMN
        )


def split_header(spark: SparkSession, header_line: str) -> list[str]:
    """Split a header line into fields, which may be empty or duplicated."""
    header_df = create_local_df(spark, [(header_line,)], "line string")
    placeholder_names = [f"_{index}" for index in range(header_line.count(",") + 1)]
    fields, n_fields = header_df.select(
        _parse_csv_line("line", placeholder_names), _field_count("line")
    ).first()
    return [field or "" for field in fields[:n_fields]]


def column_names(header: Sequence[str]) -> list[str]:
    """Return a unique column name for each header field, following the pandas naming convention.

    An empty field becomes 'Unnamed: <index>'. A case-insensitive duplicate gets the first unused suffix '.1', '.2', ...
    """
    base_names = [field or f"Unnamed: {index}" for index, field in enumerate(header)]
    reserved = {name.lower() for name in base_names}
    used = {CORRUPT_RECORD_COLUMN, _LINE_COLUMN}
    names = []
    for name in base_names:
        candidates = (f"{name}.{suffix}" for suffix in itertools.count(1))
        available = (
            candidate
            for candidate in candidates
            if candidate.lower() not in used | reserved
        )
        names.append(next(available) if name.lower() in used else name)
        used.add(names[-1].lower())
    return names


def read_lines(spark: SparkSession, path: str, multi_line: bool = False) -> CsvLines:
    """Read the data lines of a CSV file, or of a directory of files that all start with the same header.

    `multi_line` allows line breaks inside quoted fields, at the cost of checkpointing the lines. Raises ValueError
    if no header is found.
    """
    lines = read_multiline_records(spark, path) if multi_line else spark.read.text(path)
    header_row = lines.where(
        "is_header" if multi_line else F.col("value").rlike(_NON_BLANK_PLACEHOLDER)
    ).first()
    if header_row is None:
        raise ValueError(f"{path} has no header")
    return _extract_data_lines(
        lines if multi_line else _flag_header_lines(lines),
        split_header(spark, header_row.value),
    )


def read_records(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    skip: str = BLANK_LINE_PATTERN,
) -> DataFrame:
    """Read lines with `read_lines` and parse them into records, ignoring lines that match `skip`."""
    return read_lines(spark, path, multi_line).records(skip)


def stream_records(
    reader: DataStreamReader,
    input_dir: str,
    header: Sequence[str],
    skip: str = BLANK_LINE_PATTERN,
) -> DataFrame:
    """Stream records from files arriving in `input_dir`. A file with a different header fails the query."""
    return _extract_data_lines(
        _flag_header_lines(reader.text(input_dir)), header
    ).records(skip)


def parse_records(
    lines: DataFrame,
    names: Sequence[str],
    line: str = "line",
    skip: str = BLANK_LINE_PATTERN,
) -> DataFrame:
    """Parse the raw data lines that do not match `skip` into records, keeping the input columns."""
    parsed_df = lines.where(~F.col(line).rlike(skip)).select(
        "*", F.inline_outer(F.array(_parse_csv_line(line, names)))
    )
    # Spark flags lines with too few or too many fields as corrupt; only too many fields is an error here.
    return parsed_df.withColumn(
        CORRUPT_RECORD_COLUMN,
        F.when(
            _field_count(CORRUPT_RECORD_COLUMN) > len(names),
            F.col(CORRUPT_RECORD_COLUMN),
        ),
    )


def read_rejected(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the rejected lines of a file with no multiline fields, parsing only lines with enough commas."""
    lines = spark.read.text(path).select(F.col("value").alias(_LINE_COLUMN))
    comma_count = F.octet_length(_LINE_COLUMN) - F.octet_length(
        F.replace(_LINE_COLUMN, F.lit(","))
    )
    return get_rejected_lines(
        parse_records(lines.where(comma_count >= len(names)), names, _LINE_COLUMN)
    )


def filter_well_formed(records_df: DataFrame) -> DataFrame:
    """Return the records that have no more fields than the header."""
    return records_df.where(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(
        CORRUPT_RECORD_COLUMN
    )


def get_rejected_lines(records_df: DataFrame) -> DataFrame:
    """Return the raw text of the lines that have more fields than the header."""
    return records_df.where(F.col(CORRUPT_RECORD_COLUMN).isNotNull()).select(
        F.col(CORRUPT_RECORD_COLUMN).alias("line")
    )


def is_present_sql(name: str, missing: Sequence[str] = DEFAULT_NA_VALUES) -> str:
    """Return a SQL predicate that is true if the field has a value, and false or null if it is missing."""
    return f"({quoted(name)} NOT IN ({', '.join(map(text_literal, ('', *missing)))}))"


def cast_field_sql(
    name: str, data_type: str, missing: Sequence[str] = DEFAULT_NA_VALUES
) -> str:
    """Return a SQL expression that casts a field to `data_type`, with null for missing or invalid values."""
    field = quoted(name)
    if data_type not in TYPE_PATTERNS:
        return f"IF({is_present_sql(name, missing)}, try_cast({field} AS {data_type}), NULL)"
    is_valid = f"{field} RLIKE r'{TYPE_PATTERNS[data_type]}'"
    if custom_na_values := [
        na_value for na_value in missing if na_value not in DEFAULT_NA_VALUES
    ]:
        is_valid = f"{is_valid} AND {is_present_sql(name, custom_na_values)}"
    return f"IF({is_valid}, try_cast({field} AS {data_type}), NULL)"


def declared_types(header: Sequence[str], schema: StructType) -> dict[str, str]:
    """Map each of the header's `column_names` to its type in `schema`, defaulting to string."""
    schema_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    return {
        name: schema_types.get(name.lower(), "string") for name in column_names(header)
    }


def infer_types(
    data: CsvLines,
    missing: Sequence[str] = DEFAULT_NA_VALUES,
    n_guessed_from: int = 1000,
) -> tuple[dict[str, str], int]:
    """Infer column types from all well-formed records and count the rejected records in a single pass.

    A column with no values is double. Integer columns are bigint unless they have missing values; other numeric
    columns are double; true/false columns are boolean; everything else is string.

    The first `n_guessed_from` lines are sampled to build a regex for lines that cannot change any inferred type. Only
    lines that do not match it are split into fields, so sampling saves time without affecting the result.
    """
    sample_df = create_local_df(
        data.lines.sparkSession, data.lines.take(n_guessed_from), data.lines.schema
    ).coalesce(1)
    sample_kinds, _ = _field_kinds(data._replace(lines=sample_df), missing)
    preserves_types = F.concat(_LINE_COLUMN, F.lit(",")).rlike(
        _type_preserving_line_pattern(sample_kinds, missing)
    )
    unmatched_kinds, n_rejected = _field_kinds(
        data._replace(lines=data.lines.where(~preserves_types)), missing
    )
    return {
        name: _resolve_column_type(a | b)
        for name, a, b in zip(data.names, sample_kinds, unmatched_kinds, strict=True)
    }, n_rejected


def cast_records(
    records_df: DataFrame,
    types: Mapping[str, str],
    missing: Sequence[str] = DEFAULT_NA_VALUES,
) -> DataFrame:
    """Cast the well-formed records to the given `types`."""
    cast_exprs = (
        f"{cast_field_sql(name, data_type, missing)} AS {quoted(name)}"
        for name, data_type in types.items()
    )
    return filter_well_formed(records_df).selectExpr(*cast_exprs)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: Sequence[str] = DEFAULT_NA_VALUES,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file into a typed DataFrame, dropping lines that have more fields than the header.

    Types are inferred unless `schema` is given, which saves a pass over the data.
    """
    data = read_lines(spark, path, multi_line)
    types = (
        infer_types(data, missing)[0]
        if schema is None
        else declared_types(data.names, schema)
    )
    return cast_records(data.records(), types, missing)


def _field_kinds(data: CsvLines, missing: Sequence[str]) -> tuple[list[set[int]], int]:
    """Return the field kinds found in each column of the well-formed records, and the rejected record count."""
    kind_expr = f"""CASE WHEN {is_present_sql("value", missing)} IS NOT TRUE THEN {_GAP}
                    WHEN {cast_field_sql("value", "bigint", ())} IS NOT NULL THEN {_WHOLE}
                    WHEN value RLIKE r'{DECIMAL_PATTERN}' THEN {_DECIMAL}
                    WHEN value RLIKE r'{BOOLEAN_PATTERN}' THEN {_TRUTH}
                    ELSE {_TEXT} END"""
    # A rejected record explodes to a single row with a null position.
    fields_expr = f"IF({CORRUPT_RECORD_COLUMN} IS NULL, {typed_array_sql(map(quoted, data.names), 'STRING')}, NULL)"
    exploded_df = data.records().selectExpr(
        f"posexplode_outer({fields_expr}) AS (position, value)"
    )
    kinds_by_column = [set() for _ in data.names]
    n_rejected = 0
    for position, kind, count in (
        exploded_df.groupBy("position", F.expr(kind_expr)).count().collect()
    ):
        if position is None:
            n_rejected += count
        else:
            kinds_by_column[position].add(kind)
    return kinds_by_column, n_rejected


def _resolve_column_type(kinds: set[int]) -> str:
    if kinds == {_WHOLE}:
        return "bigint"
    if kinds <= {_GAP, _WHOLE, _DECIMAL}:
        return "double"
    return "boolean" if kinds <= {_GAP, _TRUTH} else "string"


def _type_preserving_line_pattern(
    kinds_by_column: Sequence[set[int]], missing: Sequence[str]
) -> str:
    """Build a regex for lines (with a comma appended) that have one field per column and change no inferred type."""
    field_patterns = (
        f"(?>(?:{_type_preserving_field_pattern(kinds, missing)}),)"
        for kinds in kinds_by_column
    )
    # Java's regex engine recurses over consecutive groups, so nest them to limit stack depth on wide files.
    return (
        r"\A"
        + "".join(
            f"(?>{''.join(chunk)})" for chunk in itertools.batched(field_patterns, 64)
        )
        + r"\z"
    )


def _type_preserving_field_pattern(kinds: set[int], missing: Sequence[str]) -> str:
    """Build a regex for fields that cannot change the type of a column with `kinds`, whatever its other values."""
    if not kinds:
        return "(?!)"
    if (data_type := _resolve_column_type(kinds)) == "string":
        return _SIMPLE_FIELD_PATTERN
    if data_type == "bigint":
        not_na_lookahead = "".join(
            f'(?!{re.escape(na_value)}[,"])'
            for na_value in missing
            if na_value.lstrip("+-").isdigit()
        )
        value_pattern = not_na_lookahead + "[+-]?[0-9]{1,18}+"
    else:
        literal_patterns = (
            []
            if kinds == {_GAP}
            else [TYPE_PATTERNS[data_type].removeprefix(r"\A").removesuffix(r"\z")]
        )
        value_pattern = "|".join(
            [
                *literal_patterns,
                "",
                *(
                    re.escape(na_value)
                    for na_value in missing
                    if re.fullmatch(r"[\w#/<>. -]+", na_value)
                ),
            ]
        )
    return f'{value_pattern}|"(?:{value_pattern})"'


def _flag_header_lines(text_df: DataFrame) -> DataFrame:
    """Return each line (`value`) of a text file scan with its source `file` and an `is_header` flag.

    The scan has no line numbers, and a later line identical to the header counts as data. Headers are therefore
    detected by row order within each task, sending only a hash of each line's file path to the Python UDF.
    """
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & line.rlike(
        _NON_BLANK_PLACEHOLDER
    )
    is_header = F.arrow_udf(_flag_value_changes, "boolean").asNondeterministic()(
        F.when(is_header_candidate, F.xxhash64(file_path))
    )
    return text_df.select(line, file_path.alias("file"), is_header.alias("is_header"))


def _extract_data_lines(flagged_df: DataFrame, header: Sequence[str]) -> CsvLines:
    """Drop the flagged header lines, failing the query if any file's header does not match `header`."""
    line = F.col("value")
    expected_header = F.lower(F.lit(",".join(header).replace('"', "")))
    header_error = F.raise_error(
        F.format_string("%s does not start with the header %s", "file", expected_header)
    )
    is_data = F.when(~F.col("is_header"), True).when(
        F.lower(F.replace(line, F.lit('"'))) != expected_header, header_error
    )
    return CsvLines(
        flagged_df.where(is_data).select(line.alias(_LINE_COLUMN)), column_names(header)
    )


def _flag_value_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each value that differs from the previous non-null value, across batches. Nulls are never flagged."""
    last_value = np.zeros(0, np.int64)
    for batch in batches:
        values = np.append(last_value, batch.drop_null().to_numpy())
        is_first = np.zeros(len(batch), bool)
        has_changed = np.diff(values, prepend=~values[:1]) != 0
        is_first[batch.is_valid().to_numpy(zero_copy_only=False)] = has_changed[
            len(last_value) :
        ]
        last_value = values[-1:]
        yield pa.array(is_first)


def _parse_csv_line(line: str, names: Sequence[str]) -> Column:
    ddl = ", ".join(
        f"{quoted(name)} STRING" for name in (*names, CORRUPT_RECORD_COLUMN)
    )
    return F.from_csv(line, ddl, _CSV_OPTIONS)


def _field_count(line: str) -> Column:
    """Count the fields in a line as the number of unquoted commas plus one."""
    unquoted = F.regexp_replace(line, r'(?<![^,])(?:"[^"]*+")++', "")
    return F.regexp_count(unquoted, F.lit(",")) + 1
