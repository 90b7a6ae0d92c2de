"""Ingest CSV exports into Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.cleaning import number, quoted
from creditloom.operators.cells import join_column_names, melt
from creditloom.operators.profile import schema_report
from creditloom.operators.validation import (
    LINE,
    LINE_ID,
    REASON,
    validate_lines,
    flag_duplicate_ids,
)
from creditloom.session import (
    collect_at_most,
    run_in_parallel,
    create_local_df,
    ensure_parallelism,
)
from creditloom.sources import csv
from creditloom.sources.files import temporary_folder
from creditloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Directory next to the validated tables that holds each table's invalid lines.
QUARANTINE_TABLE = "quarantine"

MAX_FILES = 10_000
MIN_LINES_PER_TASK = 3000

RECONCILIATION_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, "
    "n_rows bigint, n_null bigint, total double, n_rejected bigint"
)
QUARANTINE_SCHEMA = (
    f"{LINE_ID} bigint, file_name string, {REASON} string, {LINE} string"
)


def convert_csv(
    spark: SparkSession,
    paths_by_table: Mapping[str, str],
    staging: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Convert each CSV file in `paths_by_table` to Parquet and return the written tables.

    Types are inferred per file unless `schema` is given. Lines with more fields than the header are
    written to a table of the same name under `<staging>/rejected`. Existing output is overwritten.
    """

    def convert_file(name: str, path: str) -> DataFrame:
        csv_data = csv.read_lines(spark, path, multi_line)
        records = csv_data.records()
        header = csv_data.names
        types, n_rejected = (
            csv.infer_types(csv_data)
            if schema is None
            else (csv.declared_types(header, schema), None)
        )
        rejected_df = (
            csv.get_rejected_lines(records)
            if multi_line
            else csv.read_rejected(spark, path, header)
        )
        if n_rejected == 0:
            rejected_df = rejected_df.limit(0)
        write_tasks = {
            "table": lambda: write_table(
                csv.cast_records(records, types), staging, name
            ),
            "rejected": lambda: write_table(
                rejected_df, f"{staging}/{csv.REJECTED}", name
            ),
        }
        df = run_in_parallel(spark, write_tasks)["table"]
        log.info("converted %s into table %s", path, name)
        return df

    return run_in_parallel(
        spark,
        {
            name: partial(convert_file, name, path)
            for name, path in paths_by_table.items()
        },
    )


def build_reconciliation_report(
    spark: SparkSession, staging: str, table_names: Sequence[str]
) -> DataFrame:
    """Compute control totals per staged table and column for reconciliation with the source system.

    `total` is the sum for numeric columns, the count of true values for booleans and the total length for strings.
    """

    def summarize_table(name: str) -> DataFrame:
        df = read_table(spark, staging, name)
        value_exprs = [
            f"length({quoted(column)})" if dtype == "string" else number(column)
            for column, dtype in df.dtypes
        ]
        stats_df = (
            melt(df, value_exprs, "DOUBLE")
            .groupBy("position")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull("value")).alias("n_null"),
                F.sum("value").alias("total"),
            )
        )
        n_rejected = read_table(spark, f"{staging}/{csv.REJECTED}", name).count()
        return (
            join_column_names(stats_df, df.columns, ["n_rows", "n_null"])
            .join(F.broadcast(schema_report(df)), "column_name")
            .withColumns({"table_name": F.lit(name), "n_rejected": F.lit(n_rejected)})
            .to(StructType.fromDDL(RECONCILIATION_SCHEMA))
        )

    summaries = run_in_parallel(
        spark, {name: partial(summarize_table, name) for name in table_names}
    )
    return reduce(
        DataFrame.union,
        summaries.values(),
        create_local_df(spark, [], RECONCILIATION_SCHEMA),
    )


def validate_export(
    files_df: DataFrame,
    lines_df: DataFrame,
    schema: StructType,
    staging: str,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Write each file's valid lines as a typed table and quarantine the invalid lines with a rejection reason.

    `files_df` has the columns `file_name`, `table_name` and `header_line`; `lines_df` has `line_id`, `file_name`
    and `line`. Every non-blank line is written to exactly one of the two outputs. Returns the quarantined lines.
    """
    spark = lines_df.sparkSession

    def validate_file(file_name: str, table_name: str, header_line: str) -> DataFrame:
        types = csv.declared_types(csv.split_header(spark, header_line), schema)
        # Temporarily rename any fields that collide with the line metadata columns.
        field_names = csv.column_names([LINE_ID, LINE, REASON, *types])[-len(types) :]
        field_types = dict(zip(field_names, types.values(), strict=True))
        file_lines_df = ensure_parallelism(
            lines_df.where(F.col("file_name") == file_name), LINE_ID, MIN_LINES_PER_TASK
        )
        # Parsing is expensive, so materialize the result once and let later steps read typed columns.
        with temporary_folder(spark, "checked-lines") as temp_dir:
            flagged_df = flag_duplicate_ids(
                write_table(
                    validate_lines(file_lines_df, field_types), temp_dir, "lines"
                )
            )
            is_valid = F.col(REASON).isNull()
            valid_df = (
                flagged_df.where(is_valid)
                .select(*map(quoted, field_names))
                .toDF(*types)
            )
            invalid_df = flagged_df.where(~is_valid).select(
                LINE_ID, F.lit(file_name).alias("file_name"), REASON, LINE
            )
            write_tasks = {
                "sound": partial(write_table, valid_df, staging, table_name),
                "faulty": partial(
                    write_table, invalid_df, f"{staging}/{QUARANTINE_TABLE}", table_name
                ),
            }
            return run_in_parallel(spark, write_tasks)["faulty"]

    file_rows = collect_at_most(
        files_df.select("file_name", "table_name", "header_line"),
        max_files,
        "the list of files",
    )
    if len({file.table_name for file in file_rows}) < len(file_rows):
        raise ValueError("two files would become the same table")
    quarantined_by_file = run_in_parallel(
        spark, {file.file_name: partial(validate_file, *file) for file in file_rows}
    )
    return reduce(
        DataFrame.union,
        quarantined_by_file.values(),
        create_local_df(spark, [], QUARANTINE_SCHEMA),
    )
