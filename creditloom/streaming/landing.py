"""Exactly-once ingestion of streaming data into Parquet tables.

Spark's file sink records committed files in a metadata log inside the table, and readers see only those files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from creditloom.catalog import CREDIT_COL, ID, LABEL_COL
from creditloom.functions.cleaning import quoted
from creditloom.operators.profile import null_count_per_row
from creditloom.sources import csv
from creditloom.sources.tables import table_path
from creditloom.streaming.runtime import deduplicate_messages, file_stream_reader, start

LANDED, QUARANTINED = "landed", "quarantined"


def ingest_feed(
    feed: DataFrame, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate messages into `landed`, partitioned by `change_date`, or `quarantined` if the ID or time is null."""
    spark = feed.sparkSession
    is_valid = F.col(ID).isNotNull() & F.col("changed_at").isNotNull()
    dated_df = feed.withColumn("change_date", F.col("changed_at").cast("date"))
    # Deduplication shuffles by message ID, so the write is spread over all tasks even when dates are skewed.
    valid_df = deduplicate_messages(dated_df.where(is_valid))
    quarantined_df = deduplicate_messages(dated_df.where(~is_valid))
    return [
        _start_append_query(
            valid_df, output, LANDED, every, folders_by=["change_date"]
        ),
        _start_append_query(quarantined_df, output, QUARANTINED, every),
    ]


def read_ingested_messages(
    spark: SparkSession, output: str, feed_schema: StructType
) -> DataFrame:
    """Return the union of landed and quarantined messages, with the source table's name in `status`."""
    schema = StructType([*feed_schema, StructField("change_date", DateType())])
    landed_df, quarantined_df = (
        spark.read.schema(schema)
        .parquet(table_path(output, name))
        .withColumn("status", F.lit(name))
        for name in (LANDED, QUARANTINED)
    )
    return landed_df.unionByName(quarantined_df)


class CsvIngestion:
    """Streams CSV files from a directory into a Parquet table. All files must have the same `header`.

    Columns are cast to the types declared in `schema`, and values that fail the cast become null. Lines with
    too many fields are written to a table of the same name under `<output>/rejected`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        header: Sequence[str],
        schema: StructType,
    ) -> None:
        self.spark = spark
        self.output = output
        self.name = name
        self.header = header
        self.types = csv.declared_types(header, schema)

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> list[StreamingQuery]:
        """Start ingesting existing and new files in `input_dir`."""
        records = csv.stream_records(
            file_stream_reader(self.spark, files_per_batch), input_dir, self.header
        )
        return [
            _start_append_query(
                csv.cast_records(records, self.types), self.output, self.name, every
            ),
            _start_append_query(
                csv.get_rejected_lines(records),
                f"{self.output}/{csv.REJECTED}",
                self.name,
                every,
            ),
        ]

    def read(self) -> DataFrame:
        """Return the rows ingested so far."""
        ddl = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.types.items()
        )
        return self.spark.read.schema(ddl).parquet(table_path(self.output, self.name))

    def class_counts(self) -> DataFrame:
        """Return the row count, null count and total credit per label (as a string, or 'none' if missing)."""
        df = self.read()
        label_sql, credit_sql = (
            name if name in map(str.lower, self.header) else "NULL"
            for name in (LABEL_COL, CREDIT_COL)
        )
        group_cols = [
            F.lit(self.name).alias("table_name"),
            F.expr(f"coalesce(string({label_sql}), 'none') AS target_value"),
        ]
        return df.groupBy(*group_cols).agg(
            F.count("*").alias("n_rows"),
            F.sum(null_count_per_row(df.columns)).alias("n_null_cells"),
            F.expr(f"sum(double({credit_sql})) AS total_credit"),
        )


def _start_append_query(
    df: DataFrame,
    root: str,
    name: str,
    every: str | None,
    folders_by: Sequence[str] = (),
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path(root, name))
        .partitionBy(list(folders_by))
    )
    return start(df.sparkSession, writer, f"{root}/checkpoints/{name}", every)
