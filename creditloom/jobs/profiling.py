"""Full profiling of published tables and incremental daily profiling of the feed."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import (
    KEY_FEATURE_COLUMNS,
    LABEL_COL,
    MESSAGE_COLUMNS,
    TRAIN_TABLE,
)
from creditloom.functions.cleaning import quoted
from creditloom.operators.histograms import compute_histograms
from creditloom.operators.profile import (
    cumulative_summaries,
    label_distribution,
    numeric_column_names,
    preview,
    schema_report,
    summarize_numeric_columns,
    summarize_string_columns,
)
from creditloom.operators.roles import ColumnRoles
from creditloom.operators.versions import first_per_key, filter_received_between
from creditloom.session import run_in_parallel
from creditloom.sources.batches import BatchStore
from creditloom.sources.files import temporary_folder
from creditloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

DAILY_SUMMARY_SCHEMA = (
    "load_date date, column_name string, n_values bigint, "
    "mean_value double, stddev_value double, min_value double, max_value double"
)


def log_preview(
    df: DataFrame, table_name: str, row_counts: Sequence[int] = (20,)
) -> None:
    """Log the first n rows of a table for each n in `row_counts`."""
    preview_pdf = preview(df, max(row_counts)).toArrow().to_pandas()
    if log.isEnabledFor(logging.INFO):
        for n_rows in row_counts:
            log.info(
                "first %d rows of %s:\n%s",
                n_rows,
                table_name,
                preview_pdf.head(n_rows).to_string(max_colwidth=20),
            )


def profile_table(
    spark: SparkSession,
    data_root: str,
    output_dir: str,
    table_name: str = TRAIN_TABLE,
    label_col: str = LABEL_COL,
    histogram_columns: Sequence[str] = KEY_FEATURE_COLUMNS,
) -> DataFrame:
    """Profile a full table and return one row per section, column and item.

    The sections are 'schema', 'summary', 'label' and 'histogram'. The result is written to the `profile` table
    under `output_dir`, along with the typed tables it is built from; `class_counts` and `histograms` provide
    the chart data.
    """
    df = read_table(spark, data_root, table_name)
    log_preview(df, table_name, (20, 5))
    queries = {
        "number_summary": lambda: summarize_numeric_columns(
            df, numeric_column_names(df)
        ),
        "text_summary": lambda: summarize_string_columns(df),
        "class_counts": lambda: label_distribution(df, label_col),
        "histograms": lambda: compute_histograms(df, histogram_columns),
    }

    def write_result(name: str) -> DataFrame:
        return write_table(queries[name](), output_dir, name)

    numeric_df, string_df, class_counts_df, histograms_df = run_in_parallel(
        spark, {name: partial(write_result, name) for name in queries}
    ).values()
    statistics = {
        f"'{item}'": f"{item}_value" for item in ("mean", "stddev", "min", "max")
    }
    sections = [
        _build_profile_section(
            "schema", schema_report(df), {}, {"'type'": "data_type"}
        ),
        _build_profile_section(
            "summary", numeric_df, {"'count'": "n_values", **statistics}, {}
        ),
        _build_profile_section(
            "summary",
            string_df,
            {"'count'": "n_values"},
            {"'min'": "min_text", "'max'": "max_text"},
        ),
        _build_profile_section(
            "label",
            class_counts_df.withColumn("column_name", F.lit(label_col)),
            {quoted(label_col): "n_rows"},
            {},
        ),
        _build_profile_section("histogram", histograms_df, {"bin_no": "n_rows"}, {}),
    ]
    return write_table(
        reduce(DataFrame.union, sections).coalesce(1), output_dir, "profile"
    )


def _build_profile_section(
    section: str,
    df: DataFrame,
    numeric_items: Mapping[str, str],
    text_items: Mapping[str, str],
) -> DataFrame:
    """Unpivot `df` to one profile row per input row and item. Both mappings pair item and value SQL expressions."""
    row_exprs = [
        f"string({item}), double({value}), string(NULL)"
        for item, value in numeric_items.items()
    ]
    row_exprs += [
        f"string({item}), double(NULL), {value}" for item, value in text_items.items()
    ]
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (item, num_value, text_value)"
    return df.selectExpr(f"'{section}' AS section", "column_name", stack_expr)


class DailyProfile:
    """Incremental summary statistics for a feed; each run adds the days since the previous run.

    One small summary is stored per day and column. Summaries merge exactly, so no message is reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._runs = BatchStore(spark, path, DAILY_SUMMARY_SCHEMA)

    def loaded_through(self) -> datetime.date | None:
        """Return the last loaded date, or None if nothing has been loaded."""
        return max(map(datetime.date.fromordinal, self._runs.numbers()), default=None)

    def load(self, feed_df: DataFrame, through: datetime.date) -> None:
        """Load the messages received after the last loaded date, up to and including `through`.

        `through` must be a completed day. Already loaded dates are skipped, so the operation is idempotent.
        """
        last_loaded_date = self.loaded_through()
        if last_loaded_date is not None and through <= last_loaded_date:
            return
        columns = ColumnRoles.of(feed_df.schema, ignore=MESSAGE_COLUMNS).measures
        new_messages_df = filter_received_between(
            feed_df, last_loaded_date, through
        ).withColumn("load_date", F.to_date("received_at"))
        deduplicated_df = first_per_key(
            new_messages_df, ["message_id"], ["received_at"]
        ).select("load_date", *map(quoted, columns))
        # Materialize first: columns are summarized in groups, and each group would otherwise rerun the deduplication.
        with temporary_folder(feed_df.sparkSession, "messages") as temp_dir:
            summary_df = summarize_numeric_columns(
                write_table(deduplicated_df, temp_dir, "messages"),
                columns,
                ["load_date"],
            )
            self._runs.add(summary_df, through.toordinal())

    def read(self) -> DataFrame:
        """Return cumulative statistics per column for each day that has messages."""
        return cumulative_summaries(self._runs.read(), "load_date")
