"""Streaming monitors for application volume, feature drift and model performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.catalog import (
    CREDIT_COL,
    KEY_FEATURE_COLUMNS,
    INCOME_COL,
    MAIN_SCORE_COL,
    OUTLET_COL,
)
from creditloom.functions.cleaning import filled_category, finite_or_null_sql
from creditloom.functions.constants import constant_array
from creditloom.functions.scores import (
    CONFUSION_COLUMNS,
    classification_metrics,
    confusion_counts,
    predicted_class,
)
from creditloom.operators.cells import column_name, melt_finite
from creditloom.operators.drift import compute_psi
from creditloom.operators.histograms import compute_value_ranges, with_bin
from creditloom.sources.batches import BatchStore, MergeOnReadTable
from creditloom.streaming.matching import join_outcomes_changelog
from creditloom.streaming.runtime import (
    materialize_before_write,
    deduplicate_messages,
    start,
)


def is_late() -> Column:
    """Return whether a message arrived more than 24 hours after its event time."""
    return F.expr("received_at > changed_at + INTERVAL 24 HOURS")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


class DailyIntakeMonitor:
    """Tracks message, late-arrival and missing-income counts, total credit and mean risk per day and outlet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        schema = (
            f"change_date date, {OUTLET_COL} string, n_messages bigint, n_late bigint, "
            "n_missing_income bigint, total_credit double, mean_risk double"
        )
        # A group's message count only increases, so it also serves as the version column for upserts.
        self._intake = MergeOnReadTable(
            spark, f"{path}/intake", schema, ["change_date", OUTLET_COL], ["n_messages"]
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start aggregating deduplicated messages by event date and outlet."""
        messages_df = feed.dropna(subset=["changed_at"]).selectExpr(
            "message_id",
            "changed_at",
            "received_at",
            f"{filled_category(OUTLET_COL)} AS {OUTLET_COL}",
            f"{INCOME_COL} IS NULL OR isnan({INCOME_COL}) AS lacks_income",
            f"{finite_or_null_sql(CREDIT_COL)} AS credit",
            f"{finite_or_null_sql(MAIN_SCORE_COL)} AS risk",
        )
        intake_df = (
            deduplicate_messages(messages_df)
            .groupBy(F.to_date("changed_at").alias("change_date"), OUTLET_COL)
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if(is_late()).alias("n_late"),
                F.count_if("lacks_income").alias("n_missing_income"),
                F.sum("credit").alias("total_credit"),
                F.avg("risk").alias("mean_risk"),
            )
        )
        writer = intake_df.writeStream.outputMode("update").foreachBatch(
            materialize_before_write(self._intake.merge)
        )
        return start(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return one row per day and outlet."""
        return self._intake.read()


class DriftMonitor:
    """Tracks the population stability index (PSI) of messages against the training data, per week and column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = KEY_FEATURE_COLUMNS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        baseline_schema = "position int, bin_no int, n_rows bigint, span array<double>"
        self._baseline = BatchStore(spark, f"{path}/baseline", baseline_schema)
        drift_schema = (
            "week_start date, column_name string, n_messages bigint, psi double"
        )
        self._drift = MergeOnReadTable(
            spark,
            f"{path}/drift",
            drift_schema,
            ["week_start", "column_name"],
            ["n_messages"],
        )

    def start(
        self, feed: DataFrame, training_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start computing the PSI of deduplicated messages by event week.

        The baseline histograms of `training_df` are stored on the first run and reused afterwards, because the
        checkpointed counts are only valid for the same bins.
        """
        if not self._baseline.numbers():
            self._baseline.add(self._histograms(training_df), 0)
        baseline_df = self._baseline.read()
        range_by_position = dict(baseline_df.select("position", "span").collect())
        value_ranges = [
            range_by_position.get(position) for position in range(len(self.columns))
        ]

        dated_df = feed.dropna(subset=["changed_at"]).withColumn(
            "week_start", week_start("changed_at")
        )
        messages_df = deduplicate_messages(
            dated_df.select("message_id", "week_start", *self.columns)
        )
        melted_df = melt_finite(messages_df, self.columns, ["week_start"])
        counts_df = (
            with_bin(melted_df, value_ranges)
            .groupBy("week_start", "position", "bin_no")
            .agg(F.count("*").alias("now"))
        )

        def upsert_drift(weekly_counts_df: DataFrame, batch_id: int) -> None:
            self._drift.merge(self._compare(weekly_counts_df, baseline_df), batch_id)

        # A week has at most 51 bins per column, so the result is small enough for complete output mode.
        writer = counts_df.writeStream.outputMode("complete").foreachBatch(
            materialize_before_write(upsert_drift)
        )
        return start(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return one row per week and column."""
        return self._drift.read()

    def _histograms(self, training_df: DataFrame) -> DataFrame:
        value_ranges = compute_value_ranges(training_df, self.columns)
        binned_df = with_bin(melt_finite(training_df, self.columns), value_ranges)
        counts_df = binned_df.groupBy("position", "bin_no").agg(
            F.count("*").alias("n_rows")
        )
        return counts_df.withColumn(
            "span", constant_array(value_ranges, "array<double>")[F.col("position")]
        )

    def _compare(
        self, weekly_counts_df: DataFrame, baseline_df: DataFrame
    ) -> DataFrame:
        group_cols = ["week_start", "position"]
        totals_df = weekly_counts_df.groupBy(*group_cols).agg(
            F.sum("now").alias("n_messages")
        )
        expected_df = totals_df.join(F.broadcast(baseline_df), "position").select(
            *group_cols, "bin_no", F.col("n_rows").alias("before")
        )
        bin_counts_df = weekly_counts_df.join(
            expected_df, [*group_cols, "bin_no"], "full"
        ).fillna(0, ["before", "now"])
        drift_df = compute_psi(bin_counts_df, group_cols, "before", "now", "psi").join(
            totals_df, group_cols
        )
        return drift_df.select(
            "week_start", column_name(self.columns), "n_messages", "psi"
        )


class PerformanceMonitor:
    """Tracks a score's classification metrics against the outcomes reported so far, per application week.

    Each micro-batch updates the weekly confusion counts incrementally, adding inserted rows and subtracting
    retracted ones, so corrected applications are not double-counted.
    """

    def __init__(
        self, spark: SparkSession, path: str, score_col: str = MAIN_SCORE_COL
    ) -> None:
        self.spark = spark
        self.path = path
        self.score = score_col
        schema = "week_start date, " + ", ".join(
            f"{name} bigint" for name in CONFUSION_COLUMNS
        )
        self._counts = BatchStore(spark, f"{path}/counts", schema)

    def start(
        self, feed: DataFrame, outcomes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start joining messages to outcomes and updating the weekly confusion counts."""
        detail = F.expr(
            f"array(coalesce({finite_or_null_sql(self.score)}, double('nan')))"
        )
        changelog_df = join_outcomes_changelog(
            feed.dropna(subset=["changed_at"]), detail, outcomes
        )
        writer = changelog_df.writeStream.foreachBatch(
            materialize_before_write(self._count)
        )
        return start(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return one row per week that has a scored application with an outcome."""
        weekly_df = (
            self._counts.read_last()
            .withColumn("n_rows", F.expr(" + ".join(CONFUSION_COLUMNS)))
            .where("n_rows > 0")
        )
        return weekly_df.withColumns(classification_metrics()).select(
            "week_start", "n_rows", *CONFUSION_COLUMNS, "accuracy", "f1_binary"
        )

    def _count(self, changelog_df: DataFrame, batch_id: int) -> None:
        sign = F.col("sign")
        label = F.col("label")
        score = F.col("detail")[0]
        count_exprs = confusion_counts(
            predicted_class(score), sign * label, sign * (1 - label)
        )
        scored_df = changelog_df.where(score.isNotNull() & ~F.isnan(score))
        delta_df = scored_df.groupBy(week_start("time").alias("week_start")).agg(
            *count_exprs
        )
        combined_df = delta_df.union(self._counts.read_last(before=batch_id))
        self._counts.add(
            combined_df.groupBy("week_start").agg(
                *(F.sum(name).alias(name) for name in CONFUSION_COLUMNS)
            ),
            batch_id,
        )
