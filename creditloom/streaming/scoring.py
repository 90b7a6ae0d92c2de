"""Streaming inference that maintains the current score for each application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.catalog import ID, MESSAGE_COLUMNS, MESSAGE_ORDER_COLUMNS
from creditloom.models.base import Model, score
from creditloom.operators.roles import ColumnRoles
from creditloom.sources.batches import MergeOnReadTable
from creditloom.streaming.runtime import start


class CurrentScores:
    """Upserts the score of each application's latest version. Late-arriving older versions never overwrite it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        schema = f"{ID} bigint, message_id bigint, changed_at timestamp_ntz, probability double, prediction int"
        self._scores = MergeOnReadTable(
            spark, f"{path}/scores", schema, [ID], MESSAGE_ORDER_COLUMNS
        )

    def start(
        self, feed: DataFrame, model: Model, every: str | None = None
    ) -> StreamingQuery:
        """Start scoring the feed. Scoring runs before the shuffle, so only five columns are shuffled and stored."""
        roles = ColumnRoles.of(feed.schema, ignore=MESSAGE_COLUMNS)
        scores_df = score(
            model, feed.dropna(subset=[ID]), roles, [ID, "message_id", "changed_at"]
        )
        return start(
            self.spark,
            scores_df.writeStream.foreachBatch(self._scores.merge),
            f"{self.path}/checkpoint",
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per application."""
        return self._scores.read()
