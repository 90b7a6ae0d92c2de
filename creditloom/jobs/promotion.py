"""Champion/challenger promotion: deploy a retrained model only if it is significantly better on observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.catalog import ID, LABEL_COL, OUTCOMES_TABLE, TEST_TABLE, TRAIN_TABLE
from creditloom.models.boosting import Settings
from creditloom.models.learners import fit_models
from creditloom.models.trees import NODE_SCHEMA, TreeEnsemble
from creditloom.operators.ranking import auc_difference
from creditloom.operators.roles import ColumnRoles
from creditloom.operators.versions import get_latest_outcomes
from creditloom.session import reliable_checkpoint, create_local_df
from creditloom.sources.batches import BatchStore
from creditloom.sources.tables import read_table

# A challenger's ROC AUC must exceed the champion's by more than this many standard errors.
PROMOTION_Z_THRESHOLD = 1.96

DECISION_SCHEMA = "champion bigint, challenger bigint, auc_gain double, gain_error double, promoted boolean, live bigint"


class ModelRegistry:
    """Stores boosted model versions and promotion decisions. The latest decision determines the live version."""

    def __init__(self, spark: SparkSession, path: str, first: TreeEnsemble) -> None:
        self.spark = spark
        self.decisions = BatchStore(spark, f"{path}/decisions", DECISION_SCHEMA)
        self._versions = BatchStore(
            spark, f"{path}/versions", f"model_name string, {NODE_SCHEMA}"
        )
        if not self._versions.numbers():
            self.add(first)

    def add(self, model: TreeEnsemble) -> int:
        """Register a new model version without promoting it, and return its version number."""
        version = max(self._versions.numbers(), default=-1) + 1
        self._versions.add(
            model.to_table(self.spark)
            .withColumn("model_name", F.lit("boosted"))
            .coalesce(1),
            version,
        )
        return version

    def load(self, version: int) -> TreeEnsemble:
        """Load the given model version."""
        return TreeEnsemble.from_table(self._versions.read([version]))

    def live_version(self) -> int:
        """Return the version currently used for scoring."""
        latest_decision = self.decisions.read_last().first()
        return latest_decision.live if latest_decision else 0


def run_champion_challenger(
    spark: SparkSession,
    data_root: str,
    registry: ModelRegistry,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train a challenger and promote it if it significantly beats the champion on new applications with outcomes.

    Returns each new application with its label, the champion and challenger probabilities, the probability from
    the resulting live model, and the promotion decision. Outcomes are never used for training.
    """
    train_df = read_table(spark, data_root, TRAIN_TABLE)
    test_df = read_table(spark, data_root, TEST_TABLE)
    roles = ColumnRoles.of(train_df.schema)
    champion = registry.live_version()
    challenger = registry.add(
        fit_models(train_df, roles, ["boosted"], settings)["boosted"]
    )
    score_cols = {
        champion: "champion_probability",
        challenger: "challenger_probability",
    }
    for version, score_col in score_cols.items():
        test_df = registry.load(version).with_probability(test_df, roles, score_col)
    labels = get_latest_outcomes(
        read_table(spark, data_root, OUTCOMES_TABLE)
    ).withColumnRenamed(LABEL_COL, "label")
    scores = reliable_checkpoint(
        test_df.select(ID, *score_cols.values()).join(labels, ID, "left")
    )

    auc_gain, std_error = auc_difference(
        scores.dropna(subset=["label"]),
        ID,
        score_cols[challenger],
        score_cols[champion],
    )
    promoted = auc_gain is not None and auc_gain > PROMOTION_Z_THRESHOLD * std_error
    decision = (
        champion,
        challenger,
        auc_gain,
        std_error,
        promoted,
        challenger if promoted else champion,
    )
    registry.decisions.add(
        create_local_df(spark, [decision], DECISION_SCHEMA), challenger
    )
    return scores.select(
        ID,
        "label",
        *score_cols.values(),
        F.col(score_cols[registry.live_version()]).alias("live_probability"),
        F.lit(auc_gain).cast("double").alias("auc_gain"),
        F.lit(std_error).cast("double").alias("gain_error"),
        F.lit(promoted).alias("promoted"),
    )
