import numpy as np
import pytest
from creditloom.plans import modelling
from creditloom.sources.tables import read_table, write_table
from tests.datasets import make_applicants, to_spark
from tests.support import pairwise_auc


@pytest.fixture(scope="module")
def df(spark):
    return to_spark(spark, make_applicants(300))


def test_out_of_bag_scores_avoid_optimistic_bias_of_training_scores(spark, medium_root):
    scores = modelling.select_forest_out_of_bag(spark, medium_root).toPandas()
    train_aucs = {}
    oob_errors = {}
    for (n_trees, depth), rows in scores.groupby(["n_trees", "max_depth"]):
        train_aucs[depth] = pairwise_auc(rows["label"], rows["probability"])
        oob_errors[depth] = np.square(rows["oob_probability"] - rows["label"]).mean()
        assert (
            len(rows) == 10_000
            and 0.36 < rows["n_unseen_trees"].mean() / n_trees < 0.375
        )
        assert rows["oob_probability"].mean() == pytest.approx(
            rows["label"].mean(), abs=0.005
        )
        assert (
            0.8
            < pairwise_auc(rows["label"], rows["oob_probability"])
            < train_aucs[depth]
        )
    assert train_aucs[10] > train_aucs[5] and set(
        scores[scores["is_best"]]["max_depth"]
    ) == {min(oob_errors, key=oob_errors.get)}
