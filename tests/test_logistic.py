import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from creditloom.models import explain
from creditloom.models.base import score
from creditloom.models.curvature import FisherInformation
from creditloom.models.design import Design, EvaluationPoint, select_dense_indices
from creditloom.models.linear import INTERCEPT, LinearModel
from creditloom.models.logistic import FitConfig, fit_logistic, fit_configs
from creditloom.models.training_set import encode
from creditloom.operators.preparation import fill_missing, sample, split
from creditloom.operators.roles import ColumnRoles
from tests.brute_force import sigmoid
from tests.datasets import make_applicants, fill_features, to_spark


@pytest.fixture(scope="module")
def table():
    return make_applicants(1500)


@pytest.fixture(scope="module")
def df(spark, table):
    return to_spark(spark, table)


@pytest.fixture(scope="module")
def roles(df):
    return ColumnRoles.of(df.schema)


def score_to_pandas(model, df, roles):
    return (
        score(model, df, roles, [roles.key, "target"]).toPandas().sort_values(roles.key)
    )


def test_predicts_default_rate_per_category_and_intermediate_rate_for_unseen(spark):
    rows = [("a", int(i < 1)) for i in range(8)] + [("b", int(i < 6)) for i in range(8)]
    schema = "sk_id_curr int, kind string, target int, one double"
    df = spark.createDataFrame(
        [(key, *row, 1.0) for key, row in enumerate(rows)], schema
    )
    roles = ColumnRoles.of(df.schema)
    test_df = spark.createDataFrame(
        [(0, "a", 0, 1.0), (1, "b", 0, 50.0), (2, "c", 0, 1.0)], schema
    )
    prob_a, prob_b, prob_unseen = score_to_pandas(
        fit_logistic(encode(df, roles)), test_df, roles
    )["probability"]
    assert (prob_a, prob_b) == pytest.approx(
        (0.125, 0.75), abs=1e-3
    ) and 0.3 < prob_unseen < 0.6


@pytest.mark.parametrize(
    "variant",
    [FitConfig(), FitConfig(balanced=True), FitConfig(penalty=0.05, tolerance=1e-12)],
)
def test_fit_matches_mllib(df, roles, variant):
    training_set = encode(df, roles)
    with Design(training_set) as design:
        [weights], (n_rows, n_positive) = (
            fit_configs(design, [variant]),
            design.counts(),
        )
    row_weight = F.when(
        F.col("label") == 1, n_rows / n_positive - 1 if variant.balanced else 1.0
    ).otherwise(1.0)
    vectors_df = training_set.encoding.with_vectors(training_set.rows).withColumn(
        "weight", row_weight
    )
    mllib_model = LogisticRegression(
        weightCol="weight", regParam=variant.penalty, tol=variant.tolerance
    ).fit(vectors_df)
    weight_sets = weights, [*mllib_model.coefficients, mllib_model.intercept]
    actual, expected = (
        score_to_pandas(LinearModel.of(training_set.encoding, w), df, roles)
        for w in weight_sets
    )
    assert actual["probability"].to_numpy() == pytest.approx(
        expected["probability"].to_numpy(), abs=5e-3
    )


def test_balanced_fit_class_mean_probabilities_sum_to_one(df, roles):
    scores = score_to_pandas(fit_logistic(encode(df, roles), balanced=True), df, roles)
    assert scores.groupby("target")["probability"].mean().sum() == pytest.approx(
        1, abs=1e-3
    )


@pytest.mark.parametrize(
    ("label", "expected"), [("int(age > 40)", "target"), ("0", "0"), ("1", "1")]
)
def test_fits_separable_and_single_class_data(df, roles, label, expected):
    separable_df = df.selectExpr("* EXCEPT (target)", f"{label} AS target")
    scored_df = fit_logistic(encode(separable_df, roles)).with_probability(
        separable_df, roles
    )
    assert scored_df.where(f"abs(probability - {expected}) > 0.01").isEmpty()


def test_coefficients_and_standard_errors_match_mllib(df, roles):
    columns = ["debt", "age", "income", "consent"]
    vectors_df = VectorAssembler(inputCols=columns, outputCol="features").transform(
        fill_missing(df, roles)
    )
    mllib_model = GeneralizedLinearRegression(
        family="binomial", labelCol="target", tol=1e-12
    ).fit(vectors_df)
    expected = zip(
        [*columns, INTERCEPT],
        [*mllib_model.coefficients, mllib_model.intercept],
        mllib_model.summary.coefficientStandardErrors,
        strict=True,
    )
    actual = {
        term: stats
        for term, *stats in explain.coefficients(df, roles, columns).collect()
    }
    assert actual == {term: pytest.approx(stats, rel=1e-7) for term, *stats in expected}
    assert {
        row.std_error
        for row in explain.coefficients(df, roles, ["age", "age_again"]).collect()
    } == {None}


def test_permutation_importance_approximates_mean_over_random_permutations(
    table, df, roles
):
    weights = {
        (INTERCEPT, None): -3.0,
        ("debt", None): 4.0,
        ("shop", "a"): 1.5,
        ("constant", None): 0.3,
        ("absent", None): 9.0,
    }
    features = fill_features(table)
    label = table["target"].to_numpy()
    terms = {
        "debt": 4 * features["debt"].to_numpy(),
        "shop": 1.5 * (features["shop"] == "a").to_numpy(),
    }
    margin = sum(terms.values()) - 2.7
    rng = np.random.default_rng(0)
    base_loss = np.mean((sigmoid(margin) - label) ** 2)

    model = LinearModel.of_terms(weights)
    actual = {
        name: metrics
        for name, *metrics in explain.permutation_importance(model, df, roles).collect()
    }
    assert actual.pop("constant") == [pytest.approx(base_loss), 0.0] and set(
        actual
    ) == set(terms)
    for name, term in terms.items():
        increases = [
            np.mean((sigmoid(margin - term + rng.permutation(term)) - label) ** 2)
            - base_loss
            for _ in range(200)
        ]
        assert actual[name] == [
            pytest.approx(base_loss),
            pytest.approx(np.mean(increases), abs=4 * np.std(increases)),
        ]


def test_scores_extreme_margins_and_duplicate_terms(spark):
    terms = [
        (1, "x", None, 400.0),
        (2, "x", "ignored", 600.0),
        (3, "kind", None, 5.0),
        (4, "sk_id_curr", None, 1.0),
    ]
    model = LinearModel.from_table(
        spark.createDataFrame(
            terms, "term_id int, column_name string, category string, weight double"
        )
    )
    df = spark.createDataFrame(
        [(1, 0, -9.0, None), (2, 0, 9.0, ""), (3, 0, None, "a")],
        "sk_id_curr int, target int, x double, kind string",
    )
    assert score_to_pandas(model, df, ColumnRoles.of(df.schema))[
        "probability"
    ].tolist() == [0.0, 1.0, 0.5]


def test_fisher_information_is_independent_of_dense_category_limit(df):
    training_set = encode(
        df.drop("age_again", "constant"),
        ColumnRoles.of(df.drop("age_again", "constant").schema),
    )
    encoding = training_set.encoding
    with Design(training_set) as design:
        point = EvaluationPoint(np.zeros(design.width), [0], 1.0)
        information = FisherInformation(encoding.sizes, design.number_cells(point))
        exact_hessian = design.derivatives([point])[0].hessian.dense
    scales = np.sqrt(np.outer(np.diag(exact_hessian), np.diag(exact_hessian)))

    def to_scaled_matrix(fisher, max_dense_categories):
        curvature = fisher.curvature(
            select_dense_indices(encoding, max_dense_categories)
        )
        return (
            np.array(
                [curvature.times(basis_vector) for basis_vector in np.eye(design.width)]
            )
            / scales
        )

    dense = to_scaled_matrix(information, 1000)
    expected = exact_hessian / scales
    assert to_scaled_matrix(information, 0) == pytest.approx(
        dense
    ) and to_scaled_matrix(information, 4) == pytest.approx(dense)
    assert dense[9:] == pytest.approx(expected[9:]) and dense[:7, :7] == pytest.approx(
        expected[:7, :7]
    )
    assert dense == pytest.approx(expected, abs=0.05)
    oversized_cells = information.cells * np.random.default_rng(0).uniform(
        0.5, 1.2, information.cells.shape
    )
    assert (
        np.linalg.eigvalsh(
            to_scaled_matrix(information.without(oversized_cells), 4)
        ).min()
        > -1e-9
    )
