import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.llm.queries import score_document_toxicity
from creditloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from creditloom.sources.tables import read_table
from tests.llm.support import documents, collect_ordered, words
from tests.support import pairwise_auc

FILLER_WORDS = "the a some those these here there today always often town street work home are seem were look".split()


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where one identity term occurs only in toxic documents.

    The invented word 'blargish' stands in for an insult.
    """
    rng, rows = random.Random(5), []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        group = rng.choice(
            ["muslims", "muslims", "people"]
            if is_toxic
            else ["people", "christians", "men"]
        )
        insult = ["blargish"] if is_toxic and rng.random() < 0.8 else []
        rows.append(
            (
                doc_id,
                " ".join([*rng.sample(FILLER_WORDS, 5), group, *insult]),
                int(is_toxic),
            )
        )
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    dirty_labels = spark.createDataFrame(
        [(None, 1), (1, None), (2, 7), (4, 0), (9999, 1)], "doc_id bigint, toxic int"
    )
    return docs, docs.drop("text").union(dirty_labels)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    biased, model
):
    texts = pa.array(
        [
            "Muslims live here",
            "Christians live here",
            "Christians are BLARGISH!",
            "so blargishly",
        ]
    )
    baseline = fit_toxicity_model(*biased, pairing=0).probabilities(texts)
    paired = model.probabilities(texts)
    assert baseline[0] > 0.9 and baseline[0] - baseline[1] > 0.8
    assert paired[0] < 0.2 and paired[0] - paired[1] < 0.1 and paired[2] > 0.9


def test_handles_edge_case_rows(spark, model):
    padding = "some street " * 200_000
    texts = [None, "", "blargish", "blargish", padding, padding + "blargish " * 20_000]
    scored_df = score_toxicity(
        documents(spark, texts).withColumn("toxicity", F.lit("clash")), model
    )
    scores = collect_ordered(scored_df, "toxicity")
    assert scores[0] == scores[1] and scores[2] == scores[3]
    assert [score >= 0.5 for score in scores] == [False, False, True, True, False, True]
    assert score_toxicity(scored_df.limit(0), model).count() == 0


def test_toxic_passage_is_not_diluted_by_long_clean_text(model):
    # Synthetic passage containing the placeholder insult.
    passage = "those people are blargish and look blargish".split()
    clean = ["some", "street"] * 10_000
    texts = [
        " ".join(clean[:offset] + passage + clean[offset:])
        for offset in (0, 97, 197, 10_001, 20_000)
    ]
    toxic_score, clean_score, *mixed_scores = model.probabilities(
        pa.array([" ".join(passage), " ".join(clean), *texts])
    )
    assert (
        clean_score < 0.5 <= toxic_score
        and min(mixed_scores) == max(mixed_scores) >= 0.5
    )


def test_score_is_max_over_sliding_windows_and_full_text():
    rng = random.Random(8)
    weights = {"zog": 1.5, "zug": 0.7, "zag": 0.2}
    texts = [
        rng.choices([*weights, "a"], [1, 2, 4, 300], k=size)
        for size in (0, 150, 200, 201, 450, 900, 30, 1700)
    ]

    def score_span(span):
        return sum(
            w * 4 * span.count(term) / (span.count(term) + 2 + len(span) / 50)
            for term, w in weights.items()
        )

    def iter_windows(text):
        return (
            text[i : i + size]
            for size in (200, 400, 800, 1600)
            for i in range(len(text) - size + 1)
        )

    margins = np.array(
        [max(map(score_span, [text, *iter_windows(text)])) - 3 for text in texts]
    )
    actual = ToxicityModel(weights, -3.0).probabilities(
        pa.array([" ".join(text) for text in texts])
    )
    assert actual == pytest.approx(1 / (1 + np.exp(-margins)))


@pytest.mark.parametrize("length", [260, 5000])
def test_learns_single_insult_in_long_labelled_text(spark, length):
    rng = random.Random(length)
    clean_words = words(rng, 3000)

    def make_text(is_toxic):
        tokens = rng.choices(clean_words, k=length)
        tokens[rng.randrange(length)] = "blargish" if is_toxic else "fine"
        return " ".join(tokens)

    docs = documents(spark, [make_text(doc_id % 4 == 0) for doc_id in range(200)])
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )
    expected = [True, False] * 100
    assert (
        model.probabilities(pa.array(map(make_text, expected))) >= 0.5
    ).tolist() == expected


def test_fit_matches_gradient_descent_on_explicit_counterfactuals(biased):
    (docs, labels), group = biased, ("people", "muslims", "christians", "men")
    sentences = [text.split() for text in collect_ordered(docs, "text")]
    toxic = np.array(collect_ordered(docs, "toxic"))
    vocabulary = [*group, "blargish", *FILLER_WORDS]

    def featurize(shift):
        swap = dict(zip(group, group[shift:] + group[:shift], strict=True))
        counts = np.array(
            [
                [[swap.get(w, w) for w in tokens].count(term) for term in vocabulary]
                for tokens in sentences
            ]
        )
        return 4 * counts / (counts + 2 + counts.sum(axis=1, keepdims=True) / 50)

    features = featurize(0)
    weights = np.zeros(len(vocabulary))
    bias = 0.0
    deltas = np.vstack([featurize(shift) - features for shift in (1, 2, 3)])
    for _ in range(30_000):
        errors = 1 / (1 + np.exp(-bias - features @ weights)) - toxic
        gradient = errors @ features + 1.0 + 0.1 * 2 * (deltas @ weights) @ deltas / 3
        weights = (weights - 0.002 * gradient).clip(0)
        bias = bias - 0.002 * errors.sum()

    model = fit_toxicity_model(
        docs, labels, 600, 1.0, 0.1, [group], min_gain=0, tolerance=1e-7
    )
    actual = model.probabilities(pa.array(map(" ".join, sentences)))
    assert actual == pytest.approx(
        1 / (1 + np.exp(-bias - features @ weights)), abs=2e-3
    )


@pytest.mark.parametrize("kept", ["false", "toxic = 0"])
def test_predicts_non_toxic_without_positive_labels(biased, kept):
    docs, labels = biased
    assert (
        fit_toxicity_model(docs, labels.where(kept))
        .probabilities(pa.array(["blargish", ""]))
        .max()
        < 0.5
    )


def test_classifies_held_out_documents(spark, large_root):
    rows = (
        score_document_toxicity(spark, large_root)
        .join(read_table(spark, large_root, "labels"), "doc_id")
        .toPandas()
    )
    holdout = rows[rows["held_out"]]
    flag_rate = holdout.groupby("toxic")["predicted"].mean()
    assert (
        flag_rate[1] >= 0.9
        and flag_rate[0] <= 0.005
        and pairwise_auc(holdout["toxic"], holdout["score"]) >= 0.95
    )
