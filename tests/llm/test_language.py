import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.llm.gru import PAD, ByteGru
from creditloom.llm.language import (
    LanguageModel,
    build_byte_windows,
    fit_language_model,
    identify_language,
    sample_training_segments,
)
from creditloom.llm.queries import predict_document_languages
from creditloom.sources.tables import read_table
from tests.llm.support import documents, collect_ordered, words

# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "tuvwxyzé"}


def generate_text(language, n_words, seed=0):
    return " ".join(words(random.Random(seed), n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(language, 30, seed), language)
        for seed, language in enumerate(["aa", "bb"] * 20)
    ]
    rows += [
        (50, None, "cc"),
        (51, "123", "cc"),
        (52, "abc", None),
        (None, generate_text("aa", 5), "aa"),
        rows[0],
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=40)


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 2, rng)))
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PAD, PAD]]).T
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[labels, :, [0, 1]])[
            windows.T != PAD
        ].mean()

    for weights, gradient in zip(
        network, network.gradient(windows, np.tile(labels, (5, 1))), strict=True
    ):
        direction = rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def reference_probabilities(network, data):
    """Return per-byte label probabilities from a single bidirectional pass over the full text."""

    def iter_hidden_states(direction, symbols):
        state = np.zeros(network.inputs.shape[-1])
        for symbol in symbols:
            inputs = network.inputs[:, direction, symbol]
            recurrent = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-inputs[:2] - recurrent[:2]))
            state = update * state + (1 - update) * np.tanh(
                inputs[2] + reset * recurrent[2]
            )
            yield state

    forward = np.array(list(iter_hidden_states(0, data)))
    backward = np.array(list(iter_hidden_states(1, data[::-1])))[::-1]
    exp_logits = np.exp(
        forward @ network.outputs[0].T
        + backward @ network.outputs[1].T
        + network.bias.T
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_pooled_windows_match_full_text_reference(model):
    texts = [
        "é",
        generate_text("aa", 9),
        *(
            f"{generate_text('aa', count)} {generate_text('bb', 2 * count)}"
            for count in (7, 33, 150)
        ),
    ]
    for text, language, score, share in zip(
        texts, *model.predict(pa.array(texts)), strict=True
    ):
        byte_probs = reference_probabilities(model.network, text.encode())
        best_label = byte_probs.mean(axis=0)[:-1].argmax()
        assert language == model.languages[best_label] and share == pytest.approx(
            (byte_probs.argmax(axis=1) == best_label).mean()
        )
        assert score == pytest.approx(byte_probs[:, best_label].mean(), abs=1e-5)


def test_tie_resolves_to_first_language(model):
    uniform_network = model.network._replace(
        outputs=0 * model.network.outputs, bias=0 * model.network.bias
    )
    assert LanguageModel(("aa", "bb"), uniform_network).predict(
        pa.array([generate_text("bb", 5)])
    )[0].tolist() == ["aa"]


def test_training_segments_cover_all_parts_of_long_text(spark):
    long_text = "".join(f" w{number:05d}" for number in range(20_000))
    docs = spark.createDataFrame(
        [(1, long_text, "aa")], "doc_id bigint, text string, lang string"
    )
    [segments] = sample_training_segments(docs, 10, 3000, seed=0)[
        "stretches"
    ].to_pylist()
    assert (
        len(
            {word for segment in segments for word in segment.split() if len(word) == 6}
        )
        > 19_980
    )


def test_fit_supports_hundreds_of_languages(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "concat('w', id) AS text", "string(id) AS lang"
    )
    assert len(fit_language_model(docs, steps=2).languages) == 300


def test_predicts_label_per_byte_position(model):
    text = generate_text("aa", 20)[:64] + generate_text("bb", 20).replace("é", "z")[:64]
    labels = model.network.probabilities(
        build_byte_windows(pa.array([text]), 128, 0)[0]
    )[:, :, 0].argmax(axis=0)
    assert not labels[:50].any() and labels[78:].all()


def test_unknown_script_gets_known_language_with_low_score(model):
    languages, scores, _ = model.predict(
        pa.array(["это совсем другой язык " * 9, "这是另一种语言" * 9])
    )
    assert set(languages) <= set(ALPHABETS) and scores.max() < 0.2


def test_handles_edge_case_rows(spark, model):
    mixed_text = f"{generate_text('aa', 20_000)} {generate_text('bb', 60_000)}"
    texts = [
        generate_text("aa", 9, 99),
        generate_text("aa", 9, 99),
        generate_text("bb", 9, 99),
        mixed_text,
        None,
        "",
        "12 + 3!",
    ]
    result_df = identify_language(
        documents(spark, texts).withColumn("lang_pred", F.lit(1)), model
    )
    scores = collect_ordered(result_df, "lang_score")
    assert collect_ordered(result_df, "lang_pred") == [
        "aa",
        "aa",
        "bb",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert scores[0] == pytest.approx(scores[1]) and scores[3] == pytest.approx(
        0.77, abs=0.05
    )
    assert scores[4:] == [0] * 3
    assert identify_language(result_df.limit(0), model).count() == 0


def test_fit_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(labelled.repartition(7), steps=40)
    assert refit_model.languages == ("aa", "bb") and np.array_equal(
        refit_model.network.inputs, model.network.inputs
    )


def test_predicts_undetermined_without_training_data(labelled):
    result_df = identify_language(labelled, fit_language_model(labelled.limit(0)))
    assert {row.lang_pred for row in result_df.collect()} == {"und"}


def test_identifies_language_of_held_out_documents(spark, medium_root):
    predictions = (
        predict_document_languages(spark, medium_root)
        .join(read_table(spark, medium_root, "documents"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions["held_out"]]
    assert (
        len(predictions) == 1000
        and 200 < len(held_out) < 300
        and predictions["score"].between(0, 1).all()
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
