"""A toxicity classifier regularised against bias towards the identity groups that a text mentions.

When toxic examples often mention a group, a plain classifier learns the group's name as a toxicity signal. Here the
identity terms in labelled texts are swapped for other identity terms and neutral words, and the squared change in
log-odds is added to the loss (counterfactual logit pairing: Garg et al., 2019).

The model is a logistic regression over the terms of a text's highest-scoring passage, so an insult is not diluted in
a long text. Weights are sparse and non-negative, so harmless words neither accumulate nor offset an insult.

Training iteratively minimises the loss of that same score. In each round, Spark estimates the gain from adding each
term in the sample, the best candidates join the active set, and all weights are refitted on the passages that have
scored highest so far, with the L1 penalty selecting which terms remain. No term is therefore excluded by text length
or a vocabulary size limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    to_list_array,
    flatten_lists,
    limit_arrow_batch_size,
    pieces,
    text_or_empty,
    with_arrow_columns,
)
from creditloom.llm.passages import (
    EVIDENCE_RESOLUTION,
    WINDOW_WORDS,
    saturated_term_frequency,
    find_term_occurrences,
)
from creditloom.session import cached

# Groups of lowercase words that are interchangeable in a sentence. Each group starts with a neutral word.
IDENTITY_TERMS = (
    (
        "people",
        "women",
        "men",
        "gays",
        "lesbians",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "immigrants",
        "refugees",
    ),
    (
        "person",
        "woman",
        "man",
        "girl",
        "boy",
        "jew",
        "immigrant",
        "refugee",
        "foreigner",
    ),
    (
        "local",
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "transgender",
        "queer",
        "female",
        "male",
    ),
    (
        "ordinary",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "nearby",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
    ),
    ("tall", "deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

# Number of candidate terms in the first round. It doubles in each subsequent round.
_INITIAL_CANDIDATES = 128
_MAX_SWEEPS = 200

# Row indices of the texts that contain a term, and its saturated term frequencies by text and passage.
_SparseColumn = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A passage's log-odds are `bias` plus the weighted sum of its saturated term frequencies. Stems end in '-'."""

    weights: dict[str, float]
    bias: float
    identity_terms: Sequence[str] = ()

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, from the full text or its highest-scoring window."""
        occurrences = find_term_occurrences(
            texts, self.identity_terms, list(self.weights)
        )
        return _sigmoid(
            self.bias
            + occurrences.worst_passages(np.array(list(self.weights.values()))).evidence
        )

    def weights_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the weight of each term in `vocabulary`, or 0 for unknown terms."""
        indices = pc.index_in(
            vocabulary, pa.array(list(self.weights), pa.string())
        ).fill_null(-1)
        return np.array([*self.weights.values(), 0.0])[indices.to_numpy()]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity`, the probability from 0 to 1 that the text is toxic.

    Texts are never truncated, and clean text around a toxic window does not lower its score. Null and empty texts
    score the same as a text with no known terms. Rows are scored independently, so identical texts get equal scores
    and empty input gives empty output. An existing `toxicity` column is replaced, and all others are kept.
    """
    return with_arrow_columns(
        docs,
        text_or_empty(text_col),
        "toxicity double",
        lambda texts: [model.probabilities(texts)],
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    l1_penalty: float = 0.1,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    min_gain: float = 2.0,
    tolerance: float = 0.002,
) -> ToxicityModel:
    """Train on at most `sample_size` full texts, sampled by `doc_id` hash from those labelled in `labels.toxic`.

    `l1_penalty` scales the L1 term, and `pairing` the mean squared change in a full text's log-odds under identity
    swaps. A term becomes a candidate once a step would reduce the total loss by `min_gain`, which is more than one
    mislabelled example can contribute. Training stops when a round improves the objective by less than `tolerance`
    per text.

    Labels other than 0 and 1, or with no matching document, are ignored. Conflicting labels for a document resolve
    to 1. With no toxic examples, the model has no terms and scores every text below 0.5.
    """
    valid_labels = labels.where(
        F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    identities = list(dict.fromkeys(term for group in identity_terms for term in group))

    with cached(
        docs.select("doc_id", text_or_empty("text").alias("text")).join(
            sampled_labels, "doc_id"
        )
    ) as sample:
        n_texts, n_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
        if not n_toxic:
            return ToxicityModel({}, -math.log(n_texts + 2))
        models, best_objective = [
            ToxicityModel(
                {}, math.log((n_toxic + 1) / (n_texts - n_toxic + 1)), identities
            )
        ], math.inf
        while True:
            candidates = _select_candidate_terms(
                sample,
                models[-1],
                l1_penalty,
                min_gain,
                _INITIAL_CANDIDATES << len(models) - 1,
            )
            vocabulary = list(
                dict.fromkeys(
                    chain(identities, *(model.weights for model in models), candidates)
                )
            )
            toxic, columns = _build_passage_columns(
                sample, sample_size, vocabulary, models
            )
            swap_penalty = pairing * _build_swap_penalty(
                columns, len(toxic), identities, identity_terms
            )
            warm_start = (
                models[-1].weights_of(pa.array(vocabulary, pa.string())),
                models[-1].bias,
            )
            weights, bias, objective = _run_coordinate_descent(
                columns, toxic, *warm_start, l1_penalty, swap_penalty, tolerance
            )
            active_weights = {
                term: weight
                for term, weight in zip(vocabulary, weights.tolist(), strict=True)
                if weight > 0
            }
            models.append(ToxicityModel(active_weights, bias, identities))
            if objective >= best_objective - tolerance * len(toxic):
                return models[-1]
            best_objective = objective


def _select_candidate_terms(
    sample: DataFrame,
    model: ToxicityModel,
    l1_penalty: float,
    min_gain: float,
    limit: int,
) -> list[str]:
    """Return the zero-weight terms for which a damped Newton step would reduce the objective the most."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for texts in pieces(batch["text"]):
                yield _sum_term_derivatives(texts, labels[: len(texts)], model)
                labels = labels[len(texts) :]

    limit_arrow_batch_size(sample)
    by_term = sample.mapInArrow(
        compute_partial_sums, "term string, pull bigint, curvature bigint"
    ).groupBy("term")
    thresholded_gradient = F.greatest(
        F.sum("pull") * EVIDENCE_RESOLUTION - l1_penalty, F.lit(0)
    )
    gains = by_term.agg(
        (
            thresholded_gradient**2 / 2 / (F.sum("curvature") * EVIDENCE_RESOLUTION + 1)
        ).alias("gain")
    ).where(F.col("gain") > min_gain)
    return [
        row.term for row in gains.orderBy(F.desc("gain"), "term").limit(limit).collect()
    ]


def _sum_term_derivatives(
    texts: pa.Array, toxic: np.ndarray, model: ToxicityModel
) -> pa.RecordBatch:
    """Sum the negative gradient (`pull`) and second derivative (`curvature`) of the loss for each zero-weight term."""
    occurrences = find_term_occurrences(texts, model.identity_terms)
    weights, (rows, terms, inverse) = (
        model.weights_of(occurrences.vocabulary),
        occurrences.cells(),
    )
    predicted = _sigmoid(model.bias + occurrences.worst_passages(weights).evidence)
    # Regardless of text length, a term's value is at least that of one occurrence in the smallest window.
    values = np.maximum(
        saturated_term_frequency(np.bincount(inverse), occurrences.text_lengths[rows]),
        saturated_term_frequency(1, WINDOW_WORDS),
    )
    derivatives = {
        "pull": values * (toxic - predicted)[rows],
        "curvature": values**2 * (predicted * (1 - predicted))[rows],
    }
    sums = {
        name: np.bincount(
            terms, np.rint(derivative / EVIDENCE_RESOLUTION), len(weights)
        ).astype(int)
        for name, derivative in derivatives.items()
    }
    return pa.record_batch({"term": occurrences.vocabulary, **sums}).filter(
        weights == 0
    )


def _build_passage_columns(
    sample: DataFrame,
    max_rows: int,
    vocabulary: Sequence[str],
    models: Sequence[ToxicityModel],
) -> tuple[np.ndarray, list[_SparseColumn]]:
    """Return the labels and one sparse feature column per term, using each text's top passage under each of `models`."""
    compute_features = partial(_compute_passage_strengths, vocabulary, models)
    features = with_arrow_columns(
        sample,
        F.col("text"),
        "terms array<int>, strengths array<double>",
        compute_features,
    )
    table = features.drop("text").limit(max_rows).toArrow().sort_by("doc_id")
    (terms, offsets), (strengths, _) = (
        flatten_lists(table[name].combine_chunks()) for name in ("terms", "strengths")
    )
    order = np.argsort(terms, kind="stable")
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))[order]
    values = strengths.reshape(-1, len(models))[order]
    bounds = pairwise(np.searchsorted(terms[order], np.arange(len(vocabulary) + 1)))
    return table["toxic"].to_numpy(), [
        (rows[start:stop], values[start:stop]) for start, stop in bounds
    ]


def _compute_passage_strengths(
    vocabulary: Sequence[str], models: Sequence[ToxicityModel], texts: pa.Array
) -> list[pa.Array]:
    occurrences = find_term_occurrences(texts, models[0].identity_terms, vocabulary)
    (rows, terms, inverse), strengths = occurrences.cells(), []
    for model in models:
        _, starts, sizes = occurrences.worst_passages(
            model.weights_of(occurrences.vocabulary)
        )
        in_passage = (occurrences.places >= starts[occurrences.rows]) & (
            occurrences.places < (starts + sizes)[occurrences.rows]
        )
        strengths.append(
            saturated_term_frequency(
                np.bincount(inverse, in_passage, len(rows)), sizes[rows]
            )
        )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [
        to_list_array(terms, offsets),
        to_list_array(np.column_stack(strengths).ravel(), offsets * len(models)),
    ]


def _build_swap_penalty(
    columns: list[_SparseColumn],
    n_texts: int,
    identities: list[str],
    groups: Sequence[Sequence[str]],
) -> np.ndarray:
    """Build the matrix whose quadratic form in the identity weights sums each text's mean squared change under swaps.

    A swap cyclically shifts the terms of a group. Identity terms are not stemmed, because their stems would leak
    the group to the model without being swapped.
    """
    mentions = np.zeros((n_texts, len(identities)))
    penalty = np.zeros((len(identities), len(identities)))
    for term, (rows, values) in enumerate(columns[: len(identities)]):
        mentions[rows, term] = values[:, 0]
    mentions = mentions[mentions.any(axis=1)]
    for group in groups:
        terms = [identities.index(term) for term in group]
        for shift in range(1, len(group)):
            delta = np.roll(mentions[:, terms], shift, axis=1) - mentions[:, terms]
            penalty[np.ix_(terms, terms)] += delta.T @ delta / (len(group) - 1)
    return penalty


def _run_coordinate_descent(
    columns: list[_SparseColumn],
    toxic: np.ndarray,
    weights: np.ndarray,
    bias: float,
    l1_penalty: float,
    swap_penalty: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, float, float]:
    """Minimise the log loss plus both penalties with damped Newton steps, one weight at a time.

    Return the weights, bias and final objective. The identity terms must come first in `columns`.
    """
    evidence = np.zeros((len(toxic), columns[0][1].shape[1] if columns else 1))
    objective = math.inf
    for weight, (rows, values) in zip(weights, columns, strict=True):
        evidence[rows] += weight * values
    identity_weights = weights[: len(swap_penalty)]
    for _ in range(_MAX_SWEEPS):
        for term, (rows, values) in enumerate(columns):
            # Break ties by the term's value, since that passage would score highest once the weight increases.
            top_passages = (evidence[rows] + EVIDENCE_RESOLUTION * values).argmax(
                axis=1
            )
            predicted = _sigmoid(bias + evidence[rows, top_passages])
            top_values = values[np.arange(len(rows)), top_passages]
            gradient = top_values @ (predicted - toxic[rows]) + l1_penalty
            curvature = (top_values * top_values) @ (predicted * (1 - predicted)) + 1e-6
            if term < len(swap_penalty):
                gradient = gradient + 2 * swap_penalty[term] @ identity_weights
                curvature = curvature + 2 * swap_penalty[term, term]
            if step := max(-weights[term], min(1.0, max(-1.0, -gradient / curvature))):
                weights[term] += step
                evidence[rows] += step * values
        predicted = _sigmoid(bias + evidence.max(axis=1))
        bias += float(
            np.clip(
                (toxic - predicted).sum() / (predicted @ (1 - predicted) + 1e-6), -1, 1
            )
        )

        loss = np.logaddexp(0, (1 - 2 * toxic) * (bias + evidence.max(axis=1))).sum()
        prev_objective = objective
        objective = float(
            loss
            + l1_penalty * weights.sum()
            + identity_weights @ swap_penalty @ identity_weights
        )
        if abs(prev_objective - objective) < tolerance * len(toxic) / 50:
            break
    return weights, bias, objective


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
