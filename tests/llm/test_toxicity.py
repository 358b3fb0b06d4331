"""Tests for the positive-unlabelled (PU) toxicity classifier on held-out texts with synthetic insults."""

from __future__ import annotations

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    INSULTS,
    TextGenerator,
    collect_by_key,
    make_documents_df,
    make_edge_case_texts,
    with_clashing_columns,
    split_words,
)
from wearline.llm.toxicity import (
    NUM_HASH_BUCKETS,
    PUNCTUATION,
    add_scores,
    encode_block,
    fit_toxicity,
    minimize_risk,
    risk_gradient,
    score_toxicity,
)


def make_mixed_texts(seed, count, toxic_every):
    generator = TextGenerator(seed)
    texts = (generator.text(generator.random.randint(2, 12)) for _ in range(count))
    return [
        text if i % toxic_every else generator.edited(text, 3, INSULTS)
        for i, text in enumerate(texts)
    ]


def fit_test_model(spark, num_partitions):
    positives = make_mixed_texts(1, 80, 1)
    unlabelled = [*make_mixed_texts(2, 1000, 5), None, ""]
    training_dfs = (
        with_clashing_columns(make_documents_df(spark, texts)).repartition(
            num_partitions
        )
        for texts in (positives, unlabelled)
    )
    return fit_toxicity(*training_dfs, prior=0.2)


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark, 1)


def reference_features(text):
    words = filter(
        None, (word.lower().strip(PUNCTUATION) for word in split_words(text))
    )
    terms = (
        term
        for word in words
        for term in (
            word,
            *(word[:size] + "-" for size in (4, 5, 6) if len(word) >= size),
        )
    )
    return Counter(
        xxhash.xxh3_64_intdigest(term.encode()) % NUM_HASH_BUCKETS for term in terms
    )


def reference_score(text, feature_ids, weights):
    """Compute the expected toxicity score for a text that fits in a single segment."""
    counts, (*feature_weights, length_weight, bias) = reference_features(text), weights
    weighted_sum = sum(
        weight * math.log2(1 + counts[feature_id])
        for feature_id, weight in zip(feature_ids, feature_weights)
    )
    return 1 / (
        1
        + math.exp(
            bias + length_weight * math.log1p(len(text.encode()) / 1000) - weighted_sum
        )
    )


def test_scores_match_reference(spark, model):
    texts = [*make_mixed_texts(5, 20, 2), "", "«NUMBSKULLS», ¡blockhead!"]
    rows = score_toxicity(make_documents_df(spark, texts), model).collect()
    expected = [reference_score(row.text, model.cues, model.weights) for row in rows]
    assert [row.score for row in rows] == pytest.approx(expected, 1e-5)


@pytest.mark.parametrize(("prior", "is_overfitting"), [(0.1, False), (0.95, True)])
def test_risk_gradient_matches_finite_differences(prior, is_overfitting):
    """The first positive example spans two segments, and only the higher-scoring one counts."""

    def compute_risk(weights):
        unlabelled_mean, positive_mean = (
            fmean(
                [
                    max(
                        reference_score(segment, feature_ids, weights)
                        for segment in segments
                    )
                    for segments in dataset
                ],
                dataset.values(),
            )
            for dataset in datasets
        )
        clean_risk = unlabelled_mean - prior * positive_mean
        assert (clean_risk < 0) == is_overfitting
        return (
            -clean_risk if is_overfitting else prior * (1 - positive_mean) + clean_risk
        )

    datasets = {("ka ki",): 3, ("to numbskull",): 1, ("",): 1}, {
        ("ka ki to ru ne ka ki", " numbskull blockhead"): 2
    }
    feature_ids = sorted(reference_features("ka ki to ru ne numbskull blockhead"))
    weights = np.append(np.linspace(0.1, 0.4, len(feature_ids)), [0.5, 2])
    sums = np.zeros((2, len(feature_ids) + 4))
    for is_positive, dataset in enumerate(datasets):
        block = encode_block(
            pa.array(map("".join, dataset)),
            np.array([*dataset.values()]),
            pa.array(feature_ids, pa.int32()),
            30,
        )
        add_scores(
            weights,
            pa.RecordBatch.from_pylist([block | {"is_positive": bool(is_positive)}]),
            sums,
        )
    numerical_gradient = [
        (compute_risk(weights + 1e-6 * basis_vector) - compute_risk(weights)) / 1e-6
        for basis_vector in np.eye(len(weights))
    ]
    assert risk_gradient(*(sums[:, :-1] / sums[:, -1:]), prior) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_fit_is_independent_of_partitioning(spark, model):
    docs_df = make_documents_df(spark, make_mixed_texts(3, 200, 5))
    expected, actual = (
        [row.score for row in score_toxicity(docs_df, fitted_model).collect()]
        for fitted_model in (model, fit_test_model(spark, 3))
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def test_classifies_held_out_texts_without_labelled_negatives(spark, model):
    rows = collect_by_key(
        score_toxicity(make_documents_df(spark, make_mixed_texts(3, 500, 5)), model)
    )
    assert (
        np.mean([row.predicted for doc_id, row in rows.items() if doc_id % 5 == 0])
        >= 0.97
    )
    assert (
        np.mean([row.predicted for doc_id, row in rows.items() if doc_id % 5]) <= 0.01
    )


def test_heavily_duplicated_long_toxic_text_does_not_mask_other_features(spark):
    duplicate_text = " ".join([*(f"{i:04d}x" for i in range(1200)), INSULTS[0]])
    positives = make_mixed_texts(1, 80, 1) + [duplicate_text] * 200
    unlabelled = make_mixed_texts(2, 1000, 5) + [duplicate_text] * 500
    model = fit_toxicity(
        make_documents_df(spark, positives),
        make_documents_df(spark, unlabelled),
        prior=700 / 1500,
    )
    rows = collect_by_key(
        score_toxicity(
            make_documents_df(spark, [*make_mixed_texts(3, 500, 5), duplicate_text]),
            model,
        )
    )
    assert rows.pop(500).predicted
    assert (
        np.mean([row.predicted for doc_id, row in rows.items() if doc_id % 5 == 0])
        >= 0.97
    )
    assert (
        np.mean([row.predicted for doc_id, row in rows.items() if doc_id % 5]) <= 0.01
    )


def test_handles_edge_case_texts(strained, model):
    long_toxic_text = (
        TextGenerator(4).text(1000) + " " + " ".join(INSULTS * 3).upper() + "!"
    )
    texts = [*make_edge_case_texts(), *make_edge_case_texts(), long_toxic_text]
    rows = collect_by_key(
        score_toxicity(with_clashing_columns(make_documents_df(strained, texts)), model)
    )
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert (
            0 <= row.score == rows[texts.index(text)].score <= 1 and row.rank == "extra"
        )
        assert row.predicted == (row.score >= 0.5) == (text == long_toxic_text)
    assert rows[texts.index(None)].score == rows[texts.index("")].score


def test_training_applies_non_negative_risk_correction():
    """Each row has a unique feature, so uncorrected training would classify only the labelled positives as toxic."""

    def compute_means(weights):
        scores = 1 / (1 + np.exp(-features @ weights))
        gradients_and_scores = np.column_stack(
            [(scores * (1 - scores))[:, None] * features, scores]
        )
        return gradients_and_scores[~is_positive].mean(axis=0), gradients_and_scores[
            is_positive
        ].mean(axis=0)

    features = np.column_stack([np.eye(200), -np.ones(200)])
    is_positive = np.arange(200) < 100
    weights = minimize_risk(
        compute_means, np.ones(201), prior=0.4, steps=400, learning_rate=0.1
    )
    toxicity_scores = 1 / (1 + np.exp(weights[200] - weights[:200]))
    assert (
        toxicity_scores[~is_positive].mean() - 0.4 * toxicity_scores[is_positive].mean()
        > -0.05
    )


@pytest.mark.parametrize(
    ("positives", "unlabelled"), [([], ["text"]), (["text"], []), ([], [])]
)
def test_scores_default_to_prior_when_either_training_set_is_empty(
    spark, positives, unlabelled
):
    empty_model = fit_toxicity(
        make_documents_df(spark, positives),
        make_documents_df(spark, unlabelled),
        prior=0.25,
    )
    scores = [
        row.score
        for row in score_toxicity(
            make_documents_df(spark, ["text", None]), empty_model
        ).collect()
    ]
    assert scores == pytest.approx([0.25] * 2)
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []


def test_blank_positives_yield_no_features_and_invalid_prior_raises(spark):
    empty_model = fit_toxicity(
        make_documents_df(spark, [None, ""]),
        make_documents_df(spark, [None, " ", "text"]),
        prior=0.1,
    )
    assert (
        empty_model.cues == ()
        and score_toxicity(make_documents_df(spark, ["text"]), empty_model)
        .first()
        .predicted
        == 0
    )
    with pytest.raises(ValueError, match="share"):
        fit_toxicity(
            make_documents_df(spark, []), make_documents_df(spark, []), prior=1.5
        )
