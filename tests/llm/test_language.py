"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    TextGenerator,
    collect_by_key,
    make_documents_df,
    make_edge_case_texts,
    table,
    with_clashing_columns,
)
from wearline.llm.language import (
    FEATURE_BITS,
    HASH_MULTIPLIER,
    SHARPNESS,
    LanguageIdModel,
    generate_codewords,
    fit_language_id_model,
    identify_languages,
)

SCHEMA = "lang string, text string"
RESULT_COLUMNS = ("lang_pred", "score", "ambiguous")


def make_labelled_texts(seed, count):
    generators = {language: TextGenerator(seed, language) for language in SYLLABLES}
    return [
        (language, generator.text(1 + i % 4))
        for language, generator in generators.items()
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def training_rows():
    invalid_rows = [(None, TextGenerator(0, "ol").text()), ("ka", None), ("xx", "1234")]
    return [*make_labelled_texts(1, 80), *[("zg", "ung")] * 300, *invalid_rows]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_id_model(
        with_clashing_columns(table(spark, training_rows, SCHEMA)), sample_size=200
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rows = identify_languages(
        table(spark, make_labelled_texts(2, 50), SCHEMA), model
    ).collect()
    assert model.languages == tuple(sorted(SYLLABLES)) and len(rows) == 200
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 and not row.ambiguous
        for row in rows
    )


def test_fit_is_independent_of_row_order(strained, training_rows, model):
    refitted_model = fit_language_id_model(
        table(strained, training_rows[::-1], SCHEMA).repartition(3), sample_size=200
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_mixed_language_text_is_ambiguous_near_decision_boundary(spark, model):
    ka_words = TextGenerator(3, "ka").words(400)
    zg_words = TextGenerator(3, "zg").words(400)
    mixed_texts = (
        " ".join(ka_words[split:] + zg_words[:split]) for split in range(401)
    )
    rows = collect_by_key(
        identify_languages(make_documents_df(spark, mixed_texts), model)
    )
    ambiguous_splits = [split for split, row in rows.items() if row.ambiguous]
    assert (rows[0].lang_pred, rows[400].lang_pred) == ("ka", "zg")
    assert (
        ambiguous_splits and 80 < min(ambiguous_splits) and max(ambiguous_splits) < 320
    )


def test_handles_edge_case_texts(strained, model):
    mostly_zg_text = (
        TextGenerator(4, "ol").text(50) + " " + TextGenerator(4, "zg").text(3000)
    )
    texts = [*make_edge_case_texts(), *make_edge_case_texts(), mostly_zg_text]
    rows = collect_by_key(
        identify_languages(
            with_clashing_columns(make_documents_df(strained, texts)), model
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        has_letter = any(char.isalpha() for char in text or "")
        if has_letter:
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
        assert (
            0 <= row.score <= 1
            and row.score == pytest.approx(rows[texts.index(text)].score)
            and row.rank == "extra"
        )
    assert rows[len(texts) - 1].lang_pred == "zg"


@pytest.mark.parametrize(
    ("languages", "least_distance"), [(2, 1), (4, 4), (6, 16), (40, 14)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least_distance):
    codewords = generate_codewords(languages, np.random.default_rng(0))
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        >= least_distance
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = generate_codewords(4, np.random.default_rng(0))
    uniform_model = LanguageIdModel(
        tuple("abcd"), codewords, np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    for language_index, codeword in enumerate(codewords):
        assert (
            uniform_model.decode(3 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1)
            == language_index
        ).all()

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = 3 * codewords[:1].copy()
    bit_weights = np.ones(codewords.shape)
    margins[0, flipped_bits] *= -1
    bit_weights[:, flipped_bits] = 0.05
    weighted_model = LanguageIdModel(
        tuple("abcd"),
        codewords,
        np.empty(0),
        bit_weights / bit_weights.sum(axis=1, keepdims=True),
    )
    assert (
        uniform_model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([("ka", "kaki")], ("ka", 1.0, False))],
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    trivial_model = fit_language_id_model(table(spark, rows, SCHEMA))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, ["words"]), trivial_model),
        *RESULT_COLUMNS,
    ) == [expected]
    assert (
        identify_languages(make_documents_df(spark, []), trivial_model).collect() == []
    )


def test_ngram_features_and_decoding_match_reference(spark):
    def reference_predict(text):
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        ngrams = (
            normalized[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(normalized) - size + 1)
        )
        bucket_counts = Counter(
            int.from_bytes(ngram) * int(HASH_MULTIPLIER) % 2**32 >> 32 - FEATURE_BITS
            for ngram in ngrams
        )
        margins = sum(
            math.sqrt(count / bucket_counts.total()) * model.weights[bucket]
            for bucket, count in bucket_counts.items()
        )
        scores = [
            math.exp(
                -SHARPNESS
                * sum(
                    weight * math.log1p(math.exp(-bit * margin))
                    for bit, weight, margin in terms
                )
            )
            for terms in (
                zip(codeword, codeword_weights, margins)
                for codeword, codeword_weights in zip(model.code, model.trust)
            )
        ]
        *_, second_best, best = sorted(scores)
        return (
            model.languages[scores.index(best)],
            pytest.approx(best / sum(scores), 1e-4),
            best - second_best < 0.2 * sum(scores),
        )

    rng = np.random.default_rng(0)
    weights = rng.normal(size=(1 << FEATURE_BITS, 7))
    bit_weights = rng.dirichlet([1] * 7, 4)
    model = LanguageIdModel(
        tuple("abcd"), generate_codewords(4, rng), weights, bit_weights
    )
    texts = [
        "a",
        "It's 12:30, OK?",
        *(
            TextGenerator(seed, language).text(2)
            for seed in range(5)
            for language in SYLLABLES
        ),
    ]
    for row in identify_languages(make_documents_df(spark, texts), model).collect():
        assert tuple(row[column] for column in RESULT_COLUMNS) == reference_predict(
            row.text
        )
