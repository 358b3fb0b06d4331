"""Tests for line-level quality filtering, using synthetic navigation, boilerplate and spam lines."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    collect_by_key,
    make_documents_df,
    make_edge_case_texts,
    table,
    with_clashing_columns,
    split_words,
)
from wearline.llm.quality import LineRules, clean_lines

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_CASES = {
    "Home | About us | Shop | Contact.": "navigation",
    "Start » Garden » Tools": "navigation",
    "  Back to top! ": "navigation",
    "Copyright © 2031 Example Works. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without any end": "punctuation",
    "BUY!!! NOW!!! cheap$$$ deals.": "punctuation",
    "See version 2.0 or www.example.org": "punctuation",
    "We went home.": None,
    '"Is it far?" she asked': None,
    "これは文です。": None,
    "It costs $5 and is worth every cent of that price.": None,
    f"{TextGenerator(1).sentence(40)} They even read the privacy policy.": None,
    f"{TextGenerator(2).sentence(20)} | {TextGenerator(3).sentence(20)} | {TextGenerator(4).sentence(20)}": None,
}


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}." for i in range(100)]
    random_texts = [
        "".join(rng.choices("aAb é😀#  \n\n\t\r", k=rng.randint(0, 300)))
        for _ in range(300)
    ]
    boundary_cases = (
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    )
    boundary_texts = map(" ".join, boundary_cases)
    texts = [
        *make_edge_case_texts(),
        *random_texts,
        *boundary_texts,
        "a b c\n" * 20_000,
    ]
    result_df = clean_lines(make_documents_df(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_line_triggers_only_expected_rule(spark):
    body = TextGenerator(5).text(60)
    docs_df = table(
        spark,
        [(line, f"{line}\n{body}") for line in LINE_CASES],
        "line string, text string",
    )
    rows = collect_by_key(clean_lines(docs_df), "line")
    for line, rule in LINE_CASES.items():
        triggered_rules = [
            name
            for name in ("navigation", "boilerplate", "punctuation")
            if rows[line][f"n_{name}_lines"]
        ]
        assert triggered_rules == ([rule] if rule else []), line
        assert rows[line].kept and rows[line].clean_text == (
            body if rule else f"{line}\n{body}"
        )


@pytest.mark.parametrize(
    ("rules", "navigation", "boilerplate"),
    [
        (LineRules(), [0], [4]),
        (
            LineRules(link_labels=["über uns", "Назад"], notices=["Alle Rechte (c)"]),
            [1, 2],
            [5],
        ),
        (LineRules(link_labels=[], notices=[""]), [], []),
    ],
)
def test_phrase_lists_are_configurable_and_support_unicode(
    spark, rules, navigation, boilerplate
):
    links = ["Home.", "« ÜBER UNS!", "назад", "Он шагнул назад."]
    notices = ["All rights reserved.", "ALLE RECHTE (C) 2031.", "Alle Rechte c 2031."]
    result_df = clean_lines(make_documents_df(spark, links + notices), rules)
    for rule, expected in (("navigation", navigation), ("boilerplate", boilerplate)):
        assert collect_sorted_rows(
            result_df.filter(f"n_{rule}_lines > 0"), "doc_id"
        ) == [(doc_id,) for doc_id in expected]


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    body = " ".join(f"w{i}" for i in range(60)) + "."
    texts = [f"{body}\n{'x' * (len(body) + extra_chars)}" for extra_chars in (0, 1)]
    rows = collect_by_key(clean_lines(make_documents_df(spark, texts)))
    actual = [(row.base_failed, row.kept, row.clean_text) for row in (rows[0], rows[1])]
    assert actual == [(False, True, body), (False, False, body)]
    assert rows[0].lost_share == 0.5
    assert (
        not clean_lines(
            make_documents_df(spark, texts[:1]), LineRules(max_lost_share=0.4)
        )
        .first()
        .kept
    )


def test_removes_duplicate_lines_and_preserves_clean_text(spark):
    first, second, third = (TextGenerator(seed).sentence(40) for seed in range(3))
    texts = [
        f"{first}\n\n  {second}\r\n",
        "\n".join([first, "Again.", second, "", "Again.", third]),
    ]
    rows = collect_by_key(clean_lines(make_documents_df(spark, texts)))
    assert (rows[0].kept, rows[0].clean_text, rows[0].lost_share) == (True, texts[0], 0)
    assert (rows[1].kept, rows[1].clean_text) == (
        True,
        "\n".join([first, "Again.", second, third]),
    )


def test_preserves_extra_columns_and_evaluates_every_row(spark):
    text = TextGenerator(6).text()
    result_df = clean_lines(
        with_clashing_columns(
            table(spark, [(1, text), (1, text), (None, text), (2, None)])
        )
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(
        collect_sorted_rows(result_df, "doc_id", "kept", "words", "clean_text")
    ) == {
        (1, True, "extra", text): 2,
        (None, True, "extra", text): 1,
        (2, False, "extra", None): 1,
    }
    assert clean_lines(make_documents_df(spark, [])).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        clean_lines(spark.range(3).selectExpr("STRING(id) AS text")).filter("kept")
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
