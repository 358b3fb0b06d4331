"""Test fill-in-the-middle against a Python string-slicing reference, and verify that it round-trips."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    make_edge_case_texts,
    table,
    with_clashing_columns,
)
from wearline.llm.infilling import (
    BYTES,
    UNITS,
    MultibyteIndex,
    Sentinels,
    fill_in_middle,
    restore_original_text,
)

RESULT_COLUMNS = (
    "n_chars",
    "form",
    "prefix_chars",
    "middle_chars",
    "prefix_bytes",
    "middle_bytes",
    "output",
)


def reference_infill(key, text, unit, seed=0):
    text, digest = (
        text or "",
        hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest(),
    )
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
        or draws[2] % 100 >= 90
    ):
        return len(text), "plain", None, None, None, None, text
    if unit == BYTES:
        data = text.encode()
        low, high = sorted(
            len(data[: draw % (len(data) + 1)].decode(errors="ignore"))
            for draw in draws[:2]
        )
    else:
        low, high = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = text[:low]
    middle = text[low:high]
    suffix = text[high:]
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if draws[3] % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        len(text),
        form,
        low,
        high - low,
        len(prefix.encode()),
        len(middle.encode()),
        f"{context}<M>{middle}",
    )


@given(st.text())
def test_multibyte_index_converts_between_code_point_and_byte_offsets(text):
    data = text.encode()
    index = MultibyteIndex.of(np.frombuffer(data, np.uint8))
    char_offsets = range(len(text) + 1)
    byte_offsets = range(len(data) + 1)
    assert index.to_bytes(np.array(char_offsets)).tolist() == [
        len(text[:end].encode()) for end in char_offsets
    ]
    assert index.to_points(np.array(byte_offsets)).tolist() == [
        len(data[:end].decode(errors="ignore")) for end in byte_offsets
    ]
    assert len(index.points) - 1 == sum(not character.isascii() for character in text)


@pytest.mark.parametrize("unit", UNITS)
def test_examples_match_reference_and_round_trip(strained, unit):
    tricky_texts = [
        "<",
        "<P",
        "P>",
        "<<S",
        "M>>",
        "a<M",
        "<S<P<M",
        "<P>",
        "x<S>y",
        "é<M>",
        "😀",
        "😀点é",
        "點" * 500,
    ]
    prose = [
        TextGenerator(seed, language).text(2)
        for seed in range(40)
        for language in ("ka", "ol", "жа")
    ]
    docs = [
        *enumerate([*make_edge_case_texts(), *tricky_texts * 9, *prose]),
        (None, "no key"),
        (-7, "twice"),
        (-7, "twice"),
    ]
    examples_df = restore_original_text(
        fill_in_middle(with_clashing_columns(table(strained, docs)), unit=unit)
    )
    expected = Counter(
        (key, *reference_infill(key, text, unit), text or "", "extra")
        for key, text in docs
    )
    assert (
        Counter(
            map(
                tuple,
                examples_df.select(
                    "doc_id", *RESULT_COLUMNS, "restored", "score"
                ).collect(),
            )
        )
        == expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_percentages_and_sentinels_are_configurable(spark):
    sentinels = Sentinels("<|pré|>", "<|mid|>", "<|suf|>")
    docs = make_documents_df(spark, ["keeps <P> and 'quotes' as text"] * 2000)
    examples_df = fill_in_middle(
        docs, seed=5, infill_percent=50, spm_percent=100, sentinels=sentinels
    )
    rows = restore_original_text(examples_df, sentinels=sentinels).collect()
    assert Counter(row.form for row in rows) == {
        "plain": pytest.approx(1000, 0.1),
        "spm": pytest.approx(1000, 0.1),
    }
    assert all(
        row.restored == row.text
        and row.output.startswith("<|suf|>") == (row.form == "spm")
        for row in rows
    )
    assert "Exchange" not in get_physical_plan(examples_df)


def test_result_columns_overwrite_conflicting_input_columns(spark):
    docs = table(
        spark,
        [(3, "some text", "old", -1)],
        "doc_id long, output string, FORM string, n_chars long",
    )
    examples_df = fill_in_middle(docs, text="output")
    assert examples_df.columns == ["doc_id", *RESULT_COLUMNS]
    assert collect_sorted_rows(examples_df) == [
        (3, *reference_infill(3, "some text", "code_points"))
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Deliberately invalid UTF-8: an unexpected continuation byte and a truncated multibyte sequence.
    docs = spark.range(40).selectExpr("id AS doc_id", "STRING(X'618062E782') AS text")
    rows = restore_original_text(fill_in_middle(docs, keep=[])).collect()
    assert {(row.n_chars, row.restored) for row in rows} == {(4, "a�b�")}


@pytest.mark.parametrize("texts", [[], [None, None]], ids=["no_rows", "no_texts"])
def test_handles_empty_input_and_null_texts(spark, texts):
    assert collect_sorted_rows(
        restore_original_text(fill_in_middle(make_documents_df(spark, texts))),
        "form",
        "restored",
    ) == [("plain", "")] * len(texts)


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<S>"),
        ("", "<M>", "<S>"),
        ("#P#", "<M>", "<S>"),
        ("ab", "bc", "x"),
    ],
)
def test_rejects_sentinels_that_can_overlap(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
