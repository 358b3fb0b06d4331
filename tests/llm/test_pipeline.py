"""Tests for the corpus pipeline and its stages, using synthetic clean and low-quality documents."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    TextGenerator,
    collect_by_key,
    make_edge_case_texts,
    table,
    with_clashing_columns,
)
from wearline.llm.chunks import get_vocabulary_path
from wearline.llm.queries import BYTE_PAIR_FILE

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return table(
        spark,
        [(*row, None, None if row[1] is None else len(row[1])) for row in rows],
        SCHEMA,
    )


def test_packed_output_reflects_all_stages(spark, tmp_path):
    generators = {
        language: TextGenerator(1, language) for language in ("ka", "ol", "zg")
    }
    clean_rows = [
        (doc_id, generators[language].text(20), language)
        for doc_id, language in enumerate([*generators] * 15)
    ]
    body = generators["ol"].text(20)
    edit_text = generators["ka"].edited
    dirty_rows = [
        (100, f"Home | Shop | Contact\n{body}\nAll rights reserved.", None),
        (101, "Too short.", "ka"),
        (102, generators["ka"].text(20).replace(" ", "$$$ "), "ka"),
        (103, " ".join(map(str, range(100))) + ".", "ka"),
        (104, clean_rows[0][1], "ka"),
        (105, edit_text(clean_rows[3][1], 2), "ka"),
        (106, f"Back to top\n{body}", "ol"),
    ]
    documents(spark, [*dirty_rows, *clean_rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    ids_by_doc = {}
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_PAIR_FILE))
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded_texts == {
        100: body,
        **{doc_id: text for doc_id, text, _ in clean_rows},
    }


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name, stage):
    ka_text = TextGenerator(2).text()
    zg_text = TextGenerator(2, "zg").text()
    edge_case_rows = [
        (doc_id, text, None) for doc_id, text in enumerate(make_edge_case_texts(), 10)
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                (1, ka_text, "ka"),
                (1, ka_text, "ka"),
                (None, zg_text, "zg"),
                *edge_case_rows,
            ],
        )
    )
    result_df = stage(spark, docs_df, "unused")
    rows = collect_by_key(result_df)
    longest_doc_id = edge_case_rows[-1][0]
    assert {1, None, longest_doc_id} <= rows.keys()
    doc_starts_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert doc_starts_df.filter("doc_id = 1").count() == (
        1 if name == "jaccard_join" else 2
    )
    assert (10 in rows) == (name in ("jaccard_join", "packing"))
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and rows[1] == docs_df.first()
        assert rows[longest_doc_id].lang == ("ka" if name == "language_id" else None)


def test_language_filter_keeps_alphabetic_text_when_corpus_is_unlabelled(spark, caplog):
    docs_df = documents(
        spark, [(1, TextGenerator(2).text(), None), (2, "12 34", None), (3, None, None)]
    )
    assert corpus_pipeline.keep_clear_languages(
        spark, docs_df, "unused"
    ).collect() == docs_df.take(1)
    assert "No document names its language" in caplog.text


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, stage):
    assert stage(spark, documents(spark, []), "unused").collect() == []
