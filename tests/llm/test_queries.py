"""End-to-end tests of the corpus queries against SQL, reference implementations or held-out labels."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import (
    assert_matches_sql,
    of,
    collect_sorted_rows,
    run_queries_concurrently,
)
from wearline.llm import queries, queries_sql
from wearline.llm.chunks import get_vocabulary_path
from wearline.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood

REFERENCE_SQL = {
    queries.similar_documents: queries_sql.SHINGLE_COMPONENTS,
    queries.quality_verdicts: queries_sql.LINE_RULE_VERDICTS,
    queries.url_verdicts: queries_sql.LONGEST_MATCHING_RULES,
    queries.infilling_examples: queries_sql.INFILLING_DIGESTS,
}


@pytest.fixture(scope="module")
def data(given_data):
    return str(given_data / "sf0.01")


@pytest.fixture(scope="module")
def started(request, spark, data):
    yield from run_queries_concurrently(request, lambda query: query(spark, data))


@pytest.fixture(scope="module")
def docs(data):
    return pd.read_parquet(f"{data}/documents.parquet").merge(
        pd.read_parquet(f"{data}/labels.parquet"), how="left"
    )


def join_documents(result_df, docs_pdf):
    joined_pdf = result_df.toPandas().merge(docs_pdf, on="doc_id", validate="1:1")
    assert len(joined_pdf) == len(docs_pdf)
    return joined_pdf


def compute_hash_buckets(keys, num_buckets):
    return keys.map(lambda key: zlib.crc32(str(key).encode()) % num_buckets)


def pairwise_auc(positive_scores, negative_scores):
    return (positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()).mean()


@of(*REFERENCE_SQL)
def test_query_matches_reference_sql(result, query, data):
    assert assert_matches_sql(result, REFERENCE_SQL[query], data) > 0


@of(queries.nearest_neighbours)
def test_nearest_neighbour_recall_is_at_least_90_percent(result, data):
    embeddings_pdf = pd.read_parquet(f"{data}/embeddings.parquet")
    vec_ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(np.float64)
    expected = {
        (query_id, neighbour_id)
        for query_id, query_vector in zip(vec_ids, vectors)
        if query_id % 100 == 0
        for neighbour_id in vec_ids[
            np.argsort(np.linalg.norm(vectors - query_vector, axis=1))[1:11]
        ]
    }
    actual = set(collect_sorted_rows(result, "query_id", "vec_id"))
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@of(queries.document_likelihoods)
def test_high_quality_documents_have_higher_likelihood(result, docs):
    joined_pdf = join_documents(result, docs)
    assert (
        pairwise_auc(
            *(
                joined_pdf.mean_log_probability[joined_pdf.quality == label]
                for label in (1, 0)
            )
        )
        > 0.6
    )


@of(queries.document_likelihoods)
def test_trained_masked_model_outperforms_untrained_baseline(result, spark, data):
    corpus_df = spark.read.parquet(f"{data}/documents.parquet")
    baseline_df = score_pseudo_likelihood(
        corpus_df, fit_masked_model(corpus_df, steps=1, learning_rate=0)
    )
    per_token_expr = "sum(pseudo_log_likelihood) / sum(n_tokens)"
    assert (
        result.selectExpr(per_token_expr).first()[0]
        > baseline_df.selectExpr(per_token_expr).first()[0] + 0.5
    )


@of(queries.packed_sequences)
def test_packed_checksums_match_tokenizer_output(result, docs):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.BYTE_PAIR_FILE))
    encodings = tokenizer.encode_batch(list(docs.text), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(docs.doc_id, encodings)
    }
    token_counts = Counter()
    for piece in result.orderBy("start").collect():
        assert (
            piece.start == token_counts[piece.doc_id]
            and piece.offset + piece.length <= piece.tier <= 2048
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


@of(queries.toxicity_scores)
def test_held_out_toxic_documents_score_higher(result, docs):
    joined_pdf = join_documents(result, docs)
    assert (
        joined_pdf.held_out == (compute_hash_buckets(joined_pdf.doc_id, 5) == 0)
    ).all()
    toxic_pdf, clean_pdf = (
        joined_pdf[joined_pdf.held_out & (joined_pdf.toxic == label)]
        for label in (1, 0)
    )
    assert pairwise_auc(toxic_pdf.score, clean_pdf.score) > 0.95
    assert toxic_pdf.predicted.mean() > 0.6 and clean_pdf.predicted.mean() < 0.03


@of(queries.quality_verdicts)
def test_line_rules_keep_high_quality_and_reject_low_quality_documents(result, docs):
    joined_pdf = join_documents(result, docs)
    assert (
        joined_pdf.kept[(joined_pdf.quality == 1) & ~joined_pdf.base_failed].mean()
        > 0.99
    )
    assert joined_pdf.kept[joined_pdf.quality == 0].mean() < 0.1


@of(queries.document_languages)
def test_predicts_language_of_held_out_documents(result, docs):
    joined_pdf = join_documents(result, docs)
    assert (
        joined_pdf.held_out == (compute_hash_buckets(joined_pdf.doc_id, 3) == 1)
    ).all()
    assert (joined_pdf.lang_pred == joined_pdf.lang)[joined_pdf.held_out].mean() > 0.98


@of(queries.archived_captures)
def test_archives_each_page_as_response_or_revisit_record(result, data):
    first_id_by_html, expected = {}, []
    for page in (
        pd.read_parquet(f"{data}/pages.parquet").sort_values("page_id").itertuples()
    ):
        payload = page.html.encode()
        first_id = first_id_by_html.setdefault(page.html, page.page_id)
        record_fields = (
            ("response", None) if first_id == page.page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page.page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert (
        collect_sorted_rows(
            result,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


@of(queries.piece_encodings)
def test_piece_encodings_match_sentencepiece_and_round_trip(result, docs):
    joined_pdf = join_documents(result, docs)
    processor = SentencePieceProcessor(
        model_file=get_vocabulary_path(queries.PIECE_MODEL_FILE)
    )
    assert joined_pdf.round_trips.all() and list(
        map(list, joined_pdf.ids)
    ) == processor.encode(list(joined_pdf.text))
