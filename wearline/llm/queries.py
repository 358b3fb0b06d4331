"""Queries that apply each operator to a full corpus table. Every public function takes ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabulary files are read from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from wearline.llm import (
    captures,
    infilling,
    language,
    neighbours,
    packing,
    pieces,
    pseudo_likelihood,
    quality,
    toxicity,
    urls,
    warc,
)
from wearline.llm.bloom import split_by_ids
from wearline.llm.chunks import get_vocabulary_path
from wearline.llm.jaccard import jaccard_join
from wearline.llm.tables import read_corpus_table, stored
from wearline.plans.staging import create_literal_df, work_folder
from wearline.sources.tables import read_as_stored

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
# Allowlist and blocklist rules for the corpus, as (verdict, host, path prefix).
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).components()


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pseudo_likelihood.score_pseudo_likelihood(
        docs, pseudo_likelihood.fit_masked_model(docs), keep=["doc_id"]
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens; return each segment's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    packed = packing.pack_documents(
        docs, get_vocabulary_path(BYTE_PAIR_FILE), END_OF_DOCUMENT
    )
    segments_df = packed.pieces.withColumn("ids", crc32("ids")).join(
        packed.steps.drop("tier"), "sequence_id"
    )
    return segments_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "ids AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "device",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity by positive-unlabelled learning, holding out one fifth from training.

    Labels of 0 are used only to estimate the class prior; their texts are treated as unlabelled.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, 5), "text"
    )
    labels = read_as_stored(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    train_df = docs.filter("NOT held_out").selectExpr("BIGINT(doc_id) AS id", "text")
    positives_df, _ = split_by_ids(
        train_df, labels.filter("toxic = 1").selectExpr("BIGINT(doc_id) AS id")
    )
    prior = labels.selectExpr("coalesce(avg(INT(toxic = 1)), 0)").first()[0]
    model = toxicity.fit_toxicity(stored(positives_df, "confirmed"), train_df, prior)
    return toxicity.score_toxicity(docs, model, keep=["doc_id", "held_out"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes line-level quality filtering, with the underlying metrics."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.clean_lines(docs).drop("text", "clean_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(1, 3), "text", "lang"
    )
    model = language.fit_language_id_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the merged capture index."""

    def extract_page_id(record_id: str) -> str:
        return f"BIGINT(substring({record_id}, {len(warc.PAGE_URN) + 1}))"

    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), work_folder(spark, "crawl")
    )
    return captures.merge_runs(captures.build_sorted_runs(archives)).selectExpr(
        f"{extract_page_id('record_id')} AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"{extract_page_id('refers_to')} AS refers_to",
        "url_key",
        "position",
        "capture_number",
        "changed",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pieces.encode_pieces(
        docs, get_vocabulary_path(PIECE_MODEL_FILE), keep=["doc_id"]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_as_stored(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(
        pages,
        create_literal_df(spark, URL_RULES, "verdict string, host string, path string"),
    ).drop("url")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split, with digests of the output and restored text."""
    examples = infilling.fill_in_middle(
        read_corpus_table(spark, data_dir, "documents"), seed=1, keep=["doc_id"]
    )
    return infilling.restore_original_text(examples).selectExpr(
        "doc_id",
        "n_chars AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
        "prefix_bytes",
        "middle_bytes",
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return expr(f"crc32(STRING(doc_id)) % {n_folds} = {fold}").alias("held_out")
