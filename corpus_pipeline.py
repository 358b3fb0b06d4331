"""Pipeline from raw documents to packed training sequences: quality filtering, language ID, deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained documents with their input columns,
regardless of column names. Every stage processes texts of any length without truncation, treats rows with a null key
like any other row, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from wearline.functions.sql import ident
from wearline.llm import jaccard, language, packing, quality
from wearline.llm.chunks import get_vocabulary_path
from wearline.llm.queries import BYTE_PAIR_FILE, END_OF_DOCUMENT
from wearline.llm.tables import read_corpus_table, stored

log = logging.getLogger(__name__)


def keep_clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Null and empty texts are rejected. Each row, including duplicates, is evaluated independently on its own text, so no
    tie-breaking is needed.
    """
    valid_df = quality.clean_lines(
        docs.select(struct("*").alias("document"), "text")
    ).filter("kept")
    overrides = {
        "text": "clean_text AS text",
        "n_chars": "BIGINT(length(clean_text)) AS n_chars",
    }
    return valid_df.selectExpr(
        *(overrides.get(name, f"document.{ident(name)}") for name in docs.columns)
    )


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous, and fill missing labels with the prediction.

    The model is trained on the labeled documents. Null and empty texts are undetermined, and ties are ambiguous.
    Duplicate rows are classified independently. If no document is labeled, all documents containing a letter are
    returned unchanged.
    """
    model = language.fit_language_id_model(docs)
    if not model.languages:
        log.warning("No document names its language, so none can be identified.")
        return docs.filter(col("text").rlike(language.LETTER))
    predictions_df = language.identify_languages(
        docs.select(struct("*").alias("document"), "text"), model, keep=["document"]
    )
    overrides = {"lang": "coalesce(document.lang, lang_pred) AS lang"}
    columns = (overrides.get(name, f"document.{ident(name)}") for name in docs.columns)
    return predictions_df.filter("NOT ambiguous").selectExpr(*columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Null and empty texts
    match nothing and are retained. Duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, sequence position, and the sequence's step and device.

    A null or empty text yields only the end-of-document id. Duplicate rows are packed separately, and chunks of
    equal length are all assigned to a sequence.
    """
    packed = packing.pack_documents(
        docs, get_vocabulary_path(BYTE_PAIR_FILE), END_OF_DOCUMENT
    )
    assigned_df = packed.pieces.join(
        packed.steps.select("sequence_id", "step", "device"), "sequence_id"
    )
    return assigned_df.select(
        *packed.pieces.columns, crc32("ids").alias("ids_crc32"), "step", "device"
    )


STAGES = [
    ("quality_rules", keep_clean_text),
    ("language_id", keep_clear_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
