"""Ingestion and export queries for raw deliveries, documents, uploads and telemetry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wearline.jobs import ingestion, loading
from wearline.jobs.exports import export_csv
from wearline.layout import ENGINES, TEST, UNINFORMATIVE_MEASURES
from wearline.operators.labels import label_censored
from wearline.plans.staging import materialize, output_folder, ensure_parallelism
from wearline.queries import inputs
from wearline.sources import deliveries, documents, manifests
from wearline.sources.deliveries import DELIVERY_ID_COLUMN, LINE_NO
from wearline.sources.tables import read_table
from wearline.sources.uploads import upload_readings

log = logging.getLogger(__name__)


def read_fleet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the raw train and test files into named columns, with a rejection reason for each invalid line."""
    parsed_df = deliveries.extract_readings(
        ensure_parallelism(read_table(spark, data_dir, "fleet_lines"))
    )
    return parsed_df.withColumnRenamed("dataset", ENGINES.split).select(
        DELIVERY_ID_COLUMN,
        "file_name",
        LINE_NO,
        *ENGINES.reading_columns,
        "rejected_because",
    )


def read_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the raw ground truth files, which identify units only by line position, into a table keyed by unit."""
    truth_df = deliveries.extract_truth(read_table(spark, data_dir, "fleet_lines"))
    return truth_df.select(
        DELIVERY_ID_COLUMN, *ENGINES.truth_key, LINE_NO, ENGINES.target
    )


def load_fleet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the raw train, test and truth files of all deliveries into a document store, and reads the store back."""
    path = output_folder(spark, "fleet-store")
    loading.load_deliveries(read_table(spark, data_dir, "fleet_lines"), path)
    return loading.document_store(spark, path).read().drop(ENGINES.split)


def label_raw_test_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels raw test readings from the same delivery's ground truth files, which identify units by line position."""
    lines_df = read_table(spark, data_dir, "fleet_lines")
    id_cols = [DELIVERY_ID_COLUMN, ENGINES.regime, LINE_NO, ENGINES.unit, ENGINES.cycle]
    parsed_df = deliveries.parse_readings(
        deliveries.select_dataset_lines(ensure_parallelism(lines_df), TEST)
    )
    test_df = (
        materialize(parsed_df.select(*id_cols, "rejected_because"))
        .filter("rejected_because IS NULL")
        .select(*id_cols)
    )
    return label_censored(
        test_df,
        deliveries.extract_truth(lines_df),
        ENGINES.within(DELIVERY_ID_COLUMN, LINE_NO),
    ).drop("last_cycle")


def ingest_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the document collection into typed train, test and truth tables; returns every document with its route."""
    return ingestion.ingest(
        read_table(spark, data_dir, "fleet_documents"),
        output_folder(spark, "ingestion"),
    )


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles the document fields per route: their JSON types and whether they have any non-null values."""
    return documents.field_census(
        ensure_parallelism(read_table(spark, data_dir, "fleet_documents"))
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses all uploaded files into one typed table, regardless of delimiter and column order."""
    return upload_readings(inputs.load_uploaded_files(spark, data_dir))


def write_schema_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infers and saves a schema manifest for each uploaded file, and reads them back with one row per column."""
    path = output_folder(spark, "manifests")
    manifests.write_manifests(
        manifests.infer_manifests(inputs.load_uploaded_files(spark, data_dir)), path
    )
    return manifests.manifest_columns(manifests.read_manifests(spark, path))


def append_skipping_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the telemetry to a keyed store in monthly batches, and counts the rows each inserted and skipped."""
    return loading.append_monthly_loads(
        inputs.load_telemetry(spark, data_dir), output_folder(spark, "reading-store")
    )


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every reading as a JSON record with explicit nulls, ready for a document store."""
    records_df = documents.json_records(inputs.load_telemetry(spark, data_dir))
    path = output_folder(spark, "json-records")
    log.info(
        "Wrote %d JSON records to %s",
        documents.write_json_records(records_df, path),
        path,
    )
    return records_df


def export_reduced_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes train and test as CSV without the uninformative measures, and reads them back."""
    return export_csv(
        inputs.load_telemetry(spark, data_dir),
        output_folder(spark, "reduced-csv"),
        UNINFORMATIVE_MEASURES,
    )
