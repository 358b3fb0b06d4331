"""Data quality checks, and publishing tables with their validation status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.jobs import validation
from wearline.layout import ENGINES, TEST
from wearline.operators import checks, cycles
from wearline.operators.readings import has_required_ids, get_raw_train_and_test
from wearline.plans.staging import output_folder
from wearline.queries import inputs
from wearline.sources.tables import read_as_stored, read_table

_RAW_UNIT_KEY = ["dataset", *ENGINES.truth_key]


def _load_raw_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_raw_train_and_test(inputs.load_telemetry(spark, data_dir))


def check_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for missing, extra, misordered and mistyped columns."""
    return checks.upload_schemas(inputs.load_uploaded_files(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List subset and split values that do not exactly match an allowed value, with counts and sample rows."""
    return checks.values_outside_domains(inputs.load_telemetry(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reading with a duplicate key, distinguishing exact duplicates from conflicting values."""
    return checks.repeated_keys(
        _load_raw_datasets(spark, data_dir), [*_RAW_UNIT_KEY, ENGINES.cycle]
    )


def check_cycle_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List units whose cycles have gaps or duplicates."""
    return cycles.find_irregular_series(
        _load_raw_datasets(spark, data_dir).filter(has_required_ids()),
        _RAW_UNIT_KEY,
        ENGINES.cycle,
    )


def check_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing-value rate and its severity for each column of the train and test datasets."""
    return checks.dataset_missingness(_load_raw_datasets(spark, data_dir))


def check_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """List units whose ground truth is missing, orphaned, duplicated, null or negative."""
    return checks.truth_problems(
        _load_raw_datasets(spark, data_dir).filter(f"dataset = '{TEST}'"),
        inputs.truth(spark, data_dir),
    )


def check_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivery has train, test and truth lines for every subset."""
    return checks.delivery_volume(read_table(spark, data_dir, "fleet_lines"))


def validate_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality and drift checks, publish the tables with their status, and return violation counts per check."""
    tables = (
        read_as_stored(spark, data_dir, name) for name in ("telemetry", "rul_truth")
    )
    return validation.validate_and_publish(
        *tables, output_folder(spark, "validation")
    ).findings.drop("offenders")


def validate_each_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings, sample violations and a PASS, WARN or FAIL status for each raw delivery."""
    return validation.validate_deliveries(read_table(spark, data_dir, "fleet_lines"))


def validate_against_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save schema manifests of the typed readings and validate the document collection's readings against them."""
    manifests_path = output_folder(spark, "manifests")
    documents_df = read_table(spark, data_dir, "fleet_documents")
    validation.save_manifests(
        read_as_stored(spark, data_dir, "telemetry"), manifests_path
    )
    return validation.validate_against_manifests(
        documents_df, manifests_path, output_folder(spark, "field-findings")
    )


def quarantine_bad_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings of valid units, quarantine the rest, and return each reading's destination and reason."""
    readings_df = inputs.load_telemetry(spark, data_dir)
    truth_df = inputs.truth(spark, data_dir)
    published_df = validation.quarantine(
        readings_df, truth_df, output_folder(spark, "quarantine")
    )
    return published_df.select(ENGINES.record, "destination", "reason")
