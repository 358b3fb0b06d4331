"""Drift detection for test readings, deliveries and uploads, with the training data as the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import to_aliased_columns
from wearline.jobs.deliveries import report_drift
from wearline.jobs.validation import write_drift_report
from wearline.layout import ENGINES, TRAIN
from wearline.operators import drift
from wearline.operators.columns import union_by_name
from wearline.plans.staging import output_folder
from wearline.queries import inputs
from wearline.sources.tables import read_table
from wearline.sources.uploads import upload_readings

_IS_TRAIN = f"split = '{TRAIN}'"
_TRAIN_TEST_RENAMES = {
    "n_baseline": "n_train",
    "n_current": "n_test",
    "baseline_share": "train_share",
    "current_share": "test_share",
    "n_current_outside": "n_test_outside",
}


def _compare_test_to_train(spark: SparkSession, data_dir: str) -> drift.Comparison:
    return drift.Comparison(
        inputs.load_cleaned_readings(spark, data_dir), _IS_TRAIN, ENGINES.measures
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes train-to-test drift scores and severity levels for each measure, and writes the report."""
    return write_drift_report(
        inputs.load_telemetry(spark, data_dir), output_folder(spark, "drift-report")
    )


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarizes train-to-test drift in one row: measures checked, warning and drift counts, and overall status."""
    return drift.summarize(_compare_test_to_train(spark, data_dir).report())


def drift_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the bin proportions used for each drift score, and the count of test values outside the train range."""
    return (
        _compare_test_to_train(spark, data_dir)
        .bins()
        .withColumnsRenamed(_TRAIN_TEST_RENAMES)
    )


def ks_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the exact train-test Kolmogorov-Smirnov distance per measure, with both tie-handling methods."""
    return (
        _compare_test_to_train(spark, data_dir)
        .distances()
        .withColumnsRenamed(_TRAIN_TEST_RENAMES)
    )


def drift_summary_by_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarizes drift per subset, so that a change in the mix of subsets is not mistaken for sensor drift."""
    readings_df = inputs.load_cleaned_readings(spark, data_dir).filter(
        "subset IS NOT NULL"
    )
    return drift.summarize(
        drift.Comparison(readings_df, _IS_TRAIN, ENGINES.measures, ["subset"]).report(),
        ["subset"],
    )


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes each measure's population stability index (PSI) between train and the pooled scoring uploads."""
    train_df = inputs.load_cleaned_readings(spark, data_dir, TRAIN).select(
        *ENGINES.measures, *to_aliased_columns(is_train="true")
    )
    uploads_df = upload_readings(inputs.load_uploaded_files(spark, data_dir)).select(
        *ENGINES.measures, *to_aliased_columns(is_train="false")
    )
    report_df = drift.Comparison(
        union_by_name([train_df, uploads_df]), "is_train", ENGINES.measures
    ).report()
    return report_df.selectExpr("measure", "n_current AS n_values", "psi")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes drift scores and severity levels for each raw delivery against the train readings, before loading."""
    lines_df = read_table(spark, data_dir, "fleet_lines")
    readings_df = inputs.load_telemetry(spark, data_dir)
    report_df = report_drift(
        lines_df, readings_df, output_folder(spark, "delivery-drift")
    )
    return report_df.drop("edges").withColumnRenamed("n_current", "n_values")


def approx_ks_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screens every subset and measure for train-to-test drift using approximate KS, with an error of at most 0.01."""
    readings_df = inputs.load_cleaned_readings(spark, data_dir).filter(
        "subset IS NOT NULL"
    )
    return drift.screen(
        readings_df, _IS_TRAIN, ENGINES.measures, ["subset"]
    ).withColumnsRenamed(_TRAIN_TEST_RENAMES)
