"""Helpers that load query inputs from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.readings import (
    clean_readings,
    filter_splits,
    get_valid_readings,
)
from wearline.plans.staging import output_folder
from wearline.sources.tables import SCHEMAS, read_table, table_path
from wearline.sources.uploads import open_uploads
from wearline.streaming.runner import replay_as_stream


def load_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rul_truth")


def load_cleaned_readings(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    """Load cleaned readings for the given splits (default: train and test), including rows with null keys."""
    return filter_splits(clean_readings(load_telemetry(spark, data_dir)), *splits)


def load_series_readings(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Load cleaned readings with a non-null unit key and cycle for the given splits (default: train and test)."""
    return get_valid_readings(load_telemetry(spark, data_dir), *splits)


def load_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_uploads(read_table(spark, data_dir, "upload_files"))


def replay_table_as_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, str]:
    """Return a stream that replays the table in micro-batches and a new output directory for the consuming job."""
    output_dir = output_folder(spark, f"{table_name}-stream")
    return (
        replay_as_stream(
            spark, table_path(data_dir, table_name), SCHEMAS[table_name], output_dir
        ),
        output_dir,
    )
