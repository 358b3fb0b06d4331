"""Schemas and readers for the Parquet tables in a fleet's data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.layout import ENGINES
from wearline.session import tune_session

INTEGER_SENSORS = ("sensor_17", "sensor_18")
_MEASURES = ", ".join(
    f"{name} {'bigint' if name in INTEGER_SENSORS else 'double'}"
    for name in ENGINES.measures
)

SCHEMAS = {
    "telemetry": (
        f"record_id bigint, unit_number bigint, time_in_cycles bigint, {_MEASURES}, subset string, split string, "
        "loaded_at timestamp_ntz"
    ),
    "rul_truth": "subset string, unit_number bigint, rul bigint",
    "fleet_lines": "delivery_id bigint, file_name string, line_no bigint, line string",
    "fleet_documents": "doc_id bigint, inserted_at timestamp_ntz, body string",
    "upload_files": "upload_id bigint, file_name string, received_at timestamp_ntz, content string",
    "past_predictions": (
        "run_id bigint, unit_number bigint, time_in_cycles bigint, subset string, split string, rul bigint, "
        "prediction double, scored_at timestamp_ntz"
    ),
    "cv_trials": (
        "run_id bigint, model string, candidate int, params string, fold int, rmse double, finished_at timestamp_ntz"
    ),
    "run_log": (
        "run_id bigint, model string, kind string, entry_name string, entry_value string, logged_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    return (
        tune_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that report on the actual columns and types."""
    return tune_session(spark).read.parquet(table_path(data_dir, name))
