"""Remaining useful life (RUL) labels, normalization and trend features."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import array, ident, to_aliased_columns
from wearline.jobs import features as feature_jobs
from wearline.layout import ENGINES, TEST, TRAIN
from wearline.ml.conditions import CONDITION, ConditionFinder, OperatingConditions
from wearline.ml.preprocessing import Preprocessor, get_feature_selector
from wearline.operators import labels, normalization, temporal
from wearline.operators.columns import union_by_name
from wearline.operators.normalization import SUFFIX, RegimeStatistics
from wearline.operators.readings import clean_readings
from wearline.plans.staging import output_folder, create_literal_df
from wearline.queries import inputs
from wearline.session import TREND_TABLE_SETTINGS, apply_default_settings
from wearline.sources.uploads import ROW_NO, UPLOAD, complete_uploads, upload_readings

_SPLIT_ID_COLUMNS = [ENGINES.record, *ENGINES.truth_key, ENGINES.cycle]
_Z_SCORE_COLUMNS = [name + SUFFIX for name in ENGINES.measures]


def label_run_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each training reading with its engine's RUL in cycles."""
    labelled_df = labels.label_run_to_failure(
        inputs.load_series_readings(spark, data_dir, TRAIN)
    )
    return labelled_df.select(*_SPLIT_ID_COLUMNS, "last_cycle", "rul")


def label_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each test reading using the ground-truth RUL at its engine's last reading."""
    test_df = inputs.load_series_readings(spark, data_dir, TEST).select(
        *_SPLIT_ID_COLUMNS
    )
    return labels.label_censored(test_df, inputs.truth(spark, data_dir))


def pooled_label_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training label inflation per subset when engines are keyed by unit number alone."""
    return labels.pooled_label_inflation(
        inputs.load_series_readings(spark, data_dir, TRAIN)
    )


def _load_normalization_statistics(
    spark: SparkSession, data_dir: str
) -> RegimeStatistics:
    path = output_folder(spark, "statistics")
    RegimeStatistics.fit(inputs.load_cleaned_readings(spark, data_dir, TRAIN)).save(
        path
    )
    return RegimeStatistics.load(spark, path)


def fit_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save each measure's training mean and standard deviation, per subset and globally."""
    return _load_normalization_statistics(spark, data_dir).table


def apply_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert training and test measures to z-scores using each subset's training statistics."""
    statistics = RegimeStatistics.fit(
        inputs.load_cleaned_readings(spark, data_dir, TRAIN)
    )
    normalized_df = statistics.apply(
        inputs.load_cleaned_readings(spark, data_dir), ENGINES.record
    )
    return normalized_df.select(*ENGINES.ids, "used_global", *_Z_SCORE_COLUMNS)


def normalize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the measures of complete uploads to z-scores using only saved training statistics."""
    readings_df = clean_readings(
        upload_readings(complete_uploads(inputs.load_uploaded_files(spark, data_dir)))
    )
    normalized_df = _load_normalization_statistics(spark, data_dir).apply(
        readings_df, ROW_NO
    )
    return normalized_df.select(
        UPLOAD, ROW_NO, ENGINES.regime, "used_global", *_Z_SCORE_COLUMNS
    )


def find_unseen_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test subsets missing from the training data and count the rows that fall back to global statistics."""
    return normalization.unseen_regimes(
        inputs.load_cleaned_readings(spark, data_dir, TRAIN),
        inputs.load_cleaned_readings(spark, data_dir, TEST),
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measures are constant in the training data, globally or within a subset."""
    return normalization.constancy_report(
        inputs.load_cleaned_readings(spark, data_dir, TRAIN)
    )


def find_operating_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the training data's six operating conditions, then compute sensor z-scores per condition."""
    path = output_folder(spark, "conditions")
    ConditionFinder().fit(inputs.load_cleaned_readings(spark, data_dir, TRAIN)).save(
        path
    )
    assigned_df = OperatingConditions.load(path).transform(
        inputs.load_cleaned_readings(spark, data_dir)
    )
    return assigned_df.select(
        ENGINES.record, ENGINES.split, CONDITION, "centre", "sensor_z"
    )


def sensor_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw sensor's difference from the engine's previous reading."""
    return temporal.differences(
        inputs.load_series_readings(spark, data_dir), ENGINES.sensors
    )


def compute_rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 20-reading rolling means and standard deviations of raw sensors, as arrays in sensor order."""
    readings_df = inputs.load_series_readings(spark, data_dir)
    return temporal.rolling_statistics(
        readings_df, ENGINES.sensors, temporal.moving_moments(), ENGINES.ids
    )


def compute_rolling_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 20-reading rolling slopes of raw sensors, with flags for complete windows."""
    readings_df = inputs.load_series_readings(spark, data_dir)
    return temporal.rolling_statistics(
        readings_df, ENGINES.sensors, temporal.moving_slopes(), ENGINES.ids
    )


def build_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine trend statistics for the 21 normalized sensors, before feature pruning.

    The output is many times larger than the input, so tuned defaults are applied to any Parquet settings not already
    set on the session. These also affect later writes in the same session.
    """
    # Disable dictionary encoding for doubles: it costs more time than compression and would overflow immediately.
    double_columns = (
        name for name in temporal.all_statistics() if not name.endswith("_valid")
    )
    encoding_settings = {
        f"parquet.enable.dictionary#{name}.list.element": "false"
        for name in double_columns
    }
    apply_default_settings(spark, TREND_TABLE_SETTINGS | encoding_settings)
    statistics = RegimeStatistics.fit(
        inputs.load_series_readings(spark, data_dir, TRAIN),
        replace(ENGINES, settings=()),
    )
    normalized_df = statistics.apply(
        inputs.load_series_readings(spark, data_dir), ENGINES.record
    )
    return temporal.trend_arrays(
        normalized_df, [sensor + SUFFIX for sensor in ENGINES.sensors], ENGINES.ids
    )


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training features that are highly correlated with an earlier one, and save the selector that drops them."""
    selector = get_feature_selector(
        Preprocessor().fit(inputs.load_series_readings(spark, data_dir, TRAIN))
    )
    selector.save(output_folder(spark, "feature-selector"))
    rows = [
        (
            name,
            feature_no,
            name not in selector.near_copies,
            selector.near_copies.get(name),
        )
        for feature_no, name in enumerate(selector.candidates, 1)
    ]
    return create_literal_df(
        spark, rows, "feature string, feature_no int, kept boolean, dropped_by string"
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test features and their preprocessor, and return each row's features as an array."""
    readings_df = inputs.load_telemetry(spark, data_dir)
    truth_df = inputs.truth(spark, data_dir)
    result = feature_jobs.build_features(
        readings_df, truth_df, output_folder(spark, "features")
    )
    features_expr = f"CAST({array(map(ident, get_feature_selector(result.preprocessor).features))} AS ARRAY<DOUBLE>)"
    return union_by_name(
        df.select(*ENGINES.ids, *to_aliased_columns(features=features_expr), "rul")
        for df in (result.train, result.test)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled readings as dense arrays of their 24 z-scores."""
    readings_df = inputs.load_telemetry(spark, data_dir)
    truth_df = inputs.truth(spark, data_dir)
    return feature_jobs.export_feature_matrix(
        readings_df, truth_df, output_folder(spark, "feature-matrix")
    )
