"""Reports on past training runs and their archived predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.layout import TEST
from wearline.operators import metrics, runs
from wearline.operators.readings import (
    clean_readings,
    filter_splits,
    get_valid_readings,
)
from wearline.sources.tables import read_table


def _load_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_splits(
        clean_readings(read_table(spark, data_dir, "past_predictions")), TEST
    )


def _load_predictions_with_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_readings(read_table(spark, data_dir, "past_predictions"), TEST)


def build_run_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model families in each run by their best candidate's cross-validation RMSE."""
    return runs.leaderboards(read_table(spark, data_dir, "cv_trials"))


def summarize_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hyperparameter search progress per run and model family, including the fits left to run on restart."""
    trials_df = read_table(spark, data_dir, "cv_trials")
    return runs.search_progress(trials_df, runs.infer_planned_fits(trials_df))


def compute_hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hyperparameter values across all searches by their RMSE gap to the model family's best fit."""
    return runs.hyperparameter_effects(read_table(spark, data_dir, "cv_trials"))


def summarize_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run from its log entries and flag runs that achieved a new best test RMSE."""
    return runs.run_history(read_table(spark, data_dir, "run_log"))


def cv_versus_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's cross-validation RMSE with its test RMSE."""
    return runs.cv_versus_holdout(
        read_table(spark, data_dir, "cv_trials"),
        _load_test_predictions(spark, data_dir),
    )


def compute_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and MAPE for each run's test predictions, per subset and overall."""
    return metrics.metrics_by_regime(_load_test_predictions(spark, data_dir))


def errors_by_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error and bias per RUL bucket to check that it is accurate and conservative near failure."""
    return metrics.errors_by_remaining_life(_load_test_predictions(spark, data_dir))


def last_cycle_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's errors at the latest reading of every engine, largest absolute error first."""
    return metrics.last_cycle_errors(_load_predictions_with_valid_keys(spark, data_dir))


def compare_runs_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise, using only the readings scored by both."""
    return metrics.compare_runs(_load_predictions_with_valid_keys(spark, data_dir))


def units_nearest_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 engines in each subset whose latest predicted RUL is lowest."""
    return metrics.rank_units_by_urgency(
        _load_predictions_with_valid_keys(spark, data_dir)
    )
