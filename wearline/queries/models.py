"""Cross-validation folds, training, hyperparameter search and scoring.

These searches evaluate two full-size ``FULL_GRID`` candidates per model family; the underlying jobs accept any
candidates. All except ``resume_model_search`` share a trial store next to their outputs, so a later search on the
same rows reuses the cached scores.
"""

from __future__ import annotations

import itertools
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import (
    array,
    to_column_map,
    ident,
    literal,
    to_aliased_columns,
    is_in,
)
from wearline.jobs import deliveries, training
from wearline.jobs import scoring as scoring_job
from wearline.jobs.conditions import compare_scalings
from wearline.jobs.end_to_end import train_from_documents
from wearline.jobs.features import build_features
from wearline.jobs.importances import report_importances
from wearline.jobs.intervals import train_with_intervals
from wearline.jobs.runs import Run, read_run_log
from wearline.layout import ENGINES, TEST, TRAIN, UNINFORMATIVE_MEASURES
from wearline.ml import scoring, search
from wearline.ml.adaboost import HISTORY_SCHEMA
from wearline.ml.conditions import CONDITION, CONDITION_NAME
from wearline.ml.families import (
    ADABOOST,
    BOOSTED_TREES,
    DEEP_FOREST_GRID,
    LEAF_CAPPED_TREES,
    LIGHT_GRID,
    RANDOM_FOREST,
    candidate,
    grid_candidates,
)
from wearline.ml.fitting import fit_model, prepare_training_data
from wearline.ml.preprocessing import get_feature_selector
from wearline.ml.trials import Trial
from wearline.operators import folds
from wearline.operators.columns import union_by_name
from wearline.operators.metrics import RUN
from wearline.operators.runs import latest_entries
from wearline.plans.staging import output_folder, output_root, create_literal_df
from wearline.queries import inputs
from wearline.sources.deliveries import DELIVERY_ID_COLUMN, LINE_NO
from wearline.sources.tables import SCHEMAS, read_table
from wearline.streaming import arrivals

# Default model for queries where the choice of model is incidental.
SMALL_FOREST = candidate(RANDOM_FOREST, trees=30, depth=7)
# The restart simulation interrupts its search once this many trials are stored.
TRIALS_BEFORE_STOP = 7
# Run-level log entries shown when comparing runs.
_SUMMARY_LOG_ENTRIES = (
    "train_rows",
    "test_rows",
    "cv_n_splits",
    "trigger",
    "status",
    "best_model_name",
    "best_model_cv_rmse",
    *training.TEST_METRICS,
)


def assign_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training unit to one of five folds of nearly equal size."""
    return folds.assign_unit_folds(
        inputs.load_series_readings(spark, data_dir, TRAIN)
    ).drop(ENGINES.split)


def audit_fold_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units in both the training and validation sets of each fold, for unit-level and row-level folds."""
    train_df = inputs.load_series_readings(spark, data_dir, TRAIN)
    audits = {
        "by_unit": folds.audit_folds(
            folds.assign_unit_folds(train_df, allow_empty=True), weight="n_rows"
        ),
        "by_row": folds.audit_folds(
            train_df.withColumns(
                to_column_map(fold=f"1 + pmod(record_id, {folds.DEFAULT_FOLDS})")
            )
        ),
    }
    return union_by_name(
        audit.select(*to_aliased_columns(scheme=literal(scheme)), "*")
        for scheme, audit in audits.items()
    )


def _predict_test_split(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    readings_df = inputs.load_telemetry(spark, data_dir)
    truth_df = inputs.truth(spark, data_dir)
    training_result = training.train_one(
        readings_df, truth_df, candidate(family), output_folder(spark, family)
    )
    return training_result.predictions.drop(ENGINES.split)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 200-tree random forest, then score every test reading."""
    return _predict_test_split(spark, data_dir, RANDOM_FOREST)


def fit_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save up to 100 AdaBoost trees, then score every test reading using their weighted median."""
    return _predict_test_split(spark, data_dir, ADABOOST)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save 300 gradient-boosted trees of depth 4, then score every test reading."""
    return _predict_test_split(spark, data_dir, BOOSTED_TREES)


def fit_leaf_capped_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save 300 gradient-boosted trees (max 31 leaves, min 20 rows per leaf), then score the test split."""
    return _predict_test_split(spark, data_dir, LEAF_CAPPED_TREES)


def adaboost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost on the training features and return the loss and tree weight of each round."""
    _, vectors_df = prepare_training_data(
        inputs.load_series_readings(spark, data_dir, TRAIN)
    )
    model = candidate(ADABOOST).learner(ENGINES.target).fit(vectors_df)
    return create_literal_df(
        spark, [list(entry.values()) for entry in model.history], HISTORY_SCHEMA
    )


def _get_shared_trials_path(spark: SparkSession) -> str:
    return f"{output_root(spark)}/search-trials"


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the candidates of all four families on the same five unit-level folds and write the scores."""
    _, vectors_df = prepare_training_data(
        inputs.load_series_readings(spark, data_dir, TRAIN), fits=folds.DEFAULT_FOLDS
    )
    trials_df = search.score_candidates(
        vectors_df, grid_candidates(LIGHT_GRID), _get_shared_trials_path(spark)
    )
    trials_df.write.parquet(output_folder(spark, "trials"))
    return trials_df.drop("attempt", "finished_at", "is_winner")


def cross_validate_reduced_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 100 boosted trees on the informative measures and return all out-of-fold predictions."""
    layout = ENGINES.without(UNINFORMATIVE_MEASURES)
    _, vectors_df = prepare_training_data(
        inputs.load_series_readings(spark, data_dir, TRAIN), layout, folds.DEFAULT_FOLDS
    )
    booster = candidate(
        BOOSTED_TREES, rounds=100, rate=0.1, depth=3, row_share=1.0, column_share=1.0
    )
    return search.out_of_fold_predictions(vectors_df, booster, layout=layout).select(
        layout.record,
        *layout.truth_key,
        layout.cycle,
        "fold",
        layout.target,
        "prediction",
        "fold_rmse",
        "mean_rmse",
    )


def subset_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well a random forest generalizes to a subset held out from both training and preprocessing."""
    return scoring.regime_transfer(
        inputs.load_series_readings(spark, data_dir, TRAIN), SMALL_FOREST
    )


def forecast_unit_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the remaining useful life of each in-service engine from its latest reading, most urgent first."""
    model = fit_model(inputs.load_series_readings(spark, data_dir, TRAIN), SMALL_FOREST)
    return scoring.forecast_units(
        model,
        inputs.load_series_readings(spark, data_dir, TEST),
        inputs.truth(spark, data_dir),
    )


def _start_run(spark: SparkSession) -> Run:
    return Run.start(spark, output_folder(spark, "artifacts"))


def _search(spark: SparkSession) -> dict[str, object]:
    return {
        "candidates": grid_candidates(LIGHT_GRID),
        "trial_location": _get_shared_trials_path(spark),
    }


def _search_and_refit(
    spark: SparkSession, data_dir: str, run: Run, **options: object
) -> training.Trained:
    readings_df = inputs.load_telemetry(spark, data_dir)
    truth_df = inputs.truth(spark, data_dir)
    return training.train_from_readings(
        readings_df, truth_df, run, **_search(spark), **options
    )


def select_and_refit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the four families, refit and save the best model, and return the leaderboard with its test metrics."""
    training_result = _search_and_refit(spark, data_dir, _start_run(spark))
    row_counts = {
        name: f"{training_result.metrics[name]}L" for name in ("n_train", "n_test")
    }
    test_metrics = {
        name: f"IF(place = 1, DOUBLE({literal(training_result.metrics[name])}), NULL)"
        for name in training.TEST_METRICS
    }
    return training_result.leaderboard.select(
        "model",
        "place",
        "best_params",
        "best_mean_cv_rmse",
        *to_aliased_columns(row_counts),
        *to_aliased_columns(test_metrics),
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a run's features, resume the run from the artifact root alone, and return its predictions."""
    run = _start_run(spark)
    build_features(
        inputs.load_telemetry(spark, data_dir),
        inputs.truth(spark, data_dir),
        run.features_folder,
    )
    return training.resume(spark, run.root, **_search(spark)).predictions.drop(
        ENGINES.split
    )


def resume_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: interrupt a search that includes a deep forest, then resume it from the run folder alone.

    Return every trial with the attempt that fitted it.
    """

    def interrupt_search(trial: Trial) -> None:
        if next(trial_counter) >= TRIALS_BEFORE_STOP:
            raise InterruptedError(f"Broken off in {trial.family}.")

    run = _start_run(spark)
    candidates = grid_candidates(DEEP_FOREST_GRID)
    trial_counter = itertools.count(1)
    build_features(
        inputs.load_series_readings(spark, data_dir, TRAIN),
        _create_empty_truth(spark),
        run.features_folder,
    )
    with suppress(InterruptedError):
        training.resume(
            spark, run.root, candidates, run.folder, after_trial=interrupt_search
        )
    return training.resume(spark, run.root, candidates, run.folder).trials.drop(
        "finished_at"
    )


def _create_empty_truth(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, [], SCHEMAS["rul_truth"])


def track_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise the run log: interrupt run 1 after its first family, complete run 2, and return their log entries."""

    def interrupt_run(family: str) -> None:
        raise InterruptedError(f"Broken off after {family}.")

    first_run = _start_run(spark)
    tags = {"trigger": "manual"}
    with suppress(InterruptedError):
        _search_and_refit(
            spark, data_dir, first_run, tags=tags, after_family=interrupt_run
        )
    _search_and_refit(spark, data_dir, Run.start(spark, first_run.root), tags=tags)
    log_df = read_run_log(spark, first_run.log_folder).filter(
        f"model IS NOT NULL OR {is_in('entry_name', _SUMMARY_LOG_ENTRIES)}"
    )
    return (
        latest_entries(log_df)
        .select(
            *to_aliased_columns(run_no=f"IF({RUN} = {first_run.run_id}, 1, 2)"), "*"
        )
        .drop(RUN)
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a model on the training readings and report its feature importances for sensors and trend statistics."""
    run = _start_run(spark)
    training.train_from_readings(
        inputs.load_series_readings(spark, data_dir, TRAIN),
        _create_empty_truth(spark),
        run,
        **_search(spark),
    )
    return report_importances(spark, run)


def train_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, publish and archive a model from the document collection, and return its test predictions."""
    documents_df = read_table(spark, data_dir, "fleet_documents")
    folder = output_folder(spark, "end-to-end")
    training_result = train_from_documents(
        documents_df,
        f"{folder}/artifacts",
        archive=f"{folder}/archive",
        **_search(spark),
    )
    return training_result.predictions.drop(ENGINES.split).withColumns(
        to_column_map(model=literal(training_result.metrics["best_model"]))
    )


def condition_normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features z-scored per flight condition and compare a random forest trained on them with the baseline."""
    readings_df = inputs.load_telemetry(spark, data_dir)
    truth_df = inputs.truth(spark, data_dir)
    comparison = compare_scalings(
        readings_df,
        truth_df,
        candidate(RANDOM_FOREST),
        output_folder(spark, "scalings"),
    )
    feature_set = comparison.features
    record_col = ENGINES.record
    baseline_df = comparison.baseline.predictions.select(
        record_col, *to_aliased_columns(baseline_prediction="prediction")
    )
    test_df = feature_set.test.join(
        comparison.trained.predictions.select(record_col, "prediction").join(
            baseline_df, record_col
        ),
        record_col,
    )
    features_sql = f"CAST({array(map(ident, get_feature_selector(feature_set.preprocessor).features))} AS ARRAY<DOUBLE>)"
    error_metrics = {
        name: f"DOUBLE({literal(value)})" for name, value in comparison.errors.items()
    }
    return union_by_name([feature_set.train, test_df]).select(
        *ENGINES.ids,
        *to_aliased_columns(
            {CONDITION: f"INT({CONDITION_NAME})"}, features=features_sql
        ),
        ENGINES.target,
        "prediction",
        "baseline_prediction",
        *to_aliased_columns(error_metrics),
    )


def calibrate_life_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 90% prediction interval to each random forest prediction, calibrated on residuals of held-out engines."""
    readings_df = inputs.load_telemetry(spark, data_dir)
    truth_df = inputs.truth(spark, data_dir)
    training_result = train_with_intervals(
        readings_df,
        truth_df,
        candidate(RANDOM_FOREST),
        output_folder(spark, "intervals"),
    )
    return training_result.predictions.select(
        *ENGINES.ids,
        "fold",
        ENGINES.target,
        "prediction",
        "band",
        "rul_low",
        "rul_high",
        *to_aliased_columns(
            test_coverage=f"DOUBLE({literal(training_result.metrics['test_coverage'])})"
        ),
    )


def _get_saved_model_path(spark: SparkSession, data_dir: str) -> str:
    path = output_folder(spark, "model")
    fit_model(inputs.load_series_readings(spark, data_dir, TRAIN), SMALL_FOREST).save(
        path
    )
    return path


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the training readings, then score every uploaded file that has all required columns."""
    uploads_df = read_table(spark, data_dir, "upload_files")
    results = scoring_job.score_uploads(
        uploads_df,
        _get_saved_model_path(spark, data_dir),
        output_folder(spark, "scores"),
    )
    return results.predictions.read()


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming version of ``score_uploads``."""
    stream_df, folder = inputs.replay_table_as_stream(spark, data_dir, "upload_files")
    return arrivals.score_uploads(
        stream_df, _get_saved_model_path(spark, data_dir), folder
    ).result()


def evaluate_on_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the training readings, then evaluate it on each raw delivery's test and truth files."""
    lines_df = read_table(spark, data_dir, "fleet_lines")
    model_path = _get_saved_model_path(spark, data_dir)
    return deliveries.evaluate(
        lines_df, model_path, output_folder(spark, "evaluations")
    ).select(
        DELIVERY_ID_COLUMN,
        ENGINES.regime,
        LINE_NO,
        ENGINES.unit,
        ENGINES.cycle,
        ENGINES.target,
        "prediction",
        "delivery_rmse",
    )
