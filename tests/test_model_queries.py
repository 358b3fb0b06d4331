"""Tests for the model training queries, evaluated by accuracy on held-out units.

By default they run on a small synthetic fleet, with every ensemble reduced to a few trees. With ``-m slow`` they run
with their actual hyperparameters on sf0.01.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from contextvars import ContextVar
from itertools import product
from statistics import fmean, pstdev

import pytest

from tests import fleets
from tests.compare import assert_matches_sql, of, run_sql, run_queries_concurrently
from wearline.layout import ENGINES
from wearline.ml import families
from wearline.ml.families import ADABOOST, RANDOM_FOREST, candidate, grid_candidates
from wearline.operators.runs import FAMILIES
from wearline.queries import exchange_sql, features_sql, models, models_sql
from wearline.queries.inputs_sql import TELEMETRY_CTES, UPLOAD_CTES, WHITE_SPACE

LABELLED_ROWS = f"""
WITH {TELEMETRY_CTES} SELECT record_id, subset, unit_number, time_in_cycles, rul FROM labelled WHERE split = """
# These queries need a best model but do not test the search, so on the small fleet they evaluate only one candidate.
POST_SEARCH_QUERIES = (
    models.resume_training,
    models.train_end_to_end,
    models.feature_importances,
)
current_query = ContextVar("running")


def small_search(grid):
    return grid_candidates(grid)[
        : 1 if current_query.get() in POST_SEARCH_QUERIES else None
    ]


def small_candidate(family, **settings):
    return candidate(
        family,
        **settings | ({"trees": 5} if family == RANDOM_FOREST else {"rounds": 2}),
    )


def make_small_tables():
    """Build a valid fleet in which only two sensors vary, as readings, documents, a delivery and an upload."""
    fleet = fleets.make_valid_fleet()
    for row in fleet["telemetry"]:
        row |= {
            name: row[name] - row["ops_3"] if name in ("sensor_2", "sensor_7") else 1
            for name in ENGINES.measures
        }
    return fleet | {
        "fleet_documents": fleets.documents(fleet),
        "fleet_lines": fleets.make_delivery_lines(1, fleet),
        "upload_files": fleets.make_uploads(
            [fleets.format_upload_text(fleet["telemetry"]), "not,ours"]
        ),
    }


@pytest.fixture(
    scope="module", params=["small", pytest.param("sf0.01", marks=pytest.mark.slow)]
)
def data(request, given_data, tmp_path_factory):
    if request.param != "small":
        yield str(given_data / request.param)
        return
    with pytest.MonkeyPatch.context() as patch:
        for module in (families, models):
            patch.setattr(module, "candidate", small_candidate)
        patch.setattr(models, "grid_candidates", small_search)
        yield fleets.write_data_folder(
            tmp_path_factory.mktemp("small"), make_small_tables()
        )


@pytest.fixture(scope="module")
def started(request, spark, data):
    def run_query(query):
        current_query.set(query)
        return query(spark, data)

    yield from run_queries_concurrently(request, run_query)


@pytest.fixture(scope="module")
def labels(data):
    """Return the non-null labels for each split."""
    return {
        split: [
            row[-1]
            for row in run_sql(f"{LABELLED_ROWS} '{split}' AND rul IS NOT NULL", data)[
                1
            ]
        ]
        for split in ("train", "test")
    }


def rmse(pairs):
    return math.sqrt(
        fmean(
            (prediction - label) ** 2
            for label, prediction in pairs
            if label is not None
        )
    )


def assert_beats_mean_baseline(pairs, train_labels):
    train_mean = fmean(train_labels)
    assert all(math.isfinite(prediction) for _, prediction in pairs)
    assert rmse(pairs) < 0.9 * rmse((label, train_mean) for label, _ in pairs)


@of(
    models.fit_random_forest,
    models.fit_adaboost,
    models.fit_boosted_trees,
    models.fit_leaf_capped_trees,
    models.resume_training,
)
def test_predictions_cover_test_set_and_beat_baseline(result, data, labels):
    assert_matches_sql(result.drop("prediction"), f"{LABELLED_ROWS} 'test'", data)
    assert_beats_mean_baseline(
        result.select("rul", "prediction").collect(), labels["train"]
    )


@of(models.adaboost_rounds)
def test_boosting_rounds_are_consistent(result, labels):
    rounds = result.collect()
    assert [row.round_no for row in rounds] == list(range(1, len(rounds) + 1))
    assert (
        len(rounds) == models.candidate(ADABOOST).learner("rul").rounds
        or rounds[-1].mean_loss >= 0.5
    )
    assert rounds[0].effective_rows == len(labels["train"])
    for row in rounds[:-1]:
        assert row.tree_weight == pytest.approx(
            0.1 * math.log((1 - row.mean_loss) / row.mean_loss)
        )
        assert 1 <= row.effective_rows <= row.n_train == len(labels["train"])


@of(models.grid_search_scores)
def test_every_candidate_is_scored_on_all_rows(result, labels):
    trials = result.collect()
    for key in (
        (family, candidate_no) for family in FAMILIES for candidate_no in (1, 2)
    ):
        folds = [row for row in trials if (row.model, row.candidate) == key]
        assert [row.fold for row in folds] == [1, 2, 3, 4, 5]
        assert sum(row.n_validation for row in folds) == len(labels["train"])
        assert folds[0].mean_rmse == pytest.approx(fmean(row.rmse for row in folds))
        assert folds[0].mean_rmse < 0.9 * pstdev(labels["train"])


@of(models.resume_model_search)
def test_interrupted_search_completes_on_second_attempt(result, labels):
    trials = result.collect()
    assert [row[:3] for row in trials] == list(product(FAMILIES, (1, 2), range(1, 6)))
    assert 7 <= Counter(row.attempt for row in trials)[1] <= 10 and {
        row.attempt for row in trials
    } == {1, 2}
    assert [json.loads(row.params)["depth"] for row in trials[:10:5]] == [10, 20]
    best_trial = min(trials, key=lambda row: row.mean_rmse)
    assert [row[:2] for row in trials if row.is_winner] == [best_trial[:2]] * 5
    assert best_trial.mean_rmse < 0.9 * pstdev(labels["train"])


@of(models.calibrate_life_intervals)
def test_intervals_match_held_out_residual_percentiles_per_band(result, data, labels):
    def percentile(values, percent):
        return sorted(values)[math.ceil(percent * len(values) / 100) - 1]

    rows = result.collect()
    train, test = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    unit_folds_sql = f"SELECT subset, unit_number, fold FROM ({models_sql.UNIT_FOLDS})"
    assert_matches_sql(
        result.select("subset", "unit_number", "fold").dropna().distinct(),
        unit_folds_sql,
        data,
    )
    band_edges = [
        percentile([row.prediction for row in train], percent)
        for percent in range(10, 100, 10)
    ]
    assert all(
        row.band == 1 + sum(edge < row.prediction for edge in band_edges)
        for row in rows
    )
    for band in {row.band for row in rows}:
        residuals = [
            row.rul - row.prediction
            for row in [row for row in train if row.band == band] or train
        ]
        offsets = percentile(residuals, 5), percentile(residuals, 95)
        for row in (row for row in rows if row.band == band):
            assert [row.rul_low, row.rul_high] == [
                max(row.prediction + offset, 0) for offset in offsets
            ]
    coverage = fmean(
        row.rul_low <= row.rul <= row.rul_high for row in test if row.rul is not None
    )
    assert (
        rows[0].test_coverage == pytest.approx(coverage)
        and coverage > 0.75
        and len(train) == len(labels["train"])
    )
    assert_beats_mean_baseline(
        [(row.rul, row.prediction) for row in test], labels["train"]
    )


@of(models.condition_normalized_features)
def test_both_scaling_methods_are_evaluated_on_same_rows(result, data, labels):
    test_df = result.filter("split = 'test'")
    ids_df = test_df.select(
        "record_id", "subset", "unit_number", "time_in_cycles", "rul"
    )
    assert_matches_sql(ids_df, f"{LABELLED_ROWS} 'test'", data)
    assert result.filter(
        "prediction IS NULL AND baseline_prediction IS NULL"
    ).count() == len(labels["train"])
    rows = test_df.drop("features").collect()
    for prefix in ("", "baseline_"):
        pairs = [(row.rul, row[f"{prefix}prediction"]) for row in rows]
        assert_beats_mean_baseline(pairs, labels["train"])
        assert rows[0][f"{prefix}rmse"] == pytest.approx(rmse(pairs))
    assert rows[0].rmse_gain == rows[0].baseline_rmse - rows[0].rmse


@of(models.select_and_refit_model)
def test_only_best_model_has_test_metrics(result, labels):
    best, *others = ranking = result.orderBy("place").collect()
    assert {row.model for row in ranking} == set(FAMILIES) and json.loads(
        best.best_params
    )
    assert ranking == sorted(ranking, key=lambda row: row.best_mean_cv_rmse)
    assert (best.n_train, best.n_test) == (len(labels["train"]), len(labels["test"]))
    train_mean = fmean(labels["train"])
    assert (
        best.test_mae
        <= best.test_rmse
        < 0.9 * rmse((label, train_mean) for label in labels["test"])
    )
    assert {row.test_rmse for row in others} == {None}


@of(models.track_training_runs)
def test_interrupted_run_retains_completed_results(result, labels):
    log = {tuple(row[:4]): row.entry_value for row in result.collect()}
    assert Counter(key[:2] for key in log) == {
        (1, None): 5,
        (1, RANDOM_FOREST): 12,
        (2, None): 11,
        **{(2, family): 12 for family in FAMILIES},
    }
    assert [log[run, None, "tag", "status"] for run in (1, 2)] == ["failed", "finished"]
    assert log[1, None, "tag", "trigger"] == "manual"
    assert log[1, None, "param", "train_rows"] == str(len(labels["train"]))
    metrics = {
        (family, name): float(value)
        for (run, family, kind, name), value in log.items()
        if (run, kind) == (2, "metric")
    }
    best = {
        family: min(
            fmean(
                metrics[family, f"rmse_{candidate_no}_{fold}"] for fold in range(1, 6)
            )
            for candidate_no in (1, 2)
        )
        for family in FAMILIES
    }
    assert best == {family: metrics[family, "best_mean_cv_rmse"] for family in FAMILIES}
    assert (
        best[log[2, None, "tag", "best_model_name"]]
        == metrics[None, "best_model_cv_rmse"]
        == min(best.values())
    )


@of(models.feature_importances)
def test_important_features_correlate_with_rul(result, data):
    selected_features_sql = (
        f"SELECT feature FROM ({features_sql.PRUNED_FEATURES}) WHERE kept"
    )
    assert_matches_sql(result.select("feature"), selected_features_sql, data)
    rows = result.orderBy("place").collect()
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert rows[-1].importance >= 0 and sum(
        row.importance for row in rows
    ) == pytest.approx(1)
    for row in rows:
        assert row.feature == f"{row.measure}_{row.statistic}"
        measure_importances = (
            other.importance for other in rows if other.measure == row.measure
        )
        assert row.measure_importance == pytest.approx(sum(measure_importances))
    abs_correlations = [abs(row.r_with_rul or 0) for row in rows]
    assert fmean(abs_correlations, [row.importance for row in rows]) > 1.2 * fmean(
        abs_correlations
    )


@of(models.evaluate_on_deliveries)
def test_delivery_predictions_correlate_with_labels(result, data):
    labelled_sql = (
        f"SELECT * EXCLUDE (truth) FROM ({exchange_sql.LABELLED_RAW_TEST_LINES})"
    )
    assert_matches_sql(result.drop("prediction", "delivery_rmse"), labelled_sql, data)
    assert result.selectExpr("corr(prediction, rul)").first()[0] > 0.4


@of(models.cross_validate_reduced_sensors)
def test_cross_validation_predicts_every_train_reading_once(result, data, labels):
    assert_matches_sql(
        result.drop("fold", "prediction", "fold_rmse", "mean_rmse"),
        f"{LABELLED_ROWS} 'train'",
        data,
    )
    rows = result.collect()
    assert len({row[1:3] for row in rows}) == len(
        {(*row[1:3], row.fold) for row in rows}
    )
    fold_rmses = {
        fold: rmse((row.rul, row.prediction) for row in rows if row.fold == fold)
        for fold in range(1, 6)
    }
    assert {row.fold: row.fold_rmse for row in rows} == pytest.approx(fold_rmses)
    assert rows[0].mean_rmse == pytest.approx(fmean(fold_rmses.values()))
    assert rows[0].mean_rmse < 0.9 * pstdev(labels["train"])


@of(models.subset_transfer)
def test_model_generalizes_to_unseen_subset(result, labels):
    subsets = result.collect()
    assert [row.n_fit + row.n_held_out for row in subsets] == [len(labels["train"])] * 4
    assert fmean(row.rmse for row in subsets) < fmean(
        row.baseline_rmse for row in subsets
    )


@of(models.forecast_unit_life)
def test_unit_forecasts_beat_baseline(result, data, labels):
    units_sql = f"""
        WITH {TELEMETRY_CTES} SELECT DISTINCT subset, unit_number, last_cycle, truth FROM labelled WHERE split = 'test'"""
    assert_matches_sql(
        result.select("subset", "unit_number", "last_cycle", "truth"), units_sql, data
    )
    assert_beats_mean_baseline(
        result.select("truth", "predicted_rul").collect(), labels["train"]
    )


@of(models.score_uploads, models.stream_score_uploads)
def test_scores_all_rows_with_ids_in_complete_uploads(result, data):
    expected_sql = f"""
        WITH {UPLOAD_CTES}
        SELECT upload_id, row_no, unit_number, time_in_cycles, subset, split,
               unit_number + time_in_cycles IS NOT NULL AND subset || split IS NOT NULL AS prediction
        FROM uploaded WHERE is_complete"""
    assert_matches_sql(
        result.withColumn("prediction", result.prediction.isNotNull()),
        expected_sql,
        data,
    )
    assert result.select("prediction").distinct().count() > 100


@of(models.train_end_to_end)
def test_end_to_end_training_on_documents_beats_baseline(result, data):
    labelled_sql = f"""
        WITH typed AS (SELECT * REPLACE (upper(trim(subset, {WHITE_SPACE})) AS subset)
            FROM ({exchange_sql.TYPED_DOCUMENTS})),
        known AS (SELECT subset, unit_number, min(rul) AS truth FROM typed WHERE route = 'truth' GROUP BY ALL)
        SELECT doc_id, subset, unit_number, time_in_cycles,
               max(time_in_cycles) OVER (PARTITION BY subset, unit_number) - time_in_cycles
               + CASE route WHEN 'test' THEN truth ELSE 0 END AS rul
        FROM typed LEFT JOIN known USING (subset, unit_number)
        WHERE subset IS NOT NULL AND unit_number + time_in_cycles IS NOT NULL AND route = """
    assert_matches_sql(
        result.drop("prediction", "model"), f"{labelled_sql} 'test'", data
    )
    train_labels = [row[-1] for row in run_sql(f"{labelled_sql} 'train'", data)[1]]
    assert_beats_mean_baseline(
        result.select("rul", "prediction").collect(), train_labels
    )
