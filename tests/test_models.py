"""Tests for folds, estimators, model search, metrics, and the training and scoring jobs."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor

from tests import fleets
from tests.compare import assert_same_rows, collect_sorted_rows
from wearline.jobs import deliveries
from wearline.jobs.scoring import score_uploads
from wearline.layout import ENGINES
from wearline.ml import adaboost
from wearline.ml.families import (
    ADABOOST,
    BOOSTED_TREES,
    LEAF_CAPPED_TREES,
    RANDOM_FOREST,
    candidate,
    grid_candidates,
)
from wearline.ml.fitting import prepare_training_data
from wearline.operators import folds, metrics, runs
from wearline.operators.readings import get_valid_readings
from wearline.plans.staging import create_literal_df
from wearline.queries import inputs
from wearline.sources.delimited import read_csv
from wearline.sources.tables import SCHEMAS, read_table

# Three sensors are enough to train on, and keep these tests fast.
FEW_SENSORS = ENGINES.without(
    set(ENGINES.measures) - {"sensor_2", "sensor_6", "sensor_7"}
)
TINY_GRID = {
    RANDOM_FOREST: {"trees": [5], "depth": [1, 4]},
    ADABOOST: {"rounds": [1, 2]},
    BOOSTED_TREES: {"rounds": [1, 3], "depth": [3]},
    LEAF_CAPPED_TREES: {"rounds": [2], "leaves": [7]},
}
# Units in the valid fleet last about 40 cycles, so always predicting the midpoint gives an RMSE above this value.
BASELINE_RMSE = 10


@pytest.fixture(scope="module")
def sound(spark, sound_data):
    return inputs.load_telemetry(spark, sound_data), inputs.truth(spark, sound_data)


@pytest.fixture(scope="module")
def vectors(sound):
    return prepare_training_data(get_valid_readings(sound[0], "train"), FEW_SENSORS)[1]


def test_regression_metrics_match_hand_computed_values(spark):
    df = create_literal_df(
        spark,
        [(10, 12), (20, 18), (40, 44), (None, 1), (5, math.nan)],
        "rul bigint, prediction double",
    )
    assert_same_rows(
        collect_sorted_rows(metrics.regression_metrics(df)),
        [(3, 8 / 3, 8.0, 8**0.5, 0.4 / 3)],
    )


def test_paired_comparison_is_independent_of_tile_size(spark, rough_data):
    predictions = get_valid_readings(
        read_table(spark, rough_data, "past_predictions"), "test"
    )
    assert_same_rows(
        collect_sorted_rows(metrics.compare_runs(predictions, runs_per_tile=1)),
        collect_sorted_rows(metrics.compare_runs(predictions)),
    )


def test_hyperparameter_values_preserve_original_text(spark):
    params = [
        '{"rate": 0.10, "a": 1, "tol": 1E-3, "kind": "x\\": 1", "\\u0061" : true}',
        '{"rate": 01}',
        '{"rate": 1} x',
    ]
    trials = create_literal_df(
        spark,
        [(1, "m", 1, text, 1, 2.0, fleets.START) for text in params],
        SCHEMAS["cv_trials"],
    )
    assert dict(
        collect_sorted_rows(
            runs.hyperparameter_effects(trials), "param_name", "param_value"
        )
    ) == {
        "rate": "0.10",
        "a": "true",
        "tol": "1E-3",
        "kind": 'x\\": 1',
    }


def test_folds_are_balanced_and_ignore_row_order(spark, rough_data):
    train_df = inputs.load_series_readings(spark, rough_data, "train")
    unit_folds = folds.assign_unit_folds(train_df)
    fold_sizes = [
        row[1] for row in collect_sorted_rows(unit_folds.groupBy("fold").sum("n_rows"))
    ]
    assert len(fold_sizes) == 5 and max(fold_sizes) - min(fold_sizes) <= max(
        row.n_rows for row in unit_folds.collect()
    )
    assert collect_sorted_rows(
        folds.assign_unit_folds(train_df.repartition(5, "sensor_2"))
    ) == collect_sorted_rows(unit_folds)


def test_rejects_too_few_units_and_fold_leakage(sound):
    train_df = get_valid_readings(sound[0], "train")
    with pytest.raises(ValueError, match="5 folds of whole units from 3 units"):
        folds.assign_unit_folds(train_df.filter("subset = 'FD001'"))
    with pytest.raises(ValueError, match="both sides"):
        folds.require_no_leakage(train_df.selectExpr("*", "1 + record_id % 5 AS fold"))


def test_full_grid_size_family_filter_and_validation():
    assert Counter(config.family for config in grid_candidates()) == {
        RANDOM_FOREST: 36,
        ADABOOST: 18,
        BOOSTED_TREES: 48,
        LEAF_CAPPED_TREES: 144,
    }
    assert {
        config.settings["leaves"]
        for config in grid_candidates(families=[LEAF_CAPPED_TREES])
    } == {31, 63, 127}
    with pytest.raises(ValueError, match="No model family is enabled"):
        grid_candidates(families=[])
    with pytest.raises(ValueError, match="leaves"):
        candidate(ADABOOST, leaves=3)


def make_training_df(spark, features, labels, weights=None):
    rows = zip(
        range(len(labels)),
        features.tolist(),
        labels.tolist(),
        (labels * 0 + 1 if weights is None else weights).tolist(),
    )
    df = create_literal_df(
        spark, rows, "id int, x array<double>, label double, weight double"
    )
    return df.repartition(3, "id").withColumn("features", array_to_vector("x"))


def collect_predictions(model, df):
    return np.array(
        [row[1] for row in collect_sorted_rows(model.transform(df), "id", "prediction")]
    )


def test_adaboost_matches_reference_implementation_using_spark_ml_trees(
    spark, monkeypatch, tmp_path
):
    rng = np.random.default_rng(4)
    features = rng.integers(0, 8, (600, 4)).astype(float)
    labels = features[:, 0] * features[:, 1] + 3 * features[:, 2] + rng.normal(size=600)
    weights = np.full(600, 1 / 600)
    tree_preds = []
    expected = []
    for round_no in range(1, 6):
        df = make_training_df(spark, features, labels, 600 * weights)
        tree_preds.append(
            collect_predictions(
                DecisionTreeRegressor(maxDepth=3, weightCol="weight").fit(df), df
            )
        )
        errors = np.abs(tree_preds[-1] - labels)
        loss = weights @ errors / errors.max()
        beta = loss / (1 - loss)
        expected.append(
            (
                round_no,
                600,
                loss,
                errors.max(),
                0.5 * math.log(1 / beta),
                1 / (weights @ weights),
            )
        )
        weights = weights * beta ** (0.5 * (1 - errors / errors.max()))
        weights /= weights.sum()

    monkeypatch.setattr(adaboost, "ROUNDS_PER_CHECKPOINT", 2)
    adaboost.AdaBoostRegressor(rounds=5, rate=0.5).fit(df).save(str(tmp_path / "model"))
    model = adaboost.AdaBoostModel.load(str(tmp_path / "model"))
    assert_same_rows([entry.values() for entry in model.history], expected)
    tree_weights = np.array([row[4] for row in expected])
    medians = [
        min(
            pred
            for pred in row
            if tree_weights[row <= pred].sum() >= tree_weights.sum() / 2
        )
        for row in np.transpose(tree_preds)
    ]
    assert collect_predictions(model, df) == pytest.approx(medians)


@pytest.mark.parametrize(
    ("labels", "outcome", "predicted"),
    [
        ([0.1, 0.1, 0.1, 0.7], (0.0, 1.0), [0.1, 0.1, 0.1, 0.7]),
        ([0.0, 0.0, 3.0, 1.0], (0.5, 0.0), [1.0] * 4),
    ],
    ids=["no_error", "hopeless"],
)
def test_adaboost_stops_early(spark, labels, outcome, predicted):
    df = make_training_df(
        spark, np.array([[0.0], [0.0], [0.0], [1.0]]), np.array(labels)
    )
    model = adaboost.AdaBoostRegressor().fit(df)
    assert [(entry["mean_loss"], entry["tree_weight"]) for entry in model.history] == [
        outcome
    ]
    assert collect_predictions(model, df) == pytest.approx(predicted)


def test_adaboost_splits_on_rare_low_feature_value(spark):
    features = np.column_stack([np.arange(1000) % 7, np.arange(1000) >= 20]).astype(
        float
    )
    labels = 100 * (1 - features[:, 1])
    df = make_training_df(spark, features, labels)
    model = adaboost.AdaBoostRegressor().fit(df)
    assert collect_predictions(model, df) == pytest.approx(labels)
    assert model.featureImportances.toArray().tolist() == [0, 1]
