"""Tests for resumable model searches, estimator edge cases, and jobs that use a fitted model."""

from __future__ import annotations

import csv
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.test_models import FEW_SENSORS, make_training_df, collect_predictions
from wearline.ml import adaboost, families
from wearline.ml.families import (
    ADABOOST,
    LEAF_CAPPED_TREES,
    RANDOM_FOREST,
    Candidate,
    candidate,
    grid_candidates,
)
from wearline.ml.fitting import prepare_training_data
from wearline.operators.readings import get_valid_readings
from wearline.queries import inputs

FORESTS = grid_candidates({RANDOM_FOREST: {"trees": [3], "depth": [1, 12]}})
BOOSTERS = grid_candidates({ADABOOST: {"rounds": [1, 2], "fixed_thresholds": [True]}})


@pytest.fixture(scope="module")
def sound(spark, sound_data):
    return inputs.load_telemetry(spark, sound_data), inputs.truth(spark, sound_data)


@pytest.fixture(scope="module")
def vectors(sound):
    return prepare_training_data(get_valid_readings(sound[0], "train"), FEW_SENSORS)[1]


@pytest.fixture
def fitted(monkeypatch):
    """Record the fitted candidates, with one entry per fit."""
    recorded, learner = [], Candidate.learner
    monkeypatch.setattr(
        Candidate,
        "learner",
        lambda self, *args: recorded.append(self) or learner(self, *args),
    )
    return recorded


def test_reduced_grids_are_eight_candidate_subsets_of_full_grid():
    for candidates in map(
        grid_candidates, (families.LIGHT_GRID, families.DEEP_FOREST_GRID)
    ):
        assert len(candidates) == 8 and all(
            config in grid_candidates() for config in candidates
        )


def make_step_function_data(spark):
    """Build an eight-level step function of three binary features, where the last feature's step size varies."""
    features = np.array(list(itertools.product([0.0, 1.0], repeat=3)) * 30)
    labels = (
        1000 * features[:, 0]
        + 100 * features[:, 1]
        + (2 + 8 * features[:, 0] + 4 * features[:, 1]) * features[:, 2]
    )
    return make_training_df(spark, features, labels)


@pytest.mark.parametrize(
    ("leaves", "expected"),
    [
        (8, [0, 2, 100, 106, 1000, 1010, 1100, 1114]),
        (7, [1, 1, 100, 106, 1000, 1010, 1100, 1114]),
        (5, [1, 1, 103, 103, 1005, 1005, 1100, 1114]),
    ],
)
def test_tree_keeps_best_splits_up_to_leaf_limit(spark, leaves, expected):
    model = (
        candidate(LEAF_CAPPED_TREES, rounds=1, leaves=leaves)
        .learner("label")
        .fit(make_step_function_data(spark))
    )
    assert collect_predictions(model, make_step_function_data(spark))[
        :8
    ] == pytest.approx(expected)


def test_saved_trees_respect_leaf_limit(spark, tmp_path):
    features = np.random.default_rng(0).random((3000, 4))
    train_df = make_training_df(spark, features, features.sum(axis=1))
    candidate(LEAF_CAPPED_TREES, rounds=4).learner("label").fit(train_df).save(
        str(tmp_path / "model")
    )
    model = GBTRegressionModel.load(str(tmp_path / "model"))
    assert max((tree.numNodes + 1) // 2 for tree in model.trees) == 31
    leaf_counts = (
        spark.read.parquet(f"{tmp_path}/model/data")
        .filter("nodeData.leftChild = -1")
        .groupBy("treeID")
        .count()
    )
    assert max(collect_sorted_rows(leaf_counts, "count")) == (
        31,
    ) and model.treeWeights == [1, 0.1, 0.1, 0.1]


def test_boosting_rounds_read_from_cache_and_unpersist_afterwards(spark, monkeypatch):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    plans = []
    original_fit = DecisionTreeRegressor.fit
    initial_ids = get_cached_rdd_ids()
    monkeypatch.setattr(
        DecisionTreeRegressor,
        "fit",
        lambda self, df: plans.append(get_physical_plan(df)) or original_fit(self, df),
    )
    monkeypatch.setattr(adaboost, "ROUNDS_PER_CHECKPOINT", 2)
    features = np.random.default_rng(0).random((300, 3))
    adaboost.AdaBoostRegressor(rounds=3).fit(
        make_training_df(spark, features, features.sum(axis=1))
    )
    assert (
        len(plans) == 3
        and all("InMemoryTableScan" in plan for plan in plans)
        and get_cached_rdd_ids() <= initial_ids
    )


def test_adaboost_predictions_are_independent_of_sort_parallelism(spark, monkeypatch):
    features = np.random.default_rng(2).normal(size=(600, 3))
    train_df = make_training_df(spark, features, features @ [3, -2, 1]).coalesce(1)
    partition_counts = []
    original_fit = DecisionTreeRegressor.fit

    def spy_fit(self, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(self, df)

    monkeypatch.setattr(DecisionTreeRegressor, "fit", spy_fit)
    serial_model = adaboost.AdaBoostRegressor(rounds=3).fit(train_df)
    monkeypatch.setattr(adaboost, "SORTED_VALUES_PER_TASK", 600)
    parallel_model = adaboost.AdaBoostRegressor(rounds=3).fit(train_df)
    assert partition_counts == [1, 1, 1, 3, 3, 3]
    assert collect_predictions(parallel_model, train_df) == pytest.approx(
        collect_predictions(serial_model, train_df)
    )


def test_fixed_threshold_trees_split_on_raw_feature_values(spark):
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [rng.normal(50, 9, 900), rng.integers(-3, 4, 900), np.arange(900) >= 15]
    )
    labels = features[:, 0] + 5 * features[:, 1] + 200 * (1 - features[:, 2])
    train_df = make_training_df(spark, features, labels)
    model = adaboost.AdaBoostRegressor(rounds=1, fixed_thresholds=True).fit(train_df)
    errors = np.abs(collect_predictions(model, train_df) - labels)
    assert [
        model.history[0][name] for name in ("max_error", "mean_loss")
    ] == pytest.approx([errors.max(), errors.mean() / errors.max()])
    assert model.trees[0][:2] == (2, 0.0)
