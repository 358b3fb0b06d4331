"""Tests for random forests trained on binned blocks, using small synthetic datasets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from tests.test_models import make_training_df, collect_predictions
from tests.test_search import make_step_function_data
from wearline.functions import histograms
from wearline.ml import forest
from wearline.ml.binned import mark_for_binning, compute_bin_thresholds
from wearline.ml.families import RANDOM_FOREST, candidate
from wearline.plans.sizing import STORED_VALUES_SETTING, UNBINNED_VALUES_SETTING
from wearline.queries import inputs


def mark_binning_sample(df):
    return mark_for_binning(df, df.count(), ["id"])


def as_large_fleet(spark, data_dir):
    """Load telemetry and ground truth in a session with zero size thresholds, forcing the large-table plans."""
    session = spark.newSession()
    for config_key in (STORED_VALUES_SETTING, UNBINNED_VALUES_SETTING):
        session.conf.set(config_key, "0")
    return inputs.load_telemetry(session, data_dir), inputs.truth(session, data_dir)


def test_bin_thresholds_isolate_rare_values_and_split_common_values_evenly():
    assert compute_bin_thresholds(np.array([0.0] + [1.0] * 999), 32).tolist() == [0.5]
    assert compute_bin_thresholds(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
    assert compute_bin_thresholds(np.ones(5), 32).tolist() == []


def test_binned_forest_fits_step_function_and_loads_as_spark_ml_model(spark, tmp_path):
    train_df = mark_binning_sample(make_step_function_data(spark))
    candidate(RANDOM_FOREST, trees=4, features="all").learner("label").fit(
        train_df
    ).save(f"{tmp_path}/model")
    model = RandomForestRegressionModel.load(f"{tmp_path}/model")
    assert collect_predictions(model, train_df)[:8] == pytest.approx(
        [0, 2, 100, 106, 1000, 1010, 1100, 1114]
    )
    assert [tree.numNodes for tree in model.trees] == [
        15
    ] * 4 and model.featureImportances[0] > 0.98


def test_binned_forest_respects_hyperparameters_regardless_of_partitioning(
    spark, monkeypatch, tmp_path
):
    values = np.random.default_rng(0).random((2000, 9))
    train_df = mark_binning_sample(
        make_training_df(spark, values, np.round(100 * values.sum(axis=1)))
    )
    estimator = candidate(RANDOM_FOREST, trees=5, depth=5, min_leaf=40).learner("label")
    model = estimator.fit(train_df)
    monkeypatch.setattr(forest, "STRIPE_TO_HISTOGRAMS", 1)
    assert (
        collect_predictions(estimator.fit(train_df.repartition(5)), train_df).tolist()
        == collect_predictions(model, train_df).tolist()
    )
    model.save(f"{tmp_path}/model")
    nodes = spark.read.parquet(f"{tmp_path}/model/data").select("nodeData.*").collect()
    bootstrap_sizes = [node.rawCount for node in nodes if node.id == 0]
    assert min(node.rawCount for node in nodes) >= 40 and {
        tree.depth for tree in model.trees
    } == {5}
    assert len(set(bootstrap_sizes)) > 1 and bootstrap_sizes == pytest.approx(
        [2000] * 5, rel=0.1
    )


def test_deep_forest_aggregates_node_rows_from_column_major_blocks(spark, monkeypatch):
    def bin_and_assert_column_major(*args, **kwargs):
        binned_rows = original_of(*args, **kwargs)
        assert all(
            binned_rows.blocks.map(
                lambda block: block["bins"].flags.f_contiguous
            ).collect()
        )
        return binned_rows

    original_of = forest.BinnedRows.of
    monkeypatch.setattr(forest.BinnedRows, "of", bin_and_assert_column_major)
    steps = np.tile(np.arange(12), 30)
    train_df = mark_binning_sample(
        make_training_df(spark, np.eye(12)[steps], 3.0**steps)
    )
    model = (
        candidate(RANDOM_FOREST, trees=2, depth=11, features="all")
        .learner("label")
        .fit(train_df)
    )
    assert collect_predictions(model, train_df) == pytest.approx(3.0**steps) and {
        tree.depth for tree in model.trees
    } == {11}


def test_in_memory_stripe_trains_in_one_pass_and_matches_level_wise_training(
    spark, monkeypatch
):
    values = np.random.default_rng(3).random((2000, 9))
    train_df = mark_binning_sample(
        make_training_df(spark, values, np.round(100 * values.sum(axis=1))).coalesce(2)
    )
    estimator = candidate(RANDOM_FOREST, trees=3, depth=9).learner("label")
    original_deepen = forest.ForestRegressor._deepen
    passes = []
    monkeypatch.setattr(
        forest.ForestRegressor,
        "_deepen",
        lambda *args: passes.append(1) or original_deepen(*args),
    )
    single_pass_trees = [tree.tolist() for tree in estimator.grow(train_df).trees]
    assert len(passes) == 1
    monkeypatch.setattr(forest, "MAX_HELD_BYTES", values.size - 1)
    assert [
        tree.tolist() for tree in estimator.grow(train_df).trees
    ] == single_pass_trees and len(passes) == 1 + 9


def test_split_search_skips_nodes_with_insufficient_weight_for_two_leaves(monkeypatch):
    rng = np.random.default_rng(5)
    nodes = np.arange(40).repeat(np.arange(40))
    features = np.tile([2, 5, 7], (40, 1))
    sums = np.zeros((40, 3, 8), complex)
    labels = rng.normal(size=(len(nodes), 1))
    np.add.at(
        sums,
        (nodes[:, None], np.arange(3), rng.integers(0, 8, (len(nodes), 3))),
        1 + 1j * labels,
    )
    evaluate_splits = histograms._judged_splits
    batch_sizes = []
    monkeypatch.setattr(histograms, "JUDGED_CELLS", 10 * 3 * 8)
    monkeypatch.setattr(
        histograms,
        "_judged_splits",
        lambda *args: batch_sizes.append(len(args[0])) or evaluate_splits(*args),
    )
    splits = histograms.find_best_splits(sums, features, 4)
    fields = ["feature", "bin", "gain", "total"]
    assert splits[fields].tolist() == evaluate_splits(sums, features, 4)[
        fields
    ].tolist() and batch_sizes == [10, 10, 10, 2]
