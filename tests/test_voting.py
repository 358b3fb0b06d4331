"""Tests for AdaBoost weighted-median voting, using synthetic trees and rows."""

from __future__ import annotations

import numpy as np

from tests.compare import get_physical_plan
from tests.test_models import make_training_df, collect_predictions
from wearline.ml.adaboost import AdaBoostModel


def test_large_ensemble_predicts_weighted_median_in_batches(spark):
    def weighted_median(row):
        votes = [
            left if row[feature] <= threshold else right
            for feature, threshold, left, right in trees
        ]
        return min(
            vote
            for vote in votes
            if weights[np.less_equal(votes, vote)].sum() >= weights.sum() / 2
        )

    rng = np.random.default_rng(5)
    values = rng.integers(0, 5, (60, 3)).astype(float)
    weights = rng.integers(0, 3, 40).astype(float)
    values[0, 0] = np.nan
    trees = [(i % 3, *map(float, rng.integers(0, 5, 3))) for i in range(40)]
    model = AdaBoostModel(
        3, trees, [[]] * 40, [{"tree_weight": weight} for weight in weights.tolist()]
    )
    df = make_training_df(spark, values, values[:, 1])
    assert collect_predictions(model, df).tolist() == list(map(weighted_median, values))
    assert (
        "sort_array" not in get_physical_plan(model.transform(df))
        and not model.transform(df.filter("id < 0")).collect()
    )
