"""Weighted median of the predictions of an ensemble of small trees, vectorized over a batch of rows."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle


def _predict_tree(tree: float | Sequence, columns: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    feature, threshold, left, right = tree
    return np.where(
        columns[feature] <= threshold,
        _predict_tree(left, columns),
        _predict_tree(right, columns),
    )


def weighted_median(
    trees: Sequence, weights: Sequence[float], values: np.ndarray
) -> np.ndarray:
    """Return, per row of ``values``, the lowest tree prediction whose cumulative weight reaches half the total."""
    columns = np.ascontiguousarray(values.T)
    predictions = np.empty((len(values), len(trees)))
    # Sum the weights of tied predictions in ascending order, so that rounding does not depend on tree order.
    for rank, tree_index in enumerate(np.argsort(weights)):
        predictions[:, rank] = _predict_tree(trees[tree_index], columns)
    order = predictions.argsort(axis=1, kind="stable")
    rows = np.arange(len(predictions))
    reaches_half_weight = (
        np.sort(weights).take(order).cumsum(axis=1) >= sum(weights) / 2
    )
    return predictions[rows, order[rows, reaches_half_weight.argmax(axis=1)]]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
