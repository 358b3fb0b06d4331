"""AdaBoost.R2 training over binned blocks. Each row's score holds the log of its sample weight."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle

from wearline.functions.histograms import Block
from wearline.ml.binned import BinnedRows
from wearline.ml.boosting import ScoredRows, grow_tree, predictions, run_rounds

# Rounding tolerance for errors (relative to the labels) and leaf weights (relative to the total weight).
EPSILON = 1e-12


def summarize_round(learning_rate: float, stats: Sequence[float]) -> dict[str, float]:
    """Build a round's history entry from the maximum label and error, the row count and three weighted sums."""
    (
        max_abs_label,
        max_error,
        n_rows,
        weight_sum,
        squared_weight_sum,
        weighted_error_sum,
    ) = stats
    if max_error <= EPSILON * max_abs_label:
        max_error, loss, tree_weight = 0.0, 0.0, 1.0
    else:
        loss = weighted_error_sum / weight_sum / max_error
        tree_weight = (
            learning_rate * math.log((1 - loss) / loss) if 0 < loss < 0.5 else 0.0
        )
    return {
        "n_train": int(n_rows),
        "mean_loss": loss,
        "max_error": max_error,
        "tree_weight": tree_weight,
        "effective_rows": min(
            float(n_rows), weight_sum * weight_sum / squared_weight_sum
        ),
    }


def _weighted_labels(block: Block) -> np.ndarray:
    return np.exp(block["score"]) * (1 + 1j * block["label"])


def _absolute_errors(tree: np.ndarray, block: Block) -> np.ndarray:
    return np.abs(predictions(tree, 1.0, block) - block["label"])


def _compute_block_stats(tree: np.ndarray, block: Block) -> np.ndarray:
    weights = np.exp(block["score"])
    errors = _absolute_errors(tree, block)
    totals = (
        len(weights),
        weights.sum(),
        (weights * weights).sum(),
        (weights * errors).sum(),
    )
    return np.array([np.abs(block["label"]).max(), errors.max(), *totals])


def _merge_block_stats(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.concatenate([np.maximum(left[:2], right[:2]), left[2:] + right[2:]])


def _log_weight_updates(
    tree: np.ndarray, outcome: dict[str, float], mean_weight: float, block: Block
) -> np.ndarray:
    """Return the log of beta ** (learning_rate * (1 - loss)), rescaled to keep the weights near 1."""
    return outcome["tree_weight"] * (
        _absolute_errors(tree, block) / outcome["max_error"] - 1
    ) - math.log(mean_weight)


def fit_adaboost_trees(
    binned_rows: BinnedRows, max_rounds: int, learning_rate: float, max_depth: int
) -> list[tuple[np.ndarray, dict[str, float]]]:
    """Return each round's tree and history entry, stopping early if the mean loss is 0 or at least 0.5."""
    n_features, n_bins = binned_rows.thresholds.shape

    def select_all_features(nodes: np.ndarray) -> np.ndarray:
        return np.tile(np.arange(n_features), (len(nodes), 1))

    def generate_rounds(
        scored_rows: ScoredRows,
    ) -> Iterator[tuple[np.ndarray, dict[str, float]]]:
        min_leaf_weight = EPSILON
        for _ in range(max_rounds):
            tree = grow_tree(
                scored_rows,
                _weighted_labels,
                select_all_features,
                max_depth,
                n_bins,
                min_leaf_weight,
            )
            stats = scored_rows.total(
                partial(_compute_block_stats, tree), _merge_block_stats
            ).tolist()
            outcome, (n_rows, weight_sum) = (
                summarize_round(learning_rate, stats),
                stats[2:4],
            )
            yield tree, outcome
            if not 0 < outcome["mean_loss"] < 0.5:
                return
            scored_rows.advance(
                partial(_log_weight_updates, tree, outcome, weight_sum / n_rows)
            )
            min_leaf_weight = EPSILON * n_rows

    return run_rounds(binned_rows, generate_rounds)


# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
