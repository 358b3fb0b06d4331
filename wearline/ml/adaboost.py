"""AdaBoost.R2 (Drucker, "Improving Regressors using Boosting Techniques", 1997), which Spark ML does not provide.

Each round fits a Spark ML regression tree. Rows are weighted rather than resampled, so each tree is trained on all of
them. Compiling a fitted tree to a SQL expression makes reweighting a simple projection.
Rounds read their rows from the executors rather than from shared storage. See ``reweighting`` for large datasets.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ArrowUDFType,
    arrow_udf,
    col,
    expr,
    posexplode,
    unwrap_udt,
)

from wearline.functions.histograms import LEAF, means
from wearline.functions.sql import to_column_map, ident, literal, to_aliased_columns
from wearline.functions.voting import weighted_median
from wearline.ml.binned import BinnedRows, should_use_binning
from wearline.ml.persistence import Stage
from wearline.ml.preprocessing import FEATURES
from wearline.ml.reweighting import fit_adaboost_trees, summarize_round
from wearline.plans.staging import held_on_executors

HISTORY_SCHEMA = "round_no int, n_train bigint, mean_loss double, max_error double, tree_weight double, effective_rows double"

VALUES = "_values"
# Checkpoint the weights at this interval to keep each round's query plan small.
ROUNDS_PER_CHECKPOINT = 10
# Number of candidate split thresholds that Spark ML evaluates per feature.
THRESHOLDS = 31
# Spark ML finds thresholds by sorting the values of about this many rows, using at most one task per input partition.
SORTED_ROWS = 10_000
SORTED_VALUES_PER_TASK = 200_000
# Thresholds for binned rows cannot be recomputed as the weights change, so each round evaluates this many instead.
FINE_THRESHOLDS = 255

# A leaf value, or (feature, threshold, left subtree, right subtree). Values <= threshold go left.
type Tree = float | tuple[int, float, Tree, Tree]


def _parse_tree(lines: Iterator[str]) -> Tree:
    """Parse a tree from Spark's debug string, the only public API that exposes its nodes."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return float(line.partition("Predict:")[2])
    left = _parse_tree(lines)
    next(lines)
    return int(split[1]), float(split[2]), left, _parse_tree(lines)


def _prediction_sql(tree: Tree) -> str:
    if isinstance(tree, float):
        return literal(tree)
    feature, threshold, left, right = tree
    return f"IF({VALUES}[{feature}] <= {literal(threshold)}, {_prediction_sql(left)}, {_prediction_sql(right)})"


def _quantile_thresholds(rows: DataFrame) -> list[list[float]]:
    """Return each feature's distinct values at evenly spaced quantiles, starting from the minimum."""
    probabilities_sql = literal([step / THRESHOLDS for step in range(THRESHOLDS)])
    quantiles = (
        rows.select(posexplode(VALUES))
        .groupBy("pos")
        .agg(expr(f"percentile_approx(col, {probabilities_sql})"))
    )
    return [sorted(set(values)) for _, values in sorted(quantiles.collect())]


def _repartition_for_sorting(rows: DataFrame) -> DataFrame:
    """Repartition input that has too few partitions, since finding thresholds would otherwise dominate each round."""
    n_values = rows.selectExpr(
        f"least(count(*), {SORTED_ROWS}) * max(size({VALUES}))"
    ).first()[0]
    n_partitions = math.ceil(n_values / SORTED_VALUES_PER_TASK)
    if n_partitions <= rows.rdd.getNumPartitions():
        return rows
    return rows.repartition(n_partitions).sortWithinPartitions("label", VALUES)


def _bins_to_thresholds(tree: Tree, thresholds: Sequence[Sequence[float]]) -> Tree:
    """Convert a tree that splits on bin indices to the equivalent tree that splits on raw feature values."""
    if isinstance(tree, float):
        return tree
    feature, split_bin, *subtrees = tree
    return (
        feature,
        thresholds[feature][int(split_bin)],
        *(_bins_to_thresholds(subtree, thresholds) for subtree in subtrees),
    )


def _build_nested_tree(
    nodes: np.ndarray, thresholds: np.ndarray, node: int = 0
) -> Tree:
    feature, split_bin, left, *_ = nodes[node].tolist()
    if left == LEAF:
        return float(means(nodes)[node])
    subtrees = (
        _build_nested_tree(nodes, thresholds, child) for child in (left, left + 1)
    )
    return feature, float(thresholds[feature, split_bin]), *subtrees


@dataclass(eq=False)
class AdaBoostModel(Stage, Model):
    """Predicts the weighted median of its trees: the lowest prediction whose cumulative weight reaches half the total.

    Attributes:
        width: the number of features.
        gains: per tree, each split feature and its fraction of the reduction in squared error.
        history: per round, the fields of ``HISTORY_SCHEMA``. ``effective_rows`` is the effective sample size given the
            weights at the start of the round.
    """

    width: int
    trees: Sequence[Tree]
    gains: Sequence[Sequence[tuple[int, float]]]
    history: Sequence[dict[str, float]]

    def first(self, rounds: int) -> AdaBoostModel:
        """Return the model truncated to its first ``rounds`` rounds, equivalent to stopping training there."""
        return replace(
            self,
            trees=self.trees[:rounds],
            gains=self.gains[:rounds],
            history=self.history[:rounds],
        )

    @property
    def _say(self) -> list[float]:
        """The tree weights. A single tree gets weight 1 regardless of its loss."""
        return (
            [entry["tree_weight"] for entry in self.history]
            if len(self.trees) > 1
            else [1.0]
        )

    @property
    def featureImportances(self) -> SparseVector:
        """Gain-based importances as in Spark ML ensembles, here weighted by tree weight, normalized to sum to 1."""
        totals = Counter()
        for gains, tree_weight in zip(self.gains, self._say):
            totals += Counter({feature: tree_weight * gain for feature, gain in gains})
        return SparseVector(
            self.width,
            {feature: total / totals.total() for feature, total in totals.items()},
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, tree_weights = self.trees, self._say

        @arrow_udf("double", ArrowUDFType.SCALAR)
        def median(feature_arrays):
            values = (
                feature_arrays.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(feature_arrays), -1)
            )
            return pa.array(weighted_median(trees, tree_weights, values))

        return dataset.withColumn("prediction", median(vector_to_array(col(FEATURES))))


@dataclass(eq=False)
class AdaBoostRegressor(Stage, Estimator):
    """Boosts with linear loss until ``rounds`` trees are fitted, a tree has zero error, or its mean loss reaches 0.5.

    Spark ML recomputes the candidate split thresholds from the weighted rows in every round. With ``fixed_thresholds``
    they are computed once for all rounds, as in Spark ML's gradient boosting, which is much cheaper.
    """

    label: str = "label"
    rounds: int = 100
    rate: float = 0.1
    depth: int = 3
    seed: int = 0
    fixed_thresholds: bool = False

    def _fit(self, dataset: DataFrame) -> AdaBoostModel:
        if should_use_binning(dataset, self.depth):
            return self._fit_binned(dataset)
        label_and_weight = to_aliased_columns(
            label=f"DOUBLE({ident(self.label)})", weight="1D"
        )
        rows = dataset.select(
            vector_to_array(col(FEATURES)).alias(VALUES), *label_and_weight
        )
        if rows.isEmpty():
            raise ValueError("There are no rows to fit on.")
        if self.fixed_thresholds:
            thresholds = _quantile_thresholds(rows)
            bin_sql = f"DOUBLE(size(filter({literal(thresholds)}[feature], threshold -> threshold < value)))"
            rows = rows.withColumns(
                to_column_map(
                    {VALUES: f"transform({VALUES}, (value, feature) -> {bin_sql})"}
                )
            )
        else:
            rows = _repartition_for_sorting(rows)

        trees, gains, history = [], [], []
        with closing(
            self._boost(rows.withColumn(FEATURES, array_to_vector(col(VALUES))))
        ) as rounds:
            for tree_model, tree, metrics in itertools.islice(rounds, self.rounds):
                trees.append(
                    _bins_to_thresholds(tree, thresholds)
                    if self.fixed_thresholds
                    else tree
                )
                gains.append(
                    [
                        gain
                        for gain in enumerate(
                            tree_model.featureImportances.toArray().tolist()
                        )
                        if gain[1]
                    ]
                )
                history.append({"round_no": len(trees), **metrics})
        return AdaBoostModel(tree_model.numFeatures, trees, gains, history)

    def _fit_binned(self, dataset: DataFrame) -> AdaBoostModel:
        n_bins = 1 + (THRESHOLDS if self.fixed_thresholds else FINE_THRESHOLDS)
        rows = BinnedRows.of(dataset, self.label, n_bins, self.seed, by_column=True)
        trees, gains, history = [], [], []
        for nodes, metrics in fit_adaboost_trees(
            rows, self.rounds, self.rate, self.depth
        ):
            trees.append(_build_nested_tree(nodes, rows.thresholds))
            totals = np.bincount(nodes["feature"], nodes["gain"]).tolist()
            gains.append(
                [
                    (feature, total / sum(totals))
                    for feature, total in enumerate(totals)
                    if total
                ]
            )
            history.append({"round_no": len(trees), **metrics})
        return AdaBoostModel(rows.width, trees, gains, history)

    def _boost(
        self, rows: DataFrame
    ) -> Iterator[tuple[DecisionTreeRegressionModel, Tree, dict[str, float]]]:
        """Yield each round's Spark model, parsed tree and history entry until a stopping criterion is met."""
        estimator = DecisionTreeRegressor(
            maxDepth=self.depth,
            maxBins=THRESHOLDS + 1,
            weightCol="weight",
            seed=self.seed,
        )
        with ExitStack() as stack:
            for round_index in itertools.count():
                if round_index % ROUNDS_PER_CHECKPOINT == 0:
                    # Release the previous checkpoint only after the next one has been computed from it.
                    with stack.pop_all():
                        checkpointed = stack.enter_context(
                            held_on_executors(rows.drop(VALUES))
                        )
                    rows = checkpointed.withColumn(
                        VALUES, unwrap_udt(FEATURES)["values"]
                    )
                tree_model = estimator.fit(rows)
                tree = _parse_tree(iter(tree_model.toDebugString.splitlines()[1:]))
                scored = rows.withColumns(
                    to_column_map(error=f"abs({_prediction_sql(tree)} - label)")
                )
                metrics, mean_weight = self._assess(scored)
                yield tree_model, tree, metrics
                if not 0 < metrics["mean_loss"] < 0.5:
                    return
                # The factor beta ** (rate * (1 - loss)), rescaled so that the weights stay around 1.
                factor = f"exp({literal(metrics['tree_weight'])} * (error / {literal(metrics['max_error'])} - 1))"
                rows = scored.withColumns(
                    to_column_map(weight=f"weight * {factor} / {literal(mean_weight)}")
                ).drop("error")

    def _assess(self, scored: DataFrame) -> tuple[dict[str, float], float]:
        """Return the round's history entry and the mean sample weight."""
        stats = scored.selectExpr(
            "max(abs(label))",
            "max(error)",
            "count(*) AS n_rows",
            "sum(weight) AS total",
            "sum(weight * weight)",
            "sum(weight * error)",
        ).first()
        return summarize_round(self.rate, stats), stats.total / stats.n_rows
