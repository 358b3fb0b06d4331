"""Gradient-boosted trees, trained on binned blocks when the dataset is large.

Each tree level takes one pass, in which tasks aggregate histograms for the lower-weight child of each split. The
sibling's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from wearline.functions.histograms import (
    DRAW_RANGE,
    LEAF,
    Block,
    init_tree,
    find_best_splits,
    block_histograms,
    compute_bootstrap_draws,
    grown,
    leaves_of,
    means,
    get_frontier_nodes,
    tried_features,
    with_pairs,
)
from wearline.functions.mapping import (
    answer_promptly,
    mapped,
    spare_modules_from_collection,
)
from wearline.ml.binned import (
    BLOCK_STORAGE_LEVEL,
    BinnedRows,
    as_spark_model,
    features_per_split,
    should_use_binning,
)
from wearline.ml.ensembles import Ensemble

# Number of steps between persisting scores with the blocks. In between, each pass reapplies the latest trees.
STEPS_PER_SNAPSHOT = 10
# Above this many tasks, partial aggregates are merged on the executors before reaching the driver.
MAX_SUMS_PER_BATCH = 128

Step = Callable[[Block], np.ndarray]


def _apply_steps(steps: Sequence[Step], block: Block) -> Block:
    return {
        **block,
        "score": sum(
            (step(block) for step in steps),
            block.get("score", np.zeros(len(block["key"]))),
        ),
    }


def _rescore_block(steps: Sequence[Step], block: Block) -> Block:
    return {**block, "score": _apply_steps(steps, mapped(block))["score"]}


class ScoredRows:
    """Distributed blocks with a per-row ``score``, the cumulative sum of the boosting steps."""

    def __init__(self, blocks: RDD[Block]) -> None:
        self._copies = [blocks.persist(BLOCK_STORAGE_LEVEL)]
        self._steps = ()
        self._tasks = blocks.getNumPartitions()

    def advance(self, step: Step) -> None:
        self._steps += (step,)
        if len(self._steps) == STEPS_PER_SNAPSHOT:
            self._copies.append(
                self._copies[-1]
                .map(partial(_rescore_block, self._steps))
                .persist(BLOCK_STORAGE_LEVEL)
            )
            self._steps = ()

    def total(self, map_fn: Step, reduce_fn: Callable = np.add) -> np.ndarray:
        steps = self._steps

        def aggregate_partition(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
            spare_modules_from_collection()
            answer_promptly()
            block_results = (
                map_fn(_apply_steps(steps, mapped(block))) for block in blocks
            )
            return (reduce(reduce_fn, block_results, first) for first in block_results)

        partials = self._copies[-1].mapPartitions(aggregate_partition)
        total = (
            partials.treeReduce(reduce_fn)
            if self._tasks > MAX_SUMS_PER_BATCH
            else reduce(reduce_fn, partials.collect())
        )
        self.release(keep=1)
        return total

    def release(self, keep: int = 0) -> None:
        while len(self._copies) > keep:
            self._copies.pop(0).unpersist()


class _ScoredBlock:
    """Task-local equivalent of ``ScoredRows`` for a single-block dataset."""

    def __init__(self, blocks: Iterable[Block]) -> None:
        self._blocks = [_apply_steps((), block) for block in blocks]

    def advance(self, step: Step) -> None:
        self._blocks = [_apply_steps([step], block) for block in self._blocks]

    def total(self, map_fn: Step, reduce_fn: Callable = np.add) -> np.ndarray:
        return reduce(reduce_fn, map(map_fn, self._blocks))


def run_rounds[T](
    binned_rows: BinnedRows, train_fn: Callable[[ScoredRows], Iterable[T]]
) -> list[T]:
    """Run the boosting rounds in ``train_fn`` and collect the results.

    A single-block dataset has no partial aggregates to merge, so all its passes run in one job. Cached blocks are
    copied to a Python worker on every pass, which costs about as much as aggregating them. For file-backed blocks
    (see ``in_files``), only the scores are cached.
    """
    if binned_rows.is_one_block:
        paired_blocks = binned_rows.blocks.map(partial(with_pairs, binned_rows.n_bins))
        return paired_blocks.mapPartitions(
            lambda blocks: train_fn(_ScoredBlock(blocks))
        ).collect()
    with binned_rows.in_files() as blocks:
        scored_rows = ScoredRows(blocks)
        try:
            return list(train_fn(scored_rows))
        finally:
            scored_rows.release()


def grow_tree(
    scored_rows: ScoredRows,
    row_stats_fn: Step,
    feature_sampler: Callable[[np.ndarray], np.ndarray],
    max_depth: int,
    n_bins: int,
    min_child_weight: float,
) -> np.ndarray:
    """Fit a single tree, level by level.

    ``row_stats_fn`` returns each row's histogram contribution. ``feature_sampler`` returns each node's feature subset.
    """

    def compute_histograms(
        tree: np.ndarray, nodes: np.ndarray, block: Block
    ) -> np.ndarray:
        slots = np.full(len(tree), -1)
        row_stats = row_stats_fn(block)
        slots[nodes] = np.arange(len(nodes))
        slots = slots.take(leaves_of(tree, block["bins"]))
        active_idx = np.flatnonzero((slots >= 0) & (row_stats.real > 0))
        return block_histograms(
            block,
            active_idx,
            slots.take(active_idx),
            row_stats.take(active_idx),
            len(nodes),
            n_bins,
        )

    tree, parent_hists = init_tree(), None
    for _ in range(max(max_depth, 1)):
        nodes = get_frontier_nodes(tree)
        if parent_hists is None:
            histograms = scored_rows.total(partial(compute_histograms, tree, nodes))
        else:
            smaller_idx = 2 * np.arange(len(parent_hists)) + tree["total"].real[
                nodes
            ].reshape(-1, 2).argmin(axis=1)
            histograms = parent_hists.repeat(2, axis=0)
            histograms[smaller_idx] = scored_rows.total(
                partial(compute_histograms, tree, nodes[smaller_idx])
            )
            histograms[smaller_idx ^ 1] -= histograms[smaller_idx]
        features = feature_sampler(nodes)
        candidate_hists = histograms[np.arange(len(nodes))[:, None], features]
        splits = find_best_splits(
            candidate_hists, features, min_child_weight if max_depth else math.inf
        )
        tree, parent_hists = grown(tree, splits), histograms[splits["gain"] > 0]
        if not len(parent_hists):
            break
    return tree


def _prune_to_max_leaves(tree: np.ndarray, max_leaves: int) -> np.ndarray:
    """Prune a tree to at most ``max_leaves`` leaves, keeping splits in best-first order by gain."""
    retained_nodes = [0]
    heap = [(-tree["gain"][0], 0)]
    while len(heap) < max_leaves and heap[0][0] < 0:
        left_child = tree["low"][heapq.heappop(heap)[1]]
        retained_nodes += [left_child, left_child + 1]
        for child in retained_nodes[-2:]:
            heapq.heappush(heap, (-tree["gain"][child], child))
    retained_nodes.sort()
    tree = tree[retained_nodes]
    tree["low"] = np.where(
        np.isin(tree["low"], retained_nodes),
        np.searchsorted(retained_nodes, tree["low"]),
        LEAF,
    )
    return tree


def predictions(tree: np.ndarray, weight: float, block: Block) -> np.ndarray:
    return (weight * means(tree)).take(leaves_of(tree, block["bins"]))


class BoostedRegressor(GBTRegressor):
    """Drop-in ``GBTRegressor`` that trains on binned blocks for vectors tagged by ``mark_for_binning``."""

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        return self.fit_binned(dataset) if self.bins(dataset) else super()._fit(dataset)

    def bins(self, dataset: DataFrame) -> bool:
        self._transfer_params_to_java()
        return should_use_binning(
            dataset, self.getMaxDepth(), self.getMinInstancesPerNode()
        )

    def fit_binned(
        self, dataset: DataFrame, max_leaves: int | None = None
    ) -> GBTRegressionModel:
        return as_spark_model(
            dataset.sparkSession,
            GBTRegressionModel,
            self,
            *self.grow(dataset, max_leaves),
        )

    def grow(self, dataset: DataFrame, max_leaves: int | None = None) -> Ensemble:
        """Train an ensemble on binned blocks.

        As in Spark ML, the first tree fits the labels with weight 1, and later trees fit twice the residuals.
        """
        max_depth = self.getMaxDepth()
        n_bins = self.getMaxBins()
        min_leaf = self.getMinInstancesPerNode()
        binned_rows = BinnedRows.of(
            dataset, self.getLabelCol(), n_bins, self.getSeed(), by_column=True
        )
        seed = self.getSeed() % 2**64
        subsampling_rate = self.getSubsamplingRate()
        n_features = binned_rows.width
        subset_size = features_per_split(self.getFeatureSubsetStrategy(), n_features)
        weights = [1.0] + [self.getStepSize()] * (self.getMaxIter() - 1)

        def compute_gradients(tree_id: int, block: Block) -> np.ndarray:
            row_stats = np.empty(len(block["label"]), complex)
            row_stats.real = compute_bootstrap_draws(block, seed, tree_id) < math.ceil(
                subsampling_rate * DRAW_RANGE
            )
            row_stats.imag = (2 if tree_id else 1) * (block["label"] - block["score"])
            return row_stats

        def train_trees(scored_rows: ScoredRows) -> Iterator[np.ndarray]:
            for tree_id, weight in enumerate(weights):
                feature_sampler = partial(
                    tried_features,
                    width=n_features,
                    count=subset_size,
                    seed=seed,
                    number=tree_id,
                )
                tree = grow_tree(
                    scored_rows,
                    partial(compute_gradients, tree_id),
                    feature_sampler,
                    max_depth,
                    n_bins,
                    min_leaf,
                )
                tree = _prune_to_max_leaves(tree, max_leaves) if max_leaves else tree
                scored_rows.advance(partial(predictions, tree, weight))
                yield tree

        return Ensemble(
            run_rounds(binned_rows, train_trees), weights, binned_rows.thresholds
        )


# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
