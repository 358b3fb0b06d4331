"""Random forest, trained on binned blocks when the dataset is large, with one pass per level for all trees.

Each task aggregates histograms for a group of trees over one partition, and the results are reduced by tree. At deep
levels the histograms are larger than millions of rows, so deeper levels use more groups and fewer, larger partitions.
Once a single partition remains and fits in task memory, no merge is needed and one task completes each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from wearline.functions.histograms import (
    Block,
    init_tree,
    find_best_splits,
    bootstrap_histograms,
    grow_remaining_levels,
    grown,
    get_frontier_nodes,
    tried_features,
)
from wearline.functions.mapping import mapped
from wearline.ml.binned import (
    BLOCK_STORAGE_LEVEL,
    BinnedRows,
    as_spark_model,
    features_per_split,
    should_use_binning,
)
from wearline.ml.ensembles import Ensemble

# Target size ratio of a stripe (a coalesced partition) to the histograms shuffled for it.
STRIPE_TO_HISTOGRAMS = 8
# Largest partition a task keeps in memory. Larger ones are streamed once per level.
MAX_HELD_BYTES = 2**28


class ForestRegressor(RandomForestRegressor):
    """Drop-in ``RandomForestRegressor`` that trains on binned blocks for vectors tagged by ``mark_for_binning``."""

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        if not self.bins(dataset):
            return super()._fit(dataset)
        (trees, _, thresholds), model_cls = (
            self.grow(dataset),
            RandomForestRegressionModel,
        )
        return as_spark_model(
            dataset.sparkSession, model_cls, self, trees, [1.0] * len(trees), thresholds
        )

    def bins(self, dataset: DataFrame) -> bool:
        self._transfer_params_to_java()
        return should_use_binning(
            dataset, self.getMaxDepth(), self.getMinInstancesPerNode()
        )

    def grow(self, dataset: DataFrame) -> Ensemble:
        binned_rows = BinnedRows.of(
            dataset,
            self.getLabelCol(),
            self.getMaxBins(),
            self.getSeed(),
            by_column=True,
        )
        blocks = binned_rows.blocks.persist(BLOCK_STORAGE_LEVEL)
        try:
            size = blocks.map(lambda block: mapped(block)["bins"].size).sum()
            trees = active_trees = dict.fromkeys(range(self.getNumTrees()), init_tree())
            for remaining_levels in range(max(self.getMaxDepth(), 1), 0, -1):
                updated_trees, is_complete = self._deepen(
                    active_trees, blocks, size, binned_rows.width, remaining_levels
                )
                active_trees = {
                    tree_id: tree
                    for tree_id, tree in updated_trees.items()
                    if len(tree) > len(trees[tree_id])
                }
                trees = trees | updated_trees
                if is_complete or not active_trees:
                    break
        finally:
            blocks.unpersist()
        return Ensemble(
            list(trees.values()), [1 / len(trees)] * len(trees), binned_rows.thresholds
        )

    def _deepen(
        self,
        trees: dict[int, np.ndarray],
        blocks: RDD[Block],
        size: int,
        width: int,
        remaining_levels: int,
    ) -> tuple[dict[int, np.ndarray], bool]:
        """Grow the trees by either one level or all ``remaining_levels``.

        Return the trees keyed by id and whether all levels were grown. ``size`` is the number of values in the blocks.
        """
        sc = blocks.context
        n_bins = self.getMaxBins()
        seed = self.getSeed() % 2**64
        subset_size = features_per_split(self.getFeatureSubsetStrategy(), width)
        min_leaf = self.getMinInstancesPerNode() if self.getMaxDepth() else math.inf
        histogram_bytes = (
            sum(len(get_frontier_nodes(tree)) for tree in trees.values())
            * subset_size
            * n_bins
            * 16
        )
        n_partitions = min(
            max(size // (STRIPE_TO_HISTOGRAMS * histogram_bytes), 1),
            blocks.getNumPartitions(),
        )
        n_cores = sc.defaultParallelism
        max_task_bytes = 2**20 * (self.getMaxMemoryInMB() or 1)
        min_groups = math.ceil(histogram_bytes / max_task_bytes)
        n_groups = min(
            max(
                n_cores
                * math.ceil(min_groups * n_partitions / n_cores)
                // n_partitions,
                min_groups,
            ),
            len(trees),
        )
        broadcast_trees = sc.broadcast(trees)

        def sample_features(tree_id: int) -> np.ndarray:
            return tried_features(
                get_frontier_nodes(broadcast_trees.value[tree_id]),
                width,
                subset_size,
                seed,
                tree_id,
            )

        def compute_histograms(
            tree_ids: list[int], partition: Iterator[Block]
        ) -> Iterator[tuple[int, np.ndarray]]:
            group_trees = {
                tree_id: broadcast_trees.value[tree_id] for tree_id in tree_ids
            }
            features = {tree_id: sample_features(tree_id) for tree_id in tree_ids}
            return bootstrap_histograms(
                map(mapped, partition), group_trees, features, n_bins, seed
            )

        def finish_trees(
            tree_ids: list[int], partition: Iterator[Block]
        ) -> Iterator[tuple[int, np.ndarray]]:
            local_blocks = list(map(mapped, partition))
            for tree_id in tree_ids:
                yield tree_id, grow_remaining_levels(
                    local_blocks,
                    broadcast_trees.value[tree_id],
                    tree_id,
                    remaining_levels,
                    subset_size,
                    min_leaf,
                    n_bins,
                    seed,
                )

        def select_splits(pair: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            return pair[0], find_best_splits(
                pair[1], sample_features(pair[0]), min_leaf
            )

        coalesced = blocks.coalesce(n_partitions)
        task_fn = (
            finish_trees
            if n_partitions == 1 and size <= MAX_HELD_BYTES
            else compute_histograms
        )
        rdds = [
            coalesced.mapPartitions(partial(task_fn, sorted(trees)[group::n_groups]))
            for group in range(n_groups)
        ]
        if n_partitions > 1:
            rdds = [
                sc.union(rdds).reduceByKey(
                    np.add, max(min(n_cores, len(trees)), min_groups)
                )
            ]
        try:
            if task_fn is finish_trees:
                return dict(sc.union(rdds).collect()), True
            best_splits = sc.union([rdd.map(select_splits) for rdd in rdds]).collect()
            return {
                tree_id: grown(trees[tree_id], splits)
                for tree_id, splits in best_splits
            }, False
        finally:
            broadcast_trees.destroy()
