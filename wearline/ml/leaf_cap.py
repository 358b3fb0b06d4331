"""Gradient-boosted trees with a maximum leaf count, which Spark ML does not support.

Spark ML trains the trees to the minimum depth that allows that many leaves. Trees over the limit are pruned to the
splits that best-first growth would have made. For a limit just below a power of two, such as 31, this removes at most
one split: the weakest on the last level. Later trees are not refitted to compensate. Trees trained on binned blocks
are pruned the same way, but each one is pruned before the next is fitted.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, when

from wearline.ml.boosting import BoostedRegressor
from wearline.ml.ensembles import Ensemble
from wearline.plans.staging import create_literal_df, work_folder

# Sentinel child id that Spark ML saves for leaf nodes.
NO_CHILD = -1


def min_depth_for_leaves(leaves: int) -> int:
    """Return the minimum tree depth that allows the given number of leaves."""
    return (leaves - 1).bit_length()


class LeafCappedRegressor(Estimator):
    """Fits a standard ``GBTRegressionModel`` with the params of ``booster``, deriving the depth from ``leaves``."""

    def __init__(self, booster: BoostedRegressor, leaves: int) -> None:
        super().__init__()
        if leaves < 1:
            raise ValueError("A tree needs at least one leaf.")
        self.booster, self.leaves = booster, leaves

    def _deep_enough(self) -> BoostedRegressor:
        return self.booster.copy(
            {self.booster.maxDepth: min_depth_for_leaves(self.leaves)}
        )

    def bins(self, dataset: DataFrame) -> bool:
        return self._deep_enough().bins(dataset)

    def grow(self, dataset: DataFrame) -> Ensemble:
        return self._deep_enough().grow(dataset, self.leaves)

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        """Fit the booster and prune its trees to the leaf limit.

        A fitted Spark ML model is immutable, so it is pruned by rewriting its saved node table. The hyperparameters
        bound the size of that table.
        """
        booster = self._deep_enough()
        if booster.bins(dataset):
            return booster.fit_binned(dataset, self.leaves)
        spark = dataset.sparkSession
        unpruned_model = booster.fit(dataset)
        unpruned_path = work_folder(spark, "grown")
        pruned_path = work_folder(spark, "capped")
        unpruned_model.save(unpruned_path)
        nodes_df = spark.read.parquet(f"{unpruned_path}/data")
        splits_by_tree = defaultdict(dict)
        splits_df = nodes_df.select("treeID", "nodeData.*").filter(
            f"leftChild != {NO_CHILD}"
        )
        for split in splits_df.selectExpr(
            "treeID", "id", "leftChild", "rightChild", "gain * rawCount AS worth"
        ).collect():
            splits_by_tree[split.treeID][split.id] = split
        to_prune = [
            (tree_id, node_id, True)
            for tree_id, splits in splits_by_tree.items()
            for node_id in _find_splits_to_prune(splits, self.leaves)
        ]
        if not to_prune:
            return unpruned_model

        to_prune_df = create_literal_df(
            spark, to_prune, "treeID int, id int, is_cut boolean"
        )
        flagged_df = nodes_df.select("*", "nodeData.id").join(
            to_prune_df, ["treeID", "id"], "left"
        )
        leaf_data = flagged_df.nodeData.withField("leftChild", lit(NO_CHILD)).withField(
            "rightChild", lit(NO_CHILD)
        )
        node_data = when(flagged_df.is_cut, leaf_data).otherwise(flagged_df.nodeData)
        flagged_df.select("treeID", node_data.alias("nodeData")).write.parquet(
            f"{pruned_path}/data"
        )
        for subdir, file_format in (("metadata", "text"), ("treesMetadata", "parquet")):
            spark.read.load(f"{unpruned_path}/{subdir}", file_format).write.save(
                f"{pruned_path}/{subdir}", file_format
            )
        return GBTRegressionModel.load(pruned_path)


def _find_splits_to_prune(splits: Mapping[int, Row], leaves: int) -> list[int]:
    """Return the ids of the splits left on the frontier when best-first growth reaches the leaf limit."""
    heap = [(-splits[0].worth, 0)]
    for _ in range(min(leaves - 1, len(splits))):
        best_split = splits[heapq.heappop(heap)[1]]
        for child in {best_split.leftChild, best_split.rightChild} & splits.keys():
            heapq.heappush(heap, (-splits[child].worth, child))
    return [node_id for _, node_id in heap]
