"""The four model families and their hyperparameter search grids."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator

from wearline.ml.adaboost import AdaBoostRegressor
from wearline.ml.boosting import BoostedRegressor
from wearline.ml.forest import ForestRegressor
from wearline.ml.leaf_cap import LeafCappedRegressor
from wearline.operators.runs import FAMILIES

RANDOM_FOREST, ADABOOST, BOOSTED_TREES, LEAF_CAPPED_TREES = FAMILIES
SEED = 12
# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30
# Deeper forests cache each row's node id per tree instead of traversing from the root on every pass.
SHALLOW_DEPTH = 10
# Checkpoint interval for the cached node ids, so losing an executor does not recompute every pass.
PASSES_PER_CHECKPOINT = 10

Grid = Mapping[str, Mapping[str, Sequence[Any]]]

# Per-task memory budget for split statistics, in MB. Spark ML samples each node's features in the order that nodes fit
# into this budget, so it counts as a hyperparameter. The default suits a heap of 128 MB per task.
_MEMORY = {"memory_mb": 32}
DEFAULT_SETTINGS = {
    RANDOM_FOREST: {
        "trees": 200,
        "depth": 10,
        "min_leaf": 4,
        "features": "sqrt",
        **_MEMORY,
    },
    ADABOOST: {"rounds": 100, "rate": 0.1, "depth": 3, "fixed_thresholds": False},
    BOOSTED_TREES: {
        "rounds": 300,
        "rate": 0.1,
        "depth": 4,
        "row_share": 0.8,
        "column_share": 0.8,
        **_MEMORY,
    },
    LEAF_CAPPED_TREES: {
        "rounds": 300,
        "rate": 0.1,
        "leaves": 31,
        "min_leaf": 20,
        "row_share": 1.0,
        "column_share": 1.0,
        **_MEMORY,
    },
}

# The full grid: 36 + 18 + 48 + 144 candidates. A depth of None means unlimited.
FULL_GRID: Grid = {
    RANDOM_FOREST: {
        "trees": [200, 400],
        "depth": [None, 10, 20],
        "min_leaf": [1, 2, 4],
        "features": ["sqrt", "log2"],
    },
    ADABOOST: {
        "rounds": [100, 300],
        "rate": [0.05, 0.1, 0.2],
        "depth": [2, 3, 4],
        "fixed_thresholds": [True],
    },
    BOOSTED_TREES: {
        "rounds": [300, 600],
        "rate": [0.05, 0.1],
        "depth": [4, 6, 8],
        "row_share": [0.8, 1.0],
        "column_share": [0.8, 1.0],
    },
    LEAF_CAPPED_TREES: {
        "rounds": [300, 600],
        "rate": [0.05, 0.1],
        "leaves": [31, 63, 127],
        "min_leaf": [10, 20, 40],
        "row_share": [0.8, 1.0],
        "column_share": [0.8, 1.0],
    },
}

# The two cheapest candidates per family from the full grid.
LIGHT_GRID: Grid = {
    RANDOM_FOREST: {
        "trees": [200],
        "depth": [10],
        "min_leaf": [4],
        "features": ["sqrt", "log2"],
    },
    ADABOOST: {
        "rounds": [100],
        "rate": [0.1, 0.2],
        "depth": [2],
        "fixed_thresholds": [True],
    },
    BOOSTED_TREES: {
        "rounds": [300],
        "rate": [0.05, 0.1],
        "depth": [4],
        "row_share": [0.8],
        "column_share": [0.8],
    },
    LEAF_CAPPED_TREES: {
        "rounds": [300],
        "rate": [0.05, 0.1],
        "leaves": [31],
        "min_leaf": [40],
        "row_share": [0.8],
        "column_share": [0.8],
    },
}

# Like LIGHT_GRID, but the second random forest candidate is deep.
DEEP_FOREST_GRID: Grid = {
    **LIGHT_GRID,
    RANDOM_FOREST: {
        "trees": [200],
        "depth": [10, 20],
        "min_leaf": [4],
        "features": ["log2"],
    },
}

# Two small candidates per family, for a baseline model or an end-to-end smoke test.
QUICK_GRID: Grid = {
    RANDOM_FOREST: {"trees": [20], "depth": [4, 6]},
    ADABOOST: {"rounds": [4], "rate": [0.2], "depth": [3, 4]},
    BOOSTED_TREES: {"rounds": [10], "rate": [0.05, 0.1]},
    LEAF_CAPPED_TREES: {"rounds": [8], "min_leaf": [20, 40]},
}


@dataclass(frozen=True)
class Candidate:
    """A model family and its resolved hyperparameters; see ``candidate``."""

    family: str
    settings: Mapping[str, Any]

    @property
    def params(self) -> str:
        return json.dumps(self.settings)

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the model's node count when fitted on ``n_rows`` rows."""
        settings = self.settings
        max_leaves = min(
            settings.get("leaves") or 2 ** settings["depth"],
            n_rows // settings.get("min_leaf", 1) + 1,
        )
        return 2 * max_leaves * (settings.get("trees") or settings["rounds"])

    def learner(self, label: str, seed: int = SEED) -> Estimator:
        settings = self.settings
        if self.family == ADABOOST:
            return AdaBoostRegressor(label, seed=seed, **settings)
        tree_params = {
            "labelCol": label,
            "seed": seed,
            "minInstancesPerNode": settings.get("min_leaf", 1),
            "maxMemoryInMB": settings["memory_mb"],
            "checkpointInterval": PASSES_PER_CHECKPOINT,
        }
        if self.family == RANDOM_FOREST:
            return ForestRegressor(
                numTrees=settings["trees"],
                maxDepth=settings["depth"],
                featureSubsetStrategy=settings["features"],
                cacheNodeIds=settings["depth"] > SHALLOW_DEPTH,
                **tree_params,
            )
        booster = BoostedRegressor(
            maxIter=settings["rounds"],
            stepSize=settings["rate"],
            subsamplingRate=settings["row_share"],
            featureSubsetStrategy=str(float(settings["column_share"])),
            **tree_params,
        )
        if self.family == LEAF_CAPPED_TREES:
            return LeafCappedRegressor(booster, settings["leaves"])
        return booster.setMaxDepth(settings["depth"])


def candidate(family: str, **settings: Any) -> Candidate:
    """Build a candidate, using the family's defaults for omitted settings. Unlimited depth becomes ``MAX_DEPTH``."""
    if family not in DEFAULT_SETTINGS:
        raise ValueError(f"Unknown model family: {family}")
    if unknown := settings.keys() - DEFAULT_SETTINGS[family].keys():
        raise ValueError(f"Unknown settings for {family}: {', '.join(sorted(unknown))}")
    resolved_settings = {**DEFAULT_SETTINGS[family], **settings}
    if resolved_settings.get("depth", MAX_DEPTH) is None:
        resolved_settings["depth"] = MAX_DEPTH
    return Candidate(family, resolved_settings)


def grid_candidates(
    grid: Grid = FULL_GRID, families: Iterable[str] = FAMILIES
) -> list[Candidate]:
    """Expand ``grid`` into one candidate per hyperparameter combination for the enabled ``families``."""
    enabled = set(families)
    if unknown := (enabled | grid.keys()) - set(FAMILIES):
        raise ValueError(f"Unknown model family: {', '.join(sorted(unknown))}")
    candidates = [
        candidate(family, **dict(zip(grid[family], values)))
        for family in FAMILIES
        if family in grid and family in enabled
        for values in itertools.product(*grid[family].values())
    ]
    if not candidates:
        raise ValueError("No model family is enabled, so there is nothing to search.")
    return candidates
