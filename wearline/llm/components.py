"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wearline.llm.tables import stored

EDGES_IN_MEMORY = 1_000_000


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract in-memory edges to stars, with one edge from each non-root node to its component's minimum node."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, root = (
        indices[: len(left)],
        indices[len(left) :],
        np.arange(len(nodes)),
    )
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component`` (minimum reachable id) from an edge list, omitting root nodes.

    Each iteration contracts the edges within each partition and applies pointer jumping, so the number of iterations
    is logarithmic in the component size. Edges are also contracted before the shuffle, which reduces a high-degree
    node's edges to one per task.
    """
    forest = _contract_edges(
        edges.toDF("a", "b").selectExpr(
            "greatest(a, b) AS id", "least(a, b) AS component"
        )
    )
    while not _has_converged(forest):
        parents = stored(
            forest.groupBy("id").agg(F.min("component")).toDF("component", "onward"),
            "parents",
        )
        shortcut_edges = forest.join(parents, "component", "left").selectExpr(
            "id", "coalesce(onward, component) AS component"
        )
        forest = _contract_edges(shortcut_edges)
    return forest


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = roots = np.empty(0, np.int64)
        for batch in batches:
            ids, roots = contract_to_stars(
                np.append(ids, batch["id"]), np.append(roots, batch["component"])
            )
            if len(ids) >= EDGES_IN_MEMORY:
                yield pa.record_batch({"id": ids, "component": roots})
                ids = roots = ids[:0]
        yield pa.record_batch({"id": ids, "component": roots})

    schema = "id long, component long"
    contracted = edges.filter("id != component").mapInArrow(contract_partition, schema)
    return stored(
        contracted.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(contract_partition, schema),
        "forest",
    )


def _has_converged(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr("stack(2, id, 1, component, 0) AS (node, is_child)")
    return (
        endpoints.groupBy("node")
        .agg(expr("sum(is_child) + 1 - min(is_child) AS ties"))
        .filter("ties > 1")
        .count()
        == 0
    )
