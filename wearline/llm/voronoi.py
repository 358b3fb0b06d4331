"""An exact set similarity join in the metric space of Jaccard distance.

Based on Jacox and Samet, "Metric Space Similarity Joins", 2008. Pivots partition a region into Voronoi cells. By the
triangle inequality, a set can have a match in another cell only if that cell's pivot is at most twice the join radius
further away than its own. These boundary sets are replicated to that cell, and each cell is joined recursively as a new
region. Spark recurses until a region fits in a task, which continues until regions are small enough for brute force.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations_with_replacement, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, least, lit, xxhash64

from wearline.functions.sql import to_aliased_columns
from wearline.llm.batches import (
    to_list_column,
    split_list_column,
    release_memory,
    find_run_starts,
)
from wearline.llm.components import contract_to_stars
from wearline.llm.tables import stored
from wearline.plans.segments import top_n_per_group

# Sets further than this from every pivot form an outer cell. Unrelated sets are roughly equidistant from all pivots,
# so they would otherwise lie on every boundary.
OUTER_DISTANCE = 0.5
# Split a region only if its cells contain at most this fraction of its candidate pairs.
MAX_SPLIT_FRACTION = 0.8
# Within a task, use at least one pivot per this many sets, so that even a region of many small clusters shrinks quickly.
SETS_PER_PIVOT = 6
EPSILON = 1e-9
BLOCK_SETS, BLOCK_ITEMS = 256, 8192
# Cost of a set within a task, measured in items. The constant term bounds the number of sets, and therefore of pairs.
ROW_COST_SQL = "(size + 1024L)"
# A region that pivots cannot split is tiled into block pairs only if its unanchored sets fill at most this many blocks.
MOST_TILED_BLOCKS = 4
# A lower ``oddity`` means a set is more representative of the sets it shares items with.
REGION_COLUMNS = ("region", "id", "size", "oddity", "items")


def pairwise_overlap_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of a left set and a right set."""
    sides = []
    for sets in (left, right):
        items, sizes = np.concatenate(sets), np.array(
            [len(item_set) for item_set in sets]
        )
        order = np.argsort(items)
        sides.append(
            (items[order], np.repeat(np.arange(len(sets)), sizes)[order], sizes)
        )
    common_items = np.intersect1d(
        *(items[find_run_starts(items)] for items, _, _ in sides), assume_unique=True
    )

    def build_incidence(
        columns: np.ndarray,
        items: np.ndarray,
        set_indices: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        item_range = slice(
            np.searchsorted(items, columns[0]),
            np.searchsorted(items, columns[-1], "right"),
        )
        column_indices = np.searchsorted(columns, items[item_range])
        is_match = columns[column_indices] == items[item_range]
        matrix = np.zeros((len(sizes), len(columns)), np.float32)
        matrix[set_indices[item_range][is_match], column_indices[is_match]] = 1
        return matrix

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_items), BLOCK_ITEMS):
        columns = common_items[start : start + BLOCK_ITEMS]
        overlap += (
            build_incidence(columns, *sides[0]) @ build_incidence(columns, *sides[1]).T
        ).astype(np.int64)
    return overlap, sides[0][2][:, None] + sides[1][2] - overlap


@dataclass(frozen=True)
class MetricJoin:
    """Configuration and task-local steps of a similarity join. Only ``threshold`` affects which sets are connected.

    Attributes:
        threshold: the minimum Jaccard similarity for two sets to match.
        pivots: the minimum number of pivots used to split a region.
        leaf_sets: regions with at most this many sets are not split further.
        task_items: the maximum number of set items per task.
    """

    threshold: Fraction
    pivots: int = 16
    leaf_sets: int = 32
    task_items: int = 1_000_000

    def links(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self.threshold.denominator * overlap >= self.threshold.numerator * union

    def cells(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return each set's cell membership mask, given its overlaps with the pivots. The outer cell comes last.

        A matching pair only needs to be compared once, so a set is replicated only to cells that precede its own.
        """
        distances = np.pad(
            1 - overlap / union, ((0, 0), (0, 1)), constant_values=OUTER_DISTANCE
        )
        nearest = distances.argmin(axis=1)[:, None]
        # The distance to the outer cell is constant, which halves the width of its boundary.
        window = (
            np.where(nearest == overlap.shape[1], 1, 2) * float(1 - self.threshold)
            + EPSILON
        )
        return (distances <= distances.min(axis=1, keepdims=True) + window) & (
            np.arange(distances.shape[1]) <= nearest
        )

    def pairs(
        self, sets: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indices and similarities of all matching pairs, block by block. Pairs may be duplicated."""

        def compute_overlaps(
            left: np.ndarray, right: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return pairwise_overlap_sizes(
                [sets[index] for index in left], [sets[index] for index in right]
            )

        rng = np.random.default_rng(0)
        regions = [np.arange(len(sets))]
        while regions:
            members = regions.pop()
            if len(members) > self.leaf_sets:
                pivots = rng.permutation(members)[
                    : max(self.pivots, len(members) // SETS_PER_PIVOT)
                ]
                cells = self.cells(*compute_overlaps(members, pivots))
                if (cells.sum(axis=0) ** 2).sum() <= MAX_SPLIT_FRACTION * len(
                    members
                ) ** 2:
                    regions += [members[cell] for cell in cells.T if cell.sum() > 1]
                    continue
            blocks = [
                members[start : start + BLOCK_SETS]
                for start in range(0, len(members), BLOCK_SETS)
            ]
            for left, right in combinations_with_replacement(blocks, 2):
                overlap, union = compute_overlaps(left, right)
                matches = np.nonzero(
                    self.links(overlap, union) & (left[:, None] < right)
                )
                yield left[matches[0]], right[matches[1]], overlap[matches] / union[
                    matches
                ]

    def placed(self, sets: pa.Table, pivots: pa.Table) -> pa.Table:
        """Add ``cells`` to a partition of a region, and an ``anchor`` for sets matching the largest pivot component."""
        if not len(sets):
            return sets.append_column(
                "cells", pa.array([], pa.list_(pa.int64()))
            ).append_column("anchor", sets["id"])
        pivots = pivots.sort_by("id")
        pivot_sets = split_list_column(pivots["items"])
        components = np.arange(len(pivot_sets))
        children, roots = contract_to_stars(
            *np.nonzero(self.links(*pairwise_overlap_sizes(pivot_sets, pivot_sets)))
        )
        components[children] = roots
        largest_component = np.bincount(components).argmax()
        members = split_list_column(sets["items"])
        blocks = [
            pairwise_overlap_sizes(members[start : start + BLOCK_SETS], pivot_sets)
            for start in range(0, len(sets), BLOCK_SETS)
        ]
        overlap, union = (np.concatenate(arrays) for arrays in zip(*blocks))
        is_unanchored = ~self.links(overlap, union)[
            :, components == largest_component
        ].any(axis=1)
        set_indices, cells = np.nonzero(self.cells(overlap, union))
        anchors = pa.array(
            np.full(len(sets), pivots["id"][largest_component].as_py()),
            mask=is_unanchored,
        )
        return sets.append_column(
            "cells", to_list_column(cells, find_run_starts(set_indices))
        ).append_column("anchor", anchors)


def join_regions(
    regions: DataFrame,
    join: MetricJoin,
    every_link: bool,
    circles: DataFrame | None = None,
) -> DataFrame:
    """Self-join the sets in each region (``REGION_COLUMNS``), returning ``id``, a smaller ``other`` and ``similarity``.

    With ``every_link``, return all matching pairs, possibly with duplicates. Otherwise, return a sparse edge list with
    the same connected components and null similarity, so a near-duplicate cluster has linear rather than quadratic cost.

    ``circles`` maps each ``id`` to its blocking keys (``circle``), such that any two matching sets share a key. A large
    region that pivots cannot split is partitioned by blocking key, and each partition is joined as a new region.
    """

    def join_in_task(region: pa.Table) -> pa.Table:
        region = region.sort_by("id")
        ids = region["id"].to_numpy()
        empty_indices = np.empty(0, np.int64)
        edges = [(empty_indices, empty_indices, np.empty(0))]
        for smaller, larger, similarity in join.pairs(
            split_list_column(region["items"])
        ):
            if every_link:
                edges.append((larger, smaller, similarity))
            elif len(similarity):
                star_edges = contract_to_stars(
                    np.append(edges[0][0], larger), np.append(edges[0][1], smaller)
                )
                edges[0] = (*star_edges, np.full(len(star_edges[0]), np.nan))
        larger, smaller, similarity = map(np.concatenate, zip(*edges))
        release_memory()
        return pa.table(
            {
                "id": ids[larger],
                "other": ids[smaller],
                "similarity": pa.array(similarity, from_pandas=True),
            }
        )

    task_sized_dfs = []
    edge_dfs = []
    fallback_dfs = []
    for level in count():
        loads = regions.groupBy("region").agg(expr(f"sum({ROW_COST_SQL}) AS load"))
        oversized = stored(loads.where(col("load") > join.task_items), "oversized")
        if oversized.isEmpty():
            task_sized_dfs.append(regions)
            break
        task_sized_dfs.append(regions.join(oversized, "region", "left_anti"))
        assigned = _assign_to_pivots(regions.join(oversized, "region"), join, level)
        if every_link:
            assigned = assigned.withColumn("anchor", lit(None).cast("long"))
        edge_dfs.append(
            assigned.where("id != anchor").selectExpr(
                "greatest(id, anchor)", "least(id, anchor)", "NULL"
            )
        )
        regions, unsplit = _split_regions(assigned, join)
        if (
            circles is not None
            and not (
                large_regions := unsplit.where(col("loose") > MOST_TILED_BLOCKS)
            ).isEmpty()
        ):
            fallback_dfs.append(
                assigned.join(large_regions, "region", "left_semi").join(circles, "id")
            )
            unsplit = unsplit.where(col("loose") <= MOST_TILED_BLOCKS)
        task_sized_dfs.append(_build_block_pairs(assigned, unsplit))
    if fallback_dfs:
        subregions = reduce(DataFrame.union, fallback_dfs).withColumn(
            "region", xxhash64("region", "circle")
        )
        edge_dfs.append(
            join_regions(
                stored(subregions.select(*REGION_COLUMNS), "circles"), join, every_link
            )
        )
    grouped = reduce(DataFrame.unionByName, task_sized_dfs).groupBy("region")
    return reduce(
        DataFrame.union,
        edge_dfs,
        grouped.applyInArrow(join_in_task, "id long, other long, similarity double"),
    )


def _assign_to_pivots(regions: DataFrame, join: MetricJoin, level: int) -> DataFrame:
    """Assign the sets of oversized regions to their region's pivots, in task-sized partitions.

    Each pivot is the most representative set in a hash bucket. In a near-duplicate cluster, it has the most matches.
    """
    n_partitions_sql = f"ceil(load / {join.task_items})"
    bucketed = regions.withColumn(
        "lot", expr(f"pmod(xxhash64(id, {level}), {join.pivots})")
    )
    pivots = top_n_per_group(bucketed, ["region", "lot"], "oddity, id")
    pivots = pivots.selectExpr(
        "region AS of_region",
        f"explode(sequence(0, {n_partitions_sql} - 1)) AS of_part",
        "id",
        "items",
    )
    salted = regions.withColumn("part", expr(f"pmod(xxhash64(id), {n_partitions_sql})"))
    cogrouped = salted.groupBy("region", "part").cogroup(
        pivots.toDF(*pivots.columns).groupBy("of_region", "of_part")
    )
    schema = f"{salted.schema.toDDL()}, cells array<long>, anchor long"
    return stored(
        cogrouped.applyInArrow(lambda sets, pivots: join.placed(sets, pivots), schema),
        "cells",
    )


def _split_regions(
    assigned: DataFrame, join: MetricJoin
) -> tuple[DataFrame, DataFrame]:
    """Return the cells of the regions worth splitting, and the remaining regions with their block counts.

    A block takes half of a task's capacity and holds either unanchored (``loose``) or ``anchored`` sets.
    """
    exploded = assigned.withColumn("cell", explode("cells"))
    load_fractions = exploded.groupBy("region", "cell").agg(
        expr(f"sum({ROW_COST_SQL}) / first(load) AS share")
    )
    unsplit = (
        load_fractions.groupBy("region")
        .agg(expr("sum(share * share) AS work"))
        .where(col("work") > MAX_SPLIT_FRACTION)
    )
    block_counts = assigned.groupBy("region").agg(
        *to_aliased_columns(
            {
                name: f"ceil(2 * sum(IF(anchor {predicate}, {ROW_COST_SQL}, 0)) / {join.task_items})"
                for name, predicate in (
                    ("loose", "IS NULL"),
                    ("anchored", "IS NOT NULL"),
                )
            }
        )
    )
    unsplit = stored(block_counts.join(unsplit, "region", "left_semi"), "undivided")
    cells = exploded.join(unsplit, "region", "left_anti").withColumn(
        "region", xxhash64("region", "cell")
    )
    return cells.select(*REGION_COLUMNS), unsplit


def _build_block_pairs(assigned: DataFrame, unsplit: DataFrame) -> DataFrame:
    """Build one region per pair of blocks. Pairs of anchored blocks are skipped, as their sets are already connected."""
    block = expr(
        "IF(anchor IS NULL, pmod(xxhash64(id), loose), loose + pmod(xxhash64(id), anchored))"
    )
    return (
        assigned.join(unsplit.where("loose > 0"), "region")
        .withColumn(
            "other",
            expr("explode(sequence(0L, loose + IF(anchor IS NULL, anchored, 0) - 1))"),
        )
        .withColumn(
            "region",
            xxhash64("region", least(block, "other"), greatest(block, "other")),
        )
        .select(*REGION_COLUMNS)
    )
