"""Approximate nearest neighbour search using a hierarchical k-means tree with best-bin-first traversal.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data", 2014. The tree is trained on a
bounded sample and every row is assigned to a leaf. The number of leaves to probe per query is calibrated: a sample of
queries is answered by brute force, and the probe count is increased until it reaches the target recall.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, lit, size

from wearline.functions.sql import ident
from wearline.llm.batches import annotate, find_run_starts, to_contiguous_array
from wearline.llm.tables import bounded_sample, stored
from wearline.plans.staging import create_literal_df

KMEANS_ITERATIONS = 10
QUERIES_PER_BLOCK = 256
SEARCH_EXPANSION_FACTOR = 1.2
MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as its internal nodes, root first. A child is an internal node's index, or ``~leaf`` for a leaf."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    @classmethod
    def grow(
        cls, sample: np.ndarray, branching: int, leaf_size: float, seed: int
    ) -> KMeansTree:
        """Split nodes until they hold at most ``leaf_size`` points or all are equal. Leaf ids are depth-first."""
        rng, num_leaves = np.random.default_rng(seed), 0
        centres = [np.zeros((1, sample.shape[1]))]
        children = [[0]]
        stack = [(0, 0, sample)]
        while stack:
            parent, child_index, points = stack.pop()
            centroids = _k_means(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            if len(centroids) < 2:
                children[parent][child_index], num_leaves = ~num_leaves, num_leaves + 1
                continue
            children[parent][child_index], assignments = len(centres), _nearest_centre(
                points, centroids
            )
            stack += [
                (len(centres), child, points[assignments == child])
                for child in range(len(centroids))
            ]
            centres.append(centroids)
            children.append([0] * len(centroids))
        return cls(centres, children, num_leaves)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if node < 0:
                leaves[row_indices] = ~node
            elif len(row_indices):
                assignments = _nearest_centre(vectors[row_indices], self.centres[node])
                stack += [
                    (child, row_indices[assignments == child_index])
                    for child_index, child in enumerate(self.children[node])
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, starting with the query's own. Unexplored branches are prioritized by centroid distance."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                distances = ((self.centres[node] - query) ** 2).sum(axis=1)
                (_, node), *siblings = sorted(
                    zip(distances.tolist(), self.children[node])
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield ~node


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _k_means(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Return up to ``count`` centroids, dropping empty clusters."""
    if count < 2:
        return points[:0]
    centres = rng.permutation(np.unique(points, axis=0))[:count]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centre(points, centres)
        centres = np.stack(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centres[np.unique(_nearest_centre(points, centres))]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = to_contiguous_array(vectors).flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _find_nearest_matches(rows: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Return each query's ``count`` nearest rows within its ``leaves``, or among all rows if that column is absent."""
    rows = rows.sort_by([("leaf", "ascending"), ("id", "ascending")])
    vectors = _to_matrix(rows["vector"])
    ids = rows["id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    squared_norms = (vectors**2).sum(axis=1)
    leaf_starts = find_run_starts(leaves)
    matches = [(ids[:0], ids[:0], squared_norms[:0], leaves[:0])]
    for block in queries.to_batches(QUERIES_PER_BLOCK) if len(rows) else []:
        points = _to_matrix(block["point"])
        query_ids = block["query_id"].to_numpy()
        probe_mask = np.full(
            (len(block), len(leaf_starts)), "leaves" not in block.schema.names
        )
        if "leaves" in block.schema.names:
            probed_leaves = block["leaves"].flatten().to_numpy()
            query_indices = pc.list_parent_indices(block["leaves"]).to_numpy()
            present = np.isin(probed_leaves, leaves[leaf_starts])
            probe_mask[
                query_indices[present],
                np.searchsorted(leaves[leaf_starts], probed_leaves[present]),
            ] = True
        approx_scores = np.full((len(block), len(rows)), np.inf)
        for query_mask, start, stop in zip(
            probe_mask.T, leaf_starts, [*leaf_starts[1:], len(rows)]
        ):
            approx_scores[query_mask, start:stop] = (
                squared_norms[start:stop]
                - 2 * points[query_mask] @ vectors[start:stop].T
            )
        approx_scores[query_ids[:, None] == ids] = np.inf
        # The matrix product is fast but loses precision, so use it only to select candidates, with an error tolerance.
        cutoffs = np.partition(approx_scores, min(count, len(rows)) - 1, axis=1)[
            :, min(count, len(rows)) - 1
        ]
        cutoffs += 1e-10 * (squared_norms.max() + (points**2).sum(axis=1))
        for query_id, point, estimates, cutoff in zip(
            query_ids, points, approx_scores, cutoffs
        ):
            candidates = np.flatnonzero((estimates <= cutoff) & (estimates < np.inf))
            distances = np.sqrt(((vectors[candidates] - point) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[candidates], distances))[:count]
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                    leaves[candidates[top_k]],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))),
        names=["query_id", "vec_id", "score", "leaf"],
    )


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors.selectExpr(f"BIGINT({ident(key)}) AS id", f"{ident(vector)} AS vector")
    is_finite = (
        "forall(vector, part -> coalesce(abs(DOUBLE(part)) < DOUBLE('inf'), false))"
    )
    return df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, part -> part != 0)"
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-means tree, the indexed ``rows`` (``id``, ``vector``, ``leaf``), and the row count of each leaf."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        branching: int = 16,
        leaf_rows: int = 64,
        sample_size: int = 32_768,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Index all valid rows using a tree trained on at most ``sample_size`` of them.

        Leaves hold up to about ``leaf_rows`` rows, provided the sample is large enough to produce that many leaves.
        A row is dropped if its key is null, or its vector is null, zero or has a null or non-finite component. The
        remaining vectors must have the same dimension; see ``nearest_neighbours``. Other columns are ignored. An empty
        input produces an empty index.
        """
        valid_df = _filter_valid_vectors(vectors, key, vector)
        dimension_counts = valid_df.groupBy(size("vector")).count().take(2) or [(0, 0)]
        if len(dimension_counts) > 1:
            raise ValueError(
                f"One index cannot hold vectors of lengths {dimension_counts[0][0]} and {dimension_counts[1][0]}."
            )
        dimensions, num_rows = dimension_counts[0]
        sample = _to_matrix(
            bounded_sample(valid_df, "id", sample_size, num_rows)
            .toArrow()
            .sort_by("id")["vector"]
        )
        tree = KMeansTree.grow(
            sample, branching, max(leaf_rows * len(sample) / max(num_rows, 1), 4), seed
        )
        indexed_df = stored(
            annotate(
                valid_df,
                "vector",
                "leaf int",
                lambda batch: [tree.leaves_of(_to_matrix(batch))],
            ),
            "leaves",
        )
        leaf_sizes = dict(indexed_df.groupBy("leaf").count().collect())
        return cls(
            tree,
            indexed_df,
            np.array([leaf_sizes.get(leaf, 0) for leaf in range(tree.leaves)]),
            dimensions,
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        recall: float = 0.95,
        key: str = "vec_id",
        vector: str = "embedding",
        calibration_queries: int = 256,
        rows_per_task: int = 4096,
    ) -> DataFrame:
        """Find up to ``count`` approximate nearest neighbours for each valid query, excluding its own key.

        Returns ``query_id``, 1-based ``rank``, ``vec_id``, the exact Euclidean distance ``score``, and the
        ``leaf_visits`` and ``calibrated_recall`` measured on up to ``calibration_queries`` queries. Ties go to the
        smaller key. Rows and queries are deduplicated. A task holds at most about ``rows_per_task`` of either, even
        with skewed leaves. A query whose dimension differs from the index's returns no matches.
        """
        queries_df = (
            _filter_valid_vectors(queries, key, vector)
            .filter(size("vector") == self.dimensions)
            .distinct()
        )
        queries_df = stored(queries_df.toDF("query_id", "point"), "queries")
        sample = bounded_sample(
            queries_df, "query_id", calibration_queries, queries_df.count()
        ).toArrow()
        num_probes, calibrated_recall = self._calibrate(sample, count, recall)
        ranked_df = _rank_matches(
            self._visit(queries_df, num_probes, count, rows_per_task), count
        )
        calibration_columns = lit(num_probes).alias("leaf_visits"), lit(
            calibrated_recall
        ).alias("calibrated_recall")
        return ranked_df.select(
            "query_id", "rank", "vec_id", "score", *calibration_columns
        )

    def _calibrate(
        self, sample: pa.Table, count: int, target_recall: float
    ) -> tuple[int, float]:
        """Return the probe count at which recall is two standard errors above the target, and the measured recall."""

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_matches(
                    _deduplicate_by_id(pa.table(batch)), sample, count
                ).to_batches()

        ground_truth = _rank_matches(
            self.rows.mapInArrow(search_brute_force, MATCH_SCHEMA), count
        ).toArrow()
        if not len(ground_truth):
            return 1, 1.0
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        leaf_ranks_per_query = [
            np.argsort(list(self.tree.best_bins(point)))[leaves[query_ids == query_id]]
            + 1
            for query_id, point in zip(
                sample["query_id"].to_numpy(), _to_matrix(sample["point"])
            )
            if query_id in query_ids
        ]
        num_probes = 1
        while True:
            recalls = np.array(
                [
                    (leaf_ranks <= num_probes).mean()
                    for leaf_ranks in leaf_ranks_per_query
                ]
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= target_recall
                or num_probes >= self.tree.leaves
            ):
                return num_probes, float(recalls.mean())
            num_probes = min(
                math.ceil(num_probes * SEARCH_EXPANSION_FACTOR), self.tree.leaves
            )

    def _visit(
        self, queries_df: DataFrame, num_probes: int, count: int, rows_per_task: int
    ) -> DataFrame:
        """Find matches by routing each query once to every group of adjacent leaves containing a leaf it probes."""
        tree, leaf_sizes = self.tree, self.leaf_sizes
        leaf_groups = (np.cumsum(leaf_sizes) // rows_per_task).tolist()

        def route_query(point: np.ndarray) -> list[dict]:
            leaves, num_rows = [], 0
            for leaf in tree.best_bins(point):
                if len(leaves) >= num_probes and num_rows > count:
                    break
                leaves.append(leaf)
                num_rows += leaf_sizes[leaf]
            return [
                {"part": group, "leaves": list(group_leaves)}
                for group, group_leaves in groupby(
                    sorted(leaves), leaf_groups.__getitem__
                )
            ]

        route_schema = "stops array<struct<part: long, leaves: array<int>>>"
        routes_df = stored(
            annotate(
                queries_df,
                "point",
                route_schema,
                lambda batch: [list(map(route_query, _to_matrix(batch)))],
            ),
            "routes",
        )
        probes_df = routes_df.select("query_id", "point", inline("stops"))
        # Safe to collect: there is at most one group per leaf, and the sample size bounds the number of leaves.
        queries_per_group = dict(probes_df.groupBy("part").count().collect())
        rows_per_group = np.bincount(leaf_groups, leaf_sizes)
        grid = {
            group: (
                math.ceil(rows_per_group[group] / rows_per_task),
                math.ceil(n / rows_per_task),
            )
            for group, n in queries_per_group.items()
        }
        layout_df = create_literal_df(
            queries_df.sparkSession,
            [
                (leaf, group, *grid[group])
                for leaf, group in enumerate(leaf_groups)
                if group in grid and leaf_sizes[leaf]
            ],
            "leaf int, part long, shards long, lanes long",
        )
        rows_df = self.rows.join(broadcast(layout_df), "leaf").selectExpr(
            "part",
            "pmod(xxhash64(id), shards) AS shard",
            "explode(sequence(0, lanes - 1)) AS lane",
            *self.rows.columns,
        )
        probes_df = probes_df.join(
            broadcast(layout_df.drop("leaf").distinct()), "part"
        ).selectExpr(
            "part",
            "explode(sequence(0, shards - 1)) AS shard",
            "pmod(xxhash64(query_id), lanes) AS lane",
            "query_id",
            "point",
            "leaves",
        )
        cogrouped = rows_df.groupBy("part", "shard", "lane").cogroup(
            probes_df.groupBy("part", "shard", "lane")
        )
        return cogrouped.applyInArrow(
            lambda rows, queries: _find_nearest_matches(
                _deduplicate_by_id(rows), queries, count
            ),
            MATCH_SCHEMA,
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build and search one ``NeighbourIndex`` per query dimension, since distance is undefined across dimensions."""

    def search_dimension(dimension: int) -> DataFrame:
        vectors_df, queries_df = (
            df.filter(size(ident(vector)) == dimension) for df in (vectors, queries)
        )
        return NeighbourIndex.build(vectors_df, key, vector).search(
            queries_df, count, key=key, vector=vector
        )

    dimensions = (
        _filter_valid_vectors(queries, key, vector)
        .select(size("vector"))
        .distinct()
        .collect()
    )
    return reduce(
        DataFrame.union,
        (search_dimension(dimension) for dimension, in dimensions or [(0,)]),
    )


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    return rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])


def _rank_matches(matches_df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` distinct matches per query.

    Like ``row_number``, ``dense_rank`` has its limit pushed down before the shuffle, but duplicates share a rank.
    """
    ranked_df = matches_df.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return ranked_df.filter(col("rank") <= count).distinct()
