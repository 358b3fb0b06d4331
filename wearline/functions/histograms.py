"""NumPy kernels that tasks run on blocks of binned rows to train regression trees; see ``ml.binned``.

A histogram holds the sum of row weights and the sum of weighted labels per node, feature and bin. They are stored as
the real and imaginary parts of one complex number, so that a single scatter-add updates both.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# Per-row arrays: ``bins``, ``label``, and a random ``key`` that determines the row's weight in every bootstrap sample.
Block = dict[str, np.ndarray]

# A tree is an array of nodes in level order. Rows at or below ``bin`` go to child ``low``, the rest to ``low + 1``.
NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("bin", "u1"), ("low", "i4"), ("gain", "f8"), ("total", "c16")]
)
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("bin", "u1"),
        ("gain", "f8"),
        ("total", "c16"),
        ("below", "c16"),
    ]
)
LEAF = -1

# Gains below this fraction of a node's squared labels are floating-point noise.
NEGLIGIBLE_GAIN = 1e-20
DRAW_RANGE = 2**16
# Number of top levels of a forest tree that are small enough for ``leaves_of``. Deeper levels are traversed per row.
COMPARED_LEVELS = 7
# Rows per chunk, sized so that their bins stay in the CPU cache while all candidate features are gathered.
GATHER_CHUNK_ROWS = 1024
# Number of feature pairs whose joint bins are packed into one word, so that a single lookup fetches them all.
PAIRS_PER_WORD = 4
# Rows per chunk, sized so that their cell indices and values stay in the CPU cache while all pairs are summed.
SUM_CHUNK_ROWS = 16384
# Histogram cells per chunk, sized to stay in the CPU cache while split gains are computed.
JUDGED_CELLS = 16384


def assign_bins(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Bin each value by the number of its feature's thresholds below it. The result is column-major."""
    return np.array(
        [
            edges[:-1].searchsorted(column)
            for edges, column in zip(thresholds, values.T)
        ],
        np.uint8,
    ).T


def init_tree() -> np.ndarray:
    return np.array([(0, 0, LEAF, 0, 0)], NODE_DTYPE)


def means(tree: np.ndarray) -> np.ndarray:
    """Return each node's prediction, its weighted mean label. The root of an empty sample predicts 0."""
    total = tree["total"]
    return np.divide(
        total.imag, total.real, out=np.zeros(len(tree)), where=total.real > 0
    )


def _iter_level_bounds(tree: np.ndarray) -> Iterator[tuple[int, int]]:
    start, end = 0, 1
    while start < len(tree):
        yield start, end
        start, end = end, end + 2 * np.count_nonzero(tree["low"][start:end] != LEAF)


def get_frontier_nodes(tree: np.ndarray) -> np.ndarray:
    return np.arange(*max(_iter_level_bounds(tree)))


def compute_bootstrap_draws(block: Block, seed: int, number: int) -> np.ndarray:
    """Return a pseudorandom integer below ``DRAW_RANGE`` per row for tree ``number``, independent of partitioning."""
    multiplier = np.random.default_rng([seed, number]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return (block["key"] * multiplier >> np.uint64(48)).view(np.int64)


def tried_features(
    nodes: np.ndarray, width: int, count: int, seed: int, number: int
) -> np.ndarray:
    """Sample the candidate split features for each node of one tree level. Every task gets the same result."""
    random_keys = np.random.default_rng([seed, number, 1 + nodes[0]]).random(
        (len(nodes), width)
    )
    return np.sort(random_keys.argpartition(count - 1)[:, :count])


def find_best_splits(
    histograms: np.ndarray, features: np.ndarray, least_weight: float
) -> np.ndarray:
    """Find the split that most reduces each node's squared error. The gain is 0 if no split reduces it.

    Nodes with too little weight for two leaves, which are common in deep trees, are skipped.
    """
    splits = np.zeros(len(histograms), SPLIT_DTYPE)
    splits["feature"], splits["total"] = (
        features[:, 0],
        histograms[:, 0].cumsum(axis=1)[:, -1],
    )
    splittable = np.flatnonzero(splits["total"].real >= 2 * least_weight)
    step = math.ceil(JUDGED_CELLS / histograms[0].size)
    for chunk in (
        splittable[start : start + step] for start in range(0, len(splittable), step)
    ):
        splits[chunk] = _judged_splits(histograms[chunk], features[chunk], least_weight)
    return splits


def _judged_splits(
    histograms: np.ndarray, features: np.ndarray, least_weight: float
) -> np.ndarray:
    left = histograms.cumsum(axis=2)
    total = left[:, :1, -1:]
    nodes = np.arange(len(left))
    right = total - left
    with np.errstate(all="ignore"):
        gains = (
            left.real
            * right.real
            / total.real
            * (left.imag / left.real - right.imag / right.real) ** 2
        )
        exceeds_noise = gains > NEGLIGIBLE_GAIN * total.imag**2 / total.real
    gains = np.where(
        exceeds_noise & (np.minimum(left.real, right.real) >= least_weight), gains, 0
    )
    best = nodes, *np.divmod(
        gains.reshape(len(nodes), -1).argmax(axis=1), gains.shape[2]
    )
    return np.rec.fromarrays(
        [features[best[:2]], best[2], gains[best], total.ravel(), left[best]],
        SPLIT_DTYPE,
    )


def grown(tree: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return a copy of the tree with the result of ``find_best_splits`` applied to its frontier (deepest level)."""
    tree, nodes, is_split = tree.copy(), get_frontier_nodes(tree), splits["gain"] > 0
    for field in ("feature", "bin", "gain", "total"):
        tree[field][nodes] = splits[field]
    tree["low"][nodes[is_split]] = len(tree) + 2 * np.arange(is_split.sum())
    children = init_tree().repeat(2 * is_split.sum())
    children["total"] = np.column_stack(
        [splits["below"], splits["total"] - splits["below"]]
    )[is_split].ravel()
    return np.concatenate([tree, children])


def bootstrap_histograms(
    blocks: Iterable[Block],
    trees: dict[int, np.ndarray],
    candidates: dict[int, np.ndarray],
    n_bins: int,
    seed: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute each forest tree's frontier histograms over its candidate features, keyed by tree number."""
    poisson_table = _poisson_lookup_table()
    sums = {
        number: np.zeros((features.shape[1], len(features), n_bins), complex)
        for number, features in candidates.items()
    }
    for block in blocks:
        for number, tree in trees.items():
            sample = _sample_frontier_rows(
                tree,
                block,
                poisson_table.take(compute_bootstrap_draws(block, seed, number)),
            )
            _accumulate_histograms(sums[number], candidates[number], *sample)
    return ((number, histograms.swapaxes(0, 1)) for number, histograms in sums.items())


def grow_remaining_levels(
    blocks: Sequence[Block],
    tree: np.ndarray,
    number: int,
    max_levels: int,
    count: int,
    min_leaf: float,
    n_bins: int,
    seed: int,
) -> np.ndarray:
    """Grow a forest tree by up to ``max_levels`` levels, carrying row-to-node assignments between levels."""
    poisson_table = _poisson_lookup_table()
    width = blocks[0]["bins"].shape[1]
    samples = [
        _sample_frontier_rows(
            tree,
            block,
            poisson_table.take(compute_bootstrap_draws(block, seed, number)),
        )
        for block in blocks
    ]
    for remaining_levels in reversed(range(max_levels)):
        candidates = tried_features(
            get_frontier_nodes(tree), width, count, seed, number
        )
        sums = np.zeros((count, len(candidates), n_bins), complex)
        for sample in samples:
            _accumulate_histograms(sums, candidates, *sample)
        splits = find_best_splits(sums.swapaxes(0, 1), candidates, min_leaf)
        tree = grown(tree, splits)
        if not remaining_levels or not splits["gain"].any():
            break
        samples = [_apply_splits(splits, *sample) for sample in samples]
    return tree


def _poisson_lookup_table() -> np.ndarray:
    """Build the lookup table that maps a uniform draw to a Poisson(1) bootstrap weight."""
    probabilities = np.exp(-1) / np.cumprod([1, *range(1, 12)])
    upper_bounds = np.floor(probabilities.cumsum() * DRAW_RANGE + 0.5).astype(int)
    return np.arange(len(upper_bounds), dtype=np.uint8).repeat(
        np.diff(upper_bounds, prepend=0)
    )


def _sample_frontier_rows(
    tree: np.ndarray, block: Block, weights: np.ndarray
) -> Sequence[np.ndarray]:
    """Return the block's bins and the indices, node offsets and values of the sampled rows that reach the frontier."""
    rows, node_offsets = _route_to_frontier(
        tree, block["bins"], np.flatnonzero(weights > 0)
    )
    values = weights.take(rows).astype(complex)
    values.imag = values.real * block["label"].take(rows)
    return block["bins"], rows, node_offsets, values


def _accumulate_histograms(
    sums: np.ndarray,
    candidates: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    node_offsets: np.ndarray,
    values: np.ndarray,
) -> None:
    starts = node_offsets * sums.shape[2]
    for column, histogram in zip(
        _gather_candidate_bins(bins, candidates, rows, node_offsets), sums
    ):
        np.add.at(histogram.reshape(-1), starts + column, values)


def _apply_splits(
    splits: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    node_offsets: np.ndarray,
    values: np.ndarray,
) -> Sequence[np.ndarray]:
    """Advance a sample from ``_sample_frontier_rows`` to the next level, dropping rows whose node was not split."""
    is_split = splits["gain"] > 0
    if not is_split.all():
        is_active = is_split.take(node_offsets)
        rows = rows[is_active]
        node_offsets = node_offsets[is_active]
        values = values[is_active]
    flat_indices = rows + (splits["feature"].astype(np.intp) * len(bins)).take(
        node_offsets
    )
    goes_right = bins.ravel("F").take(flat_indices) > splits["bin"].take(node_offsets)
    return (
        bins,
        rows,
        (2 * is_split.cumsum() - 2).take(node_offsets) + goes_right,
        values,
    )


def _gather_candidate_bins(
    bins: np.ndarray, candidates: np.ndarray, rows: np.ndarray, node_offsets: np.ndarray
) -> np.ndarray:
    """Gather each row's bins for its node's candidate features into an array of shape (candidates per node, rows)."""
    flat_bins = bins.ravel("F")
    column_starts = np.ascontiguousarray(candidates.T) * len(bins)
    gathered = np.empty((len(column_starts), len(rows)), np.uint8)
    for chunk in (
        slice(start, start + GATHER_CHUNK_ROWS)
        for start in range(0, len(rows), GATHER_CHUNK_ROWS)
    ):
        flat_indices = column_starts.take(node_offsets[chunk], axis=1)
        flat_indices += rows[chunk]
        gathered[:, chunk] = flat_bins.take(flat_indices)
    return gathered


def _route_to_frontier(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> Sequence[np.ndarray]:
    """Return the rows that reach the frontier and the offset of each row's node within that level."""
    level_bounds = list(_iter_level_bounds(tree))
    (start, end), (frontier_start, _) = (
        level_bounds[:COMPARED_LEVELS][-1],
        level_bounds[-1],
    )
    truncated_tree = tree[:end].copy()
    truncated_tree["low"][start:] = LEAF
    nodes = leaves_of(truncated_tree, bins).take(rows).astype(np.intp)
    if (truncated_tree["low"][:start] == LEAF).any():
        rows = rows[nodes >= start]
        nodes = nodes[nodes >= start]
    flat_bins = bins.ravel("F")
    column_starts = tree["feature"].astype(np.intp) * len(bins)
    left_children = tree["low"].astype(np.intp)
    split_bins = tree["bin"].copy()
    while len(rows) and nodes[0] < frontier_start:
        left_nodes = left_children.take(nodes)
        nodes = left_nodes + (
            flat_bins.take(rows + column_starts.take(nodes)) > split_bins.take(nodes)
        )
        if left_nodes.min() == LEAF:
            rows = rows[left_nodes != LEAF]
            nodes = nodes[left_nodes != LEAF]
    return rows, nodes - frontier_start


def leaves_of(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in a small tree, where whole-column comparisons beat per-row traversal."""
    leaves = list(np.arange(len(tree), dtype=np.min_scalar_type(len(tree))))
    for node, (feature, split_bin, left_child, *_) in reversed(
        list(enumerate(tree.tolist()))
    ):
        if left_child != LEAF:
            right, left = leaves.pop(), leaves.pop()
            leaves[node] = left ^ (bins[:, feature] > split_bin).view(np.uint8) * (
                left ^ right
            )
    return np.broadcast_to(leaves[0], len(bins))


def route_to_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in a tree of any size."""
    is_leaf = tree["low"] == LEAF
    rows = np.arange(len(bins))
    nodes = np.zeros(len(bins), np.intp)
    # Leaves point to themselves: no uint8 bin exceeds 255, so rows stay in a leaf once they reach it.
    left_children = np.where(is_leaf, np.arange(len(tree)), tree["low"])
    split_bins = np.where(is_leaf, 255, tree["bin"])
    flat_bins = bins.ravel("F")
    column_starts = tree["feature"].astype(np.intp) * len(bins)
    for _ in list(_iter_level_bounds(tree))[1:]:
        nodes = left_children.take(nodes) + (
            flat_bins.take(rows + column_starts.take(nodes)) > split_bins.take(nodes)
        )
    return nodes


def full_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    node_offsets: np.ndarray,
    values: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Compute the histograms of all features, adding each row's value to the node given by ``node_offsets``.

    When rows outnumber cells, features are paired into joint histograms, which halves the number of additions.
    """
    columns = bins.T
    sums = np.zeros((bins.shape[1], n_nodes, n_bins), complex)
    n_paired = (
        len(columns) // 2 * 2
        if n_nodes * n_bins**2 <= min(len(rows) // 2, 2**16)
        else 0
    )
    starts = (node_offsets * n_bins**2).astype(np.uint16)
    for feature in range(0, n_paired, 2):
        joint = np.zeros((n_nodes, n_bins, n_bins), complex)
        joint_bins = (columns[feature] * np.uint16(n_bins) + columns[feature + 1]).take(
            rows
        )
        np.add.at(joint.reshape(-1), starts + joint_bins, values)
        sums[feature], sums[feature + 1] = joint.sum(axis=2), joint.sum(axis=1)
    starts = node_offsets * n_bins
    for column, histogram in zip(columns[n_paired:], sums[n_paired:]):
        np.add.at(histogram.reshape(-1), starts + column.take(rows), values)
    return sums.swapaxes(0, 1)


def with_pairs(n_bins: int, block: Block) -> Block:
    """Return the block with its bins also packed as ``pairs`` for faster summing, unless ``n_bins`` is too large."""
    if PAIRS_PER_WORD * n_bins**2 > 2**16:
        return block
    columns = block["bins"].T
    joint_bins = np.zeros(
        (
            math.ceil(len(columns) / (2 * PAIRS_PER_WORD)),
            columns.shape[1],
            PAIRS_PER_WORD,
        ),
        np.uint16,
    )
    for feature, column in enumerate(columns):
        word, lane = divmod(feature // 2, PAIRS_PER_WORD)
        joint_bins[word, :, lane] += column * np.uint16(1 if feature % 2 else n_bins)
    return {**block, "pairs": joint_bins.view(np.uint64)[:, :, 0]}


def block_histograms(
    block: Block,
    rows: np.ndarray,
    node_offsets: np.ndarray,
    values: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Compute a block's ``full_histograms``, using its ``pairs`` if present and there are enough rows per cell.

    Both code paths sum in the same order, because floating-point rounding breaks ties between splits.
    """
    n_cells = n_nodes * n_bins**2
    width = block["bins"].shape[1]
    if "pairs" not in block or n_cells > min(len(rows) // 2, 2**16 // PAIRS_PER_WORD):
        return full_histograms(
            block["bins"], rows, node_offsets, values, n_nodes, n_bins
        )
    joint = np.zeros((len(block["pairs"]), PAIRS_PER_WORD * n_cells), complex)
    base_indices = np.add.outer(
        np.arange(n_nodes) * n_bins**2, np.arange(PAIRS_PER_WORD) * n_cells
    )
    base_indices = base_indices.astype(np.uint16).view(np.uint64).ravel()
    for chunk in (
        slice(start, start + SUM_CHUNK_ROWS)
        for start in range(0, len(rows), SUM_CHUNK_ROWS)
    ):
        chunk_rows = rows[chunk]
        starts = base_indices.take(node_offsets[chunk])
        repeated_values = values[chunk].repeat(PAIRS_PER_WORD)
        for words, histogram in zip(block["pairs"], joint):
            np.add.at(
                histogram,
                (words.take(chunk_rows) + starts).view(np.uint16).astype(np.intp),
                repeated_values,
            )
    joint = joint.reshape(-1, n_nodes, n_bins, n_bins)
    sums = np.stack([joint.sum(axis=3), joint.sum(axis=2)], axis=1).reshape(
        -1, n_nodes, n_bins
    )[:width]
    if width % 2:
        sums[-1] = 0
        np.add.at(
            sums[-1].reshape(-1),
            node_offsets * n_bins + block["bins"][:, -1].take(rows),
            values,
        )
    return sums.swapaxes(0, 1)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
