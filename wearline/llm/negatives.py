"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

Scores are inner products of quantized vectors, and the search is exact. Over a segment of ``n`` components the inner
product lies within ``n * (mean * mean' +/- std * std')``, by the Cauchy-Schwarz inequality. The index stores the mean
and standard deviation of progressively shorter segments of every vector. Candidates are pruned with these bounds,
longest segments first, and scored only if every bound overlaps the score range that can still enter the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.sql import ident, to_aliased_columns
from wearline.llm.batches import annotate, to_list_column, to_contiguous_array
from wearline.llm.tables import stored
from wearline.plans.segments import top_n_per_group

# Squared norms below this limit keep every component within 32 bits and every score within 64.
SCORE_LIMIT = 1 << 62
# Rows are searched in geometrically growing tiles; each tile's results raise the pruning threshold for the next.
FIRST_TILE = 64
TILE_GROWTH = 2
LARGEST_TILE = 1024
# Anchors compared with a tile per batch, and components multiplied per batch. Both are sized for the CPU cache.
ANCHORS_AT_ONCE, SCORED_AT_ONCE = 128, 1 << 16
MATCH_COLUMNS = ("anchor_id", "band", "id", "score")


def summarize(vectors: pa.Array, segment_length: int) -> pa.Array:
    """Return each vector's interleaved segment means and standard deviations. The last segment is zero-padded."""
    sizes = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    segment_counts = -(-sizes // segment_length)
    segment_offsets = np.cumsum(segment_counts) - segment_counts
    segments = np.zeros((segment_counts.sum(), segment_length))
    shifts = np.repeat(
        segment_offsets * segment_length - (np.cumsum(sizes) - sizes), sizes
    )
    segments.reshape(-1)[np.arange(len(shifts)) + shifts] = vectors.flatten().to_numpy()
    return to_list_column(
        np.column_stack([segments.mean(1), segments.std(1)]).astype(np.float32).ravel(),
        2 * segment_offsets,
    )


def _to_padded_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert a list column to a matrix, padding or truncating each list to ``width``."""
    lists = to_contiguous_array(column)
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy()
    indices = offsets[:-1, None] + np.arange(width, dtype=offsets.dtype)
    present = indices < offsets[1:, None]
    matrix = np.full(indices.shape, fill_value, values.dtype)
    matrix[present] = values[indices[present]]
    return matrix


@dataclass(frozen=True)
class Block:
    """A task's index rows. ``means`` and ``deviations`` map each segment length, longest first, to a matrix."""

    vectors: np.ndarray
    means: dict[int, np.ndarray]
    deviations: dict[int, np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, lengths: Sequence[int], width: int) -> Block:
        """Build a block truncated to ``width`` components, for comparison with blocks that are zero beyond that."""
        means, deviations = {}, {}
        for length in lengths:
            summary = _to_padded_matrix(
                rows[f"summary_{length}"], 2 * math.ceil(width / length)
            )
            # An extra deviation term widens the bounds to cover float32 rounding error in the summaries and sums.
            relative_error = (summary.shape[1] + 8) * np.finfo(np.float32).eps
            margin = math.sqrt(relative_error) * np.linalg.norm(summary, axis=1)
            means[length], deviations[length] = summary[:, ::2].copy(), np.column_stack(
                [summary[:, 1::2], margin]
            )
        return cls(_to_padded_matrix(rows["vector"], width), means, deviations)

    def bounds(
        self,
        row_indices: np.ndarray,
        anchor_block: Block,
        anchor_indices: np.ndarray,
        length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds of each (anchor, row) pair at one segment length."""
        center = (
            length
            * anchor_block.means[length][anchor_indices]
            @ self.means[length][row_indices].T
        )
        radius = (
            length
            * anchor_block.deviations[length][anchor_indices]
            @ self.deviations[length][row_indices].T
        )
        return center - radius, center + radius

    def sift(
        self,
        row_indices: np.ndarray,
        anchor_block: Block,
        anchor_indices: np.ndarray,
        mask: np.ndarray,
        score_ranges: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``mask`` positions of pairs whose bounds overlap their anchor's range at every segment length.

        Shorter segments are compared only for the anchors and rows that still have a candidate pair.
        """
        anchor_pos = np.arange(len(anchor_indices))
        row_pos = np.arange(len(row_indices))
        score_ranges = score_ranges.astype(np.float32)
        for length in self.means:
            active_anchors = mask.any(axis=1)
            active_rows = mask.any(axis=0)
            if not (active_anchors.all() and active_rows.all()):
                anchor_pos = anchor_pos[active_anchors]
                row_pos = row_pos[active_rows]
                mask = mask[active_anchors].compress(active_rows, axis=1)
            lower, upper = self.bounds(
                row_indices[row_pos], anchor_block, anchor_indices[anchor_pos], length
            )
            mask = (
                mask
                & (upper >= score_ranges[anchor_pos, :1])
                & (lower <= score_ranges[anchor_pos, 1:])
            )
        rows, columns = np.unravel_index(np.flatnonzero(mask), mask.shape)
        return anchor_pos[rows], row_pos[columns]

    def scores(
        self, row_indices: np.ndarray, anchor_block: Block, anchor_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the exact inner product of each row with its paired anchor."""
        result = np.empty(len(row_indices), np.int64)
        batch_size = 1 + SCORED_AT_ONCE // (self.vectors.shape[1] + 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(row_indices), batch_size)
        ):
            operands = self.vectors.take(
                row_indices[batch], axis=0
            ), anchor_block.vectors.take(anchor_indices[batch], axis=0)
            result[batch] = np.einsum("ij,ij->i", *operands, dtype=np.int64)
        return result


class BandedTopK:
    """Tracks the top ``count`` rows in each score band of a batch of anchors. Ties go to the earlier row.

    A slot is an index into the flattened anchor-by-band matrix. ``_bars`` holds each slot's minimum qualifying score.
    """

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, count: int) -> None:
        self._bars = floors.copy()
        self._ceilings = ceilings
        self._count = count
        self.slots = self.places = self.scores = np.empty(0, np.int64)

    def wanted(self) -> np.ndarray:
        """Return, for each anchor, the minimum and maximum score that can still enter the top k."""
        is_open = self._bars <= self._ceilings
        min_scores = self._bars.min(axis=1, where=is_open, initial=SCORE_LIMIT)
        return np.column_stack(
            [
                min_scores,
                self._ceilings.max(axis=1, where=is_open, initial=-SCORE_LIMIT),
            ]
        )

    def offer(
        self, anchor_indices: np.ndarray, row_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into the top k. Their rows must come after all previously offered rows."""
        meets_threshold = scores >= self.wanted()[:, 0][anchor_indices]
        anchor_indices = anchor_indices[meets_threshold]
        row_indices = row_indices[meets_threshold]
        scores = scores[meets_threshold, None]
        pairs, bands = np.nonzero(
            (self._bars[anchor_indices] <= scores)
            & (scores <= self._ceilings[anchor_indices])
        )
        slots = np.append(
            self.slots, anchor_indices[pairs] * self._bars.shape[1] + bands
        )
        row_indices = np.append(self.places, row_indices[pairs])
        scores = np.append(self.scores, scores[pairs])
        order = np.lexsort((row_indices, -scores, slots))
        ranks = 1 + np.arange(len(order)) - np.searchsorted(slots[order], slots[order])
        top_k = order[ranks <= self._count]
        kth_best = order[ranks == self._count]
        self.slots, self.places, self.scores = (
            slots[top_k],
            row_indices[top_k],
            scores[top_k],
        )
        self._bars.flat[slots[kth_best]] = scores[kth_best] + 1


def _iter_tiles(num_rows: int) -> Iterator[np.ndarray]:
    start, size = 0, FIRST_TILE
    while start < num_rows:
        yield np.arange(start, min(start + size, num_rows))
        start = start + size
        size = min(TILE_GROWTH * size, LARGEST_TILE)


def _search_cell(
    rows: pa.Table,
    anchors: pa.Table,
    lengths: Sequence[int],
    same_label: bool,
    count: int,
) -> pa.Table:
    """Return ``MATCH_COLUMNS`` for the top ``count`` rows of one shard, per anchor and score band."""
    matches = [np.empty((len(MATCH_COLUMNS), 0), np.int64)]
    if len(rows) and len(anchors):
        rows = rows.sort_by("id")
        width = min(map(_max_list_length, (rows["vector"], anchors["vector"])))
        num_bands = _max_list_length(anchors["floors"])
        row_block = Block.of(rows, lengths, width)
        anchor_block = Block.of(anchors, lengths, width)
        ids = rows["id"].to_numpy()
        anchor_ids = anchors["id"].to_numpy()
        labels = to_contiguous_array(rows["label"]).dictionary_encode()
        codes = labels.indices.to_numpy()
        anchor_codes = (
            pc.index_in(anchors["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        # Anchors with fewer bands are padded with empty bands that no score can match.
        floors = _to_padded_matrix(anchors["floors"], num_bands, SCORE_LIMIT)
        ceilings = _to_padded_matrix(anchors["ceilings"], num_bands)
        for batch in np.array_split(
            np.argsort(anchor_codes), math.ceil(len(anchors) / ANCHORS_AT_ONCE)
        ):
            top_k = BandedTopK(floors[batch], ceilings[batch], count)
            for tile in _iter_tiles(len(rows)):
                eligible = (
                    (anchor_codes[batch, None] == codes[tile]) == same_label
                ) & (anchor_ids[batch, None] != ids[tile])
                anchor_pos, row_pos = row_block.sift(
                    tile, anchor_block, batch, eligible, top_k.wanted()
                )
                top_k.offer(
                    anchor_pos,
                    tile[row_pos],
                    row_block.scores(tile[row_pos], anchor_block, batch[anchor_pos]),
                )
            match_anchor_pos, band = np.divmod(top_k.slots, num_bands)
            matches.append(
                np.stack(
                    [
                        anchor_ids[batch[match_anchor_pos]],
                        band,
                        ids[top_k.places],
                        top_k.scores,
                    ]
                )
            )
    return pa.table(dict(zip(MATCH_COLUMNS, np.concatenate(matches, axis=1))))


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py()


@dataclass(frozen=True)
class SegmentIndex:
    """Materialized ``rows`` with ``id``, ``label``, the quantized ``vector``, and one summary per segment length."""

    rows: DataFrame
    lengths: tuple[int, ...]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        label: str = "label",
        scale: int = 256,
        lengths: Sequence[int] = (32, 8, 2),
    ) -> SegmentIndex:
        """Quantize each component ``x`` to ``floor(scale * x)`` and summarize segments of each of the ``lengths``.

        Rows with a null key, label or vector, or a null or non-finite component, are dropped. Rows are deduplicated by
        key, keeping the smallest (label, vector). Vectors may differ in length or be empty; missing components are
        treated as 0. A vector whose scores would overflow 64 bits raises an error. Other columns are ignored, and an
        empty input produces an empty index.
        """
        if (
            not lengths
            or min(lengths) < 1
            or any(
                longer <= shorter or longer % shorter
                for longer, shorter in pairwise(lengths)
            )
        ):
            raise ValueError(
                "Each segment length must be a proper divisor of the one before."
            )

        def quantize_and_summarize(values: pa.Array) -> list[pa.Array]:
            sizes = pc.list_value_length(values).to_numpy()
            components = np.floor(scale * values.flatten().to_numpy())
            if (
                np.bincount(np.repeat(np.arange(len(sizes)), sizes), components**2)
                >= SCORE_LIMIT
            ).any():
                raise OverflowError(
                    f"At a scale of {scale}, the scores of some vectors do not fit 64 bits."
                )
            quantized = to_list_column(
                components.astype(np.int32), np.cumsum(sizes) - sizes
            )
            return [quantized, *(summarize(quantized, length) for length in lengths)]

        input_df = vectors.select(
            *to_aliased_columns(
                id=f"BIGINT({ident(key)})",
                label=ident(label),
                vector=f"CAST({ident(vector)} AS array<double>)",
            )
        )
        valid_df = input_df.dropna().filter(
            "forall(vector, x -> coalesce(abs(x) < DOUBLE('inf'), false))"
        )
        deduplicated_df = valid_df.groupBy("id").agg(
            *to_aliased_columns(row="min(struct(label, vector))")
        )
        rows_df = deduplicated_df.selectExpr(
            "id", "STRING(row.label) AS label", "row.vector"
        )
        added_schema = ", ".join(
            [
                "vector array<int>",
                *(f"summary_{length} array<float>" for length in lengths),
            ]
        )
        return cls(
            stored(
                annotate(rows_df, "vector", added_schema, quantize_and_summarize),
                "summaries",
            ),
            tuple(lengths),
        )

    def hard_negatives(
        self,
        anchor_keys: DataFrame,
        positives: int = 5,
        negatives: int = 5,
        lowest_percent: int = 80,
        highest_percent: int = 100,
        task_components: int = 1 << 21,
    ) -> DataFrame:
        """Find positives and their hard negatives for each indexed key in the single-column ``anchor_keys``.

        An anchor's positives are the top-scoring other rows with its label. A positive's negatives are the top rows of
        other labels that score between the two percentages of its score, inclusive; the upper limit excludes rows that
        are probably mislabelled. Ties go to the smaller key. If fewer rows qualify than requested, all are returned.

        Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``, ``positive_score``,
        ``negative_score`` and ``positive_rank``. Every block of anchors is compared with every shard of rows. Both are
        hash-partitioned by key into about ``task_components`` values each, so frequent labels or vectors cause no skew
        and nothing is broadcast.
        """

        def build_thresholds_sql(percent: int, round_func: str) -> str:
            threshold_sql = (
                f"{round_func}(CAST(one.score AS decimal(19)) * {percent:d} / 100)"
            )
            return f"transform(best, one -> BIGINT(greatest(least({threshold_sql}, {SCORE_LIMIT}), -{SCORE_LIMIT})))"

        anchors_df = stored(
            self.rows.join(anchor_keys.toDF("id"), "id", "left_semi"), "anchors"
        )
        grid = _count_shards(anchors_df, task_components), _count_shards(
            self.rows, task_components
        )
        unbounded_anchors_df = anchors_df.select(
            "*",
            *to_aliased_columns(
                floors=f"array(-{SCORE_LIMIT}L)", ceilings=f"array({SCORE_LIMIT}L)"
            ),
        )
        top_positives = self._search(
            unbounded_anchors_df, grid, True, positives
        ).groupBy("anchor_id")
        top_positives = stored(
            top_positives.agg(
                *to_aliased_columns(
                    best="sort_array(collect_list(struct(rank, id, score)))"
                )
            ),
            "positives",
        )

        band_columns = to_aliased_columns(
            id="anchor_id",
            floors=build_thresholds_sql(lowest_percent, "ceil"),
            ceilings=build_thresholds_sql(highest_percent, "floor"),
        )
        negatives_df = self._search(
            anchors_df.join(top_positives.select(*band_columns), "id"),
            grid,
            False,
            negatives,
        )
        return negatives_df.join(top_positives, "anchor_id").selectExpr(
            "anchor_id",
            "best[band].id AS positive_id",
            "rank",
            "id AS negative_id",
            "best[band].score AS positive_score",
            "score AS negative_score",
            "best[band].rank AS positive_rank",
        )

    def _search(
        self, anchors_df: DataFrame, grid: tuple[int, int], same_label: bool, count: int
    ) -> DataFrame:
        """Return ``MATCH_COLUMNS`` and ``rank`` of the top rows per anchor and band (``floors`` to ``ceilings``)."""
        (num_blocks, num_shards), lengths = grid, self.lengths
        num_shards = max(
            num_shards,
            math.ceil(
                anchors_df.sparkSession.sparkContext.defaultParallelism / num_blocks
            ),
        )

        def replicate_to_cells(df: DataFrame, cells_sql: str) -> DataFrame:
            # Fix the partition count: Spark would coalesce cells by byte size, a poor proxy for their compute cost.
            return df.selectExpr(f"explode({cells_sql}) AS cell", "*").repartition(
                2 * num_blocks * num_shards, "cell"
            )

        shard_sql = f"pmod(xxhash64(id), {num_shards})"
        block_offset_sql = f"pmod(xxhash64(id), {num_blocks}) * {num_shards}"
        row_cells_df = replicate_to_cells(
            self.rows,
            f"sequence({shard_sql}, {num_blocks * num_shards - 1}L, {num_shards}L)",
        )
        anchor_cells_df = replicate_to_cells(
            anchors_df,
            f"sequence({block_offset_sql}, {block_offset_sql} + {num_shards - 1})",
        )
        matches_df = (
            row_cells_df.groupBy("cell")
            .cogroup(anchor_cells_df.toDF(*anchor_cells_df.columns).groupBy("cell"))
            .applyInArrow(
                lambda rows, anchors: _search_cell(
                    rows, anchors, lengths, same_label, count
                ),
                ", ".join(f"{name} long" for name in MATCH_COLUMNS),
            )
        )
        return top_n_per_group(
            matches_df, ["anchor_id", "band"], "score DESC, id", count, "rank"
        )


def _count_shards(df: DataFrame, components_per_shard: int) -> int:
    """Return the number of shards needed for about ``components_per_shard`` vector components each."""
    return math.ceil(
        (df.select(F.sum(F.size("vector") + 1)).first()[0] or 1) / components_per_shard
    )
