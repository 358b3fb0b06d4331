"""Toxicity scoring by positive-unlabelled (PU) learning, which needs confirmed toxic examples but no clean ones.

The loss on clean text cannot be measured directly. It is estimated as the loss on unlabelled text minus the
contribution of its toxic fraction. The estimate is kept non-negative, since a flexible model would overfit by driving
it below zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

A single classifier is trained on all rows, with gradients aggregated by Spark; see ``descent``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.functions.sql import ident, to_aliased_columns
from wearline.llm.batches import (
    SLICE_SIZE,
    TokenizedTexts,
    annotate,
    from_byte_buffer,
    limit_arrow_batch_size,
    to_python_bytes,
    to_byte_buffer,
    find_run_starts,
    slices,
)
from wearline.llm.bloom import split_by_ids
from wearline.llm.descent import Adam, aggregate_vector
from wearline.llm.tables import stored

PUNCTUATION = string.punctuation + "¡¿«»“”‘’…"
# A feature is a word or a word prefix (stem), so that inflected forms share weights. Stems end in a dash.
STEM_LENGTHS = (4, 5, 6)
# Features are hashed into this many buckets, which bounds the model size regardless of the vocabulary size.
NUM_HASH_BUCKETS = 1 << 24
# L1 regularization strength: the risk added per unit of weight.
L1_PENALTY = 2e-5
# A block is the sparse feature matrix of a batch of texts. It holds their occurrence counts and chunk offsets; then the
# column, value and offsets of each run of equal entries; and in ``rows`` the chunk index of every entry.
_BLOCK_TYPES = {
    "copies": np.float64,
    "texts": np.int32,
    "columns": np.int32,
    "values": np.float16,
    "runs": np.int32,
}
_BLOCK_SCHEMA = pa.schema(
    {"is_positive": pa.bool_(), **dict.fromkeys(["rows", *_BLOCK_TYPES], pa.binary())}
)


def count_hashed_features(
    texts: pa.Array, features: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed features in each text, restricted to ``features`` if given.

    Return the features, followed by the text index, feature index and count of every non-zero entry.
    """
    words = TokenizedTexts.of(texts)
    tokens = pc.utf8_trim(pc.utf8_lower(words.distinct.cast(pa.string())), PUNCTUATION)
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(tokens, 0, length), "-", "")
        for length in STEM_LENGTHS
    ]
    length_masks = [
        pc.greater_equal(pc.utf8_length(tokens), length)
        for length in (1, *STEM_LENGTHS)
    ]
    terms = pa.concat_arrays(
        [
            pc.if_else(mask, term, None)
            for mask, term in zip(length_masks, [tokens, *stems])
        ]
    )
    encoded = terms.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_bytes(encoded.dictionary)), np.uint64
    )
    buckets = pa.array((hashes % NUM_HASH_BUCKETS).astype(np.int32))
    features = buckets.unique() if features is None else features
    pair_arrays = []
    for lookup in (
        pc.index_in(buckets, features)
        .take(encoded.indices)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(length_masks), -1)
    ):
        columns = lookup[words.codes]
        pair_arrays.append(
            words.owners[columns >= 0].astype(np.int64) << 32 | columns[columns >= 0]
        )
    pairs = np.sort(np.concatenate(pair_arrays))
    starts = find_run_starts(pairs)
    return (
        features,
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _build_feature_matrix(
    texts: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix of log-scaled feature counts, followed by negated length and bias columns."""
    _, rows, columns, counts = count_hashed_features(texts, features)
    text_indices = np.arange(len(texts))
    lengths = pc.binary_length(texts).to_numpy()
    log_counts = np.log2(1 + counts)
    length_penalties = -np.log1p(lengths / 1000)
    values = np.concatenate([log_counts, length_penalties, -np.ones(len(texts))])
    rows = np.concatenate([rows, text_indices, text_indices])
    columns = np.concatenate(
        [
            columns,
            np.full(len(texts), len(features)),
            np.full(len(texts), len(features) + 1),
        ]
    )
    return rows, columns, values


def _chunk_texts(texts: pa.Array, chunk_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split texts at whitespace into evenly sized chunks of up to about ``chunk_bytes``.

    Return the chunks and the index of each text's first chunk.
    """
    data, bounds = to_byte_buffer(texts)
    chunk_counts = np.diff(bounds) // chunk_bytes + 1
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    text_ids = np.repeat(np.arange(len(texts)), chunk_counts)
    offsets = (
        np.diff(bounds)[text_ids]
        * (np.arange(len(text_ids)) - first_chunks[text_ids])
        // chunk_counts[text_ids]
    )
    spaces = np.append(np.flatnonzero(data <= 0x20), len(data))
    splits = np.minimum(
        spaces[np.searchsorted(spaces, bounds[text_ids] + offsets)],
        bounds[text_ids + 1],
    )
    return (
        from_byte_buffer(
            data, np.append(np.where(offsets, splits, bounds[text_ids]), len(data))
        ).cast(pa.string()),
        first_chunks,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def encode_block(
    texts: pa.Array, copies: np.ndarray, features: pa.Array, chunk_bytes: int
) -> dict[str, bytes]:
    chunks, first_chunks = _chunk_texts(texts, chunk_bytes)
    rows, columns, values = _build_feature_matrix(chunks, features)
    # Pack column, value and row into one integer, which sorts much faster than three separate keys.
    entries = np.sort(
        (columns << 16 | values.astype(np.float16).view(np.uint16)) << 22 | rows
    )
    runs = find_run_starts(entries >> 22)
    rows = (entries & (1 << 22) - 1).astype(np.min_scalar_type(len(chunks)))
    columns = entries[runs] >> 38
    values = (entries[runs] >> 22).astype(np.uint16).view(np.float16)
    arrays = zip(
        _BLOCK_TYPES,
        (
            copies,
            np.append(first_chunks, len(chunks)),
            columns,
            values,
            np.append(runs, len(rows)),
        ),
    )
    return {
        "rows": rows.tobytes(),
        **{name: array.astype(_BLOCK_TYPES[name]).tobytes() for name, array in arrays},
    }


def add_scores(weights: np.ndarray, blocks: pa.RecordBatch, sums: np.ndarray) -> None:
    """Accumulate the score gradient, score total and row count into ``sums``, for unlabelled then positive texts."""
    for block in blocks.to_pylist():
        copies, offsets, columns, values, runs = (
            np.frombuffer(block[name], dtype) for name, dtype in _BLOCK_TYPES.items()
        )
        rows = np.frombuffer(block["rows"], np.min_scalar_type(offsets[-1]))
        run_lengths = np.diff(runs)
        terms = values * weights[columns]
        active_rows = rows[np.repeat(terms != 0, run_lengths)]
        margins = np.bincount(
            active_rows, np.repeat(terms, run_lengths * (terms != 0)), offsets[-1]
        )
        top_chunks = np.lexsort(
            (-margins, np.repeat(np.arange(len(copies)), np.diff(offsets)))
        )[offsets[:-1]]
        scores = _sigmoid(margins[top_chunks])
        derivatives = np.zeros(offsets[-1])
        derivatives[top_chunks] = copies * scores * (1 - scores)
        gradient = np.bincount(
            columns,
            values * np.add.reduceat(derivatives.take(rows), runs[:-1]),
            len(weights),
        )
        sums.reshape(2, -1)[int(block["is_positive"])] += np.append(
            gradient, [copies @ scores, copies.sum()]
        )


def risk_gradient(
    unlabelled: np.ndarray, positive: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the risk gradient. Each input array holds a dataset's mean score gradient followed by its mean score.

    A negative estimated loss on clean text indicates overfitting, so the step is used to raise that estimate instead.
    """
    clean_term = unlabelled - prior * positive
    return (clean_term - prior * positive if clean_term[-1] >= 0 else -clean_term)[:-1]


def minimize_risk(
    compute_means: Callable[[np.ndarray], np.ndarray],
    scales: np.ndarray,
    prior: float,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Find sparse, non-negative weights that minimize the non-negative risk under the sigmoid loss.

    ``compute_means`` maps weights to the array arguments of ``risk_gradient``. A weight with a small scale is updated
    more slowly and regularized more strongly.
    """
    weights, optimizer = np.zeros(len(scales)), Adam()
    for step in range(steps):
        gradient = (
            scales * risk_gradient(*compute_means(scales * weights), prior) + L1_PENALTY
        )
        step_size = learning_rate * min(1, 2 * (1 - step / steps))
        weights = np.maximum(
            weights - step_size * optimizer.direction(gradient, L1_PENALTY), 0
        )
    return scales * weights


def _compute_feature_scales(
    positive_freq: np.ndarray,
    unlabelled_freq: np.ndarray,
    n_positive: int,
    n_unlabelled: int,
) -> np.ndarray:
    """Compute a scale above 0 for each feature from its document frequency in the positive and unlabelled texts.

    The scale approaches 1 for a feature that remains much more frequent in positives after adjusting both counts for
    sampling error. Other features need more evidence to gain weight, or the model would memorize each positive's rare
    words.
    """
    lift = (
        (positive_freq - np.sqrt(positive_freq))
        / max(n_positive, 1)
        / (unlabelled_freq + np.sqrt(unlabelled_freq) + 1)
        * n_unlabelled
    )
    return (lift**2 + 0.01) / (lift**2 + 9)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with a non-zero weight per hashed feature in ``cues``, then the length and bias weights.

    In both training and scoring, a text is represented by its highest-scoring chunk of about ``stretch_bytes``.
    Without chunking, incidental feature matches in a long text would accumulate into a false positive.
    """

    cues: tuple[int, ...]
    weights: np.ndarray
    stretch_bytes: int


def fit_toxicity(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    text_col: str = "text",
    chunk_bytes: int = 8000,
    steps: int = 48,
    learning_rate: float = 0.25,
) -> ToxicityModel:
    """Fit a model on confirmed toxic texts and unlabelled texts, of which a fraction ``prior`` is assumed toxic.

    Every step reads all rows of both inputs, so the model does not depend on row order or partitioning. Null texts are
    treated as empty. Duplicate rows count once in the feature scales, but every occurrence counts in the risk, as it
    does in ``prior``. If either input is empty, the model scores every text at the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share from 0 to 1, not {prior}.")
    dfs, row_counts, distinct_counts = zip(
        *(_deduplicate_texts(df, text_col) for df in (unlabelled_df, positive_df))
    )
    if not all(row_counts):
        return ToxicityModel(
            (),
            np.array([0, math.log((1 - prior + 1e-9) / (prior + 1e-9))]),
            chunk_bytes,
        )
    flagged_dfs = (
        df.withColumn("is_positive", lit(is_positive))
        for df, is_positive in zip(dfs, (False, True))
    )
    examples_df = limit_arrow_batch_size(DataFrame.union(*flagged_dfs))
    buckets, scales = _select_candidate_features(
        examples_df, prior, row_counts[1], distinct_counts
    )
    features = pa.array(buckets, pa.int32())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 * SLICE_SIZE):
            for is_positive in batch["is_positive"].unique().to_pylist():
                subset = batch.filter(pc.equal(batch["is_positive"], is_positive))
                block = encode_block(
                    subset["text"], subset["copies"].to_numpy(), features, chunk_bytes
                )
                yield pa.RecordBatch.from_pylist(
                    [block | {"is_positive": is_positive}], _BLOCK_SCHEMA
                )

    blocks_df = stored(
        examples_df.mapInArrow(encode_batches, from_arrow_schema(_BLOCK_SCHEMA)),
        "examples",
    )
    # A step is so cheap per row that running more tasks than cores would mostly add task startup overhead.
    blocks_df = blocks_df.coalesce(
        examples_df.sparkSession.sparkContext.defaultParallelism
    )

    def compute_means(weights: np.ndarray) -> np.ndarray:
        sums = aggregate_vector(
            blocks_df, 2 * (len(weights) + 2), partial(add_scores, weights)
        ).reshape(2, -1)
        return sums[:, :-1] / sums[:, -1:]

    weights = minimize_risk(
        compute_means, np.append(scales, [1, 1]), prior, steps, learning_rate
    )
    is_active = weights[:-2] > 0
    return ToxicityModel(
        tuple(buckets[is_active].tolist()),
        weights[np.append(is_active, [True, True])],
        chunk_bytes,
    )


def _deduplicate_texts(df: DataFrame, text_col: str) -> tuple[DataFrame, int, int]:
    """Return the distinct texts with their hash ``id`` and count ``copies``, then the total and distinct row counts.

    Only duplicated texts are shuffled, each once per task.
    """
    texts_df = df.selectExpr(
        f"coalesce(STRING({ident(text_col)}), '') AS text"
    ).withColumn("id", xxhash64("text"))
    counts_df = stored(texts_df.groupBy("id").count(), "copies")
    duplicate_df, unique_df = split_by_ids(texts_df, counts_df.where("count > 1"))
    deduped_df = (
        duplicate_df.groupBy("text", "id")
        .agg(*to_aliased_columns(copies="count(*)"))
        .union(unique_df.selectExpr("text", "id", "1L"))
    )
    return deduped_df, *counts_df.selectExpr("sum(count)", "count(*)").first()


def _select_candidate_features(
    examples_df: DataFrame,
    prior: float,
    positive_row_count: int,
    distinct_counts: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Count the features of all texts, and return the hash buckets and scales of those that can get a non-zero weight.

    The sigmoid's derivative is at most 1/4, which bounds the positives' contribution to a feature's gradient. If that
    bound is below the L1 penalty, the optimal weight is 0 regardless of the other weights. There are at most
    ``NUM_HASH_BUCKETS`` features.
    """
    buckets, positive_freq, value_sums = _aggregate_feature_stats(
        examples_df.where("is_positive")
    )
    max_gradient = prior * value_sums / positive_row_count / 2
    buckets, positive_freq, max_gradient = (
        column[max_gradient > L1_PENALTY]
        for column in (buckets, positive_freq, max_gradient)
    )
    seen_buckets, doc_freq, _ = _aggregate_feature_stats(
        examples_df.where("NOT is_positive"), pa.array(buckets, pa.int32())
    )
    unlabelled_freq = np.zeros(len(buckets))
    unlabelled_freq[np.searchsorted(buckets, seen_buckets)] = doc_freq
    scales = _compute_feature_scales(
        positive_freq, unlabelled_freq, distinct_counts[1], distinct_counts[0]
    )
    return (
        buckets[scales * max_gradient > L1_PENALTY],
        scales[scales * max_gradient > L1_PENALTY],
    )


def _aggregate_feature_stats(
    examples_df: DataFrame, features: pa.Array | None = None
) -> list[np.ndarray]:
    """Return each observed feature's hash bucket, document frequency and sum of values weighted by ``copies``.

    If ``features`` is given, only those features are counted.
    """

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 * SLICE_SIZE):
            buckets, rows, columns, counts = count_hashed_features(
                batch["text"], features
            )
            doc_freq = np.bincount(columns, minlength=len(buckets))
            value_sums = np.bincount(
                columns,
                batch["copies"].to_numpy()[rows] * np.log2(1 + counts),
                len(buckets),
            )
            yield pa.record_batch(
                {"slot": buckets, "texts": doc_freq, "mass": value_sums.astype(float)}
            ).filter(doc_freq > 0)

    stats_df = (
        examples_df.mapInArrow(
            compute_partial_stats, "slot int, texts long, mass double"
        )
        .groupBy("slot")
        .sum("texts", "mass")
    )
    return [column.to_numpy() for column in stats_df.toArrow().sort_by("slot").columns]


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, and a ``predicted`` column that is 1 if the score is at least 0.5, else 0.

    A null text is scored as an empty one, which has no word features. Texts are never truncated, a long text gets its
    highest chunk score, and identical texts get identical scores. The columns in ``keep`` (all by default) are passed
    through, except that any with the same name as an output column is replaced.
    """
    features = pa.array(model.cues, pa.int32())

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, first_chunks = _chunk_texts(texts, model.stretch_bytes)
        rows, columns, values = _build_feature_matrix(chunks, features)
        scores = _sigmoid(
            np.maximum.reduceat(
                np.bincount(rows, values * model.weights[columns]), first_chunks
            )
        )
        return scores, (scores >= 0.5).astype(np.int32)

    return annotate(docs, text_col, "score double, predicted int", score_batch, keep)
