"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, Digital Investigation 3, 2006).

A text is split into chunks wherever a rolling hash hits a trigger value. Boundaries depend only on the last few bytes,
so an edit changes only the chunks it touches. The sequence of chunk hashes forms a signature. Fingerprints have the
format ``block size:signature:signature at twice that block size``, where the block size is the expected chunk length.
Two fingerprints are compared by the edit distance between their signatures at a common block size.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearline.functions.sql import ident
from wearline.llm.batches import (
    annotate,
    from_byte_buffer,
    to_python_bytes,
    to_byte_buffer,
)

WINDOW = 7
# Fibonacci hashing: the odd number nearest to 2**64 / golden ratio mixes any window into the high bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# The block size is 2**level. Boundary levels never exceed HIGHEST_LEVEL.
LOWEST_LEVEL, HIGHEST_LEVEL = 2, 32
HASH_BATCH_SIZE = 1 << 16

# Each chunk is encoded as two Base64 digits. With 4,096 symbols, chance matches in unrelated signatures are negligible.
DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_SIGNATURE = "(?:[A-Za-z0-9+/]{2})*"
_FINGERPRINT = (
    f"^(?P<block>[1-9][0-9]{{0,11}}):(?P<fine>{_SIGNATURE}):(?P<coarse>{_SIGNATURE})$"
)


def _boundary_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the highest level at which each byte starts a chunk: the number of leading zeros in the rolling hash.

    The preceding ``WINDOW`` bytes are hashed as one integer. An overlapping strided view vectorizes this instead of
    sliding the window byte by byte. Positions without a full window inside their own text get level 0.
    """
    levels = np.zeros(len(data) + WINDOW, np.uint8)
    for start in range(0, len(data) - WINDOW, HASH_BATCH_SIZE):
        count = min(HASH_BATCH_SIZE, len(data) - WINDOW - start)
        windows = np.ndarray(count, "<u8", data, start, (1,)) & np.uint64(
            256**WINDOW - 1
        )
        hashes = (windows + 1) * np.uint64(HASH_MULTIPLIER) >> np.uint64(
            64 - HIGHEST_LEVEL
        )
        levels[start + WINDOW :][:count] = (
            HIGHEST_LEVEL - np.frexp(hashes.astype(np.float64))[1]
        )
    levels[offsets[:-1, None] + np.arange(WINDOW)] = 0
    return levels[: len(data)]


def _select_levels(
    levels: np.ndarray, offsets: np.ndarray, max_chunks: int
) -> np.ndarray:
    """Return the lowest level at which each text has at most ``max_chunks`` chunks."""
    selected_levels = np.full(len(offsets) - 1, LOWEST_LEVEL, np.uint8)
    boundaries = np.flatnonzero(levels >= LOWEST_LEVEL)
    while (
        exceeds_limit := np.diff(np.searchsorted(boundaries, offsets)) >= max_chunks
    ).any():
        selected_levels += exceeds_limit
        boundaries = boundaries[levels[boundaries] >= selected_levels.max()]
    return selected_levels


def _compute_signatures(
    data: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    selected_levels: np.ndarray,
) -> pa.Array:
    """Compute each text's signature at its selected level. Adjacent levels use different bits of the chunk hash."""
    chunk_starts = np.union1d(
        np.flatnonzero(levels >= np.repeat(selected_levels, np.diff(offsets))), offsets
    )
    first_chunk_indices = np.searchsorted(chunk_starts, offsets)
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            to_python_bytes(from_byte_buffer(data, chunk_starts)),
        ),
        np.uint64,
    )
    symbols = hashes >> np.repeat(
        12 * (selected_levels % 2), np.diff(first_chunk_indices)
    )
    digits = np.frombuffer(DIGITS.encode(), np.uint8)[
        np.column_stack([symbols >> 6 & 63, symbols & 63]).ravel()
    ]
    return from_byte_buffer(digits, 2 * first_chunk_indices).cast(pa.string())


def compute_fingerprints(texts: pa.Array, max_chunks: int) -> pa.Array:
    """Compute the fingerprint of each text, treating nulls as empty strings."""
    data, offsets = to_byte_buffer(texts)
    levels = _boundary_levels(data, offsets)
    selected_levels = _select_levels(levels, offsets, max_chunks)
    block_sizes = pa.array(1 << selected_levels.astype(np.int64)).cast(pa.string())
    signatures = (
        _compute_signatures(data, offsets, levels, level)
        for level in (selected_levels, selected_levels + 1)
    )
    return pc.binary_join_element_wise(block_sizes, *signatures, ":")


def _pad_signatures(
    signatures: pa.Array, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one signature per column, padded to the longest, and the unpadded lengths."""
    data, offsets = to_byte_buffer(signatures)
    lengths = np.diff(offsets) // 2
    matrix = np.full((len(lengths), lengths.max(initial=0)), pad_value, np.uint16)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = data.view(np.uint16)
    return np.ascontiguousarray(matrix.T), lengths


def _signature_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return 1 minus the insertion/deletion distance of each signature pair, normalized by their combined length.

    The distance counts symbols outside the longest common subsequence (LCS). The LCS table is filled row by row,
    vectorized across all pairs.
    """
    (left_matrix, left_lengths), (right_matrix, right_lengths) = _pad_signatures(
        left, 0
    ), _pad_signatures(right, 1)
    lcs_lengths = np.zeros((len(right_matrix) + 1, len(left)), np.int32)
    for symbols in left_matrix:
        lcs_lengths[1:] = np.maximum.accumulate(
            np.where(right_matrix == symbols, lcs_lengths[:-1] + 1, lcs_lengths[1:])
        )
    total_lengths = left_lengths + right_lengths
    return 1 - (total_lengths - 2 * lcs_lengths[-1]) / np.maximum(total_lengths, 1)


def fingerprint_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return each pair's highest similarity at a common block size, or null unless both are valid fingerprints."""
    parsed = [
        pc.extract_regex(side.cast(pa.string()), _FINGERPRINT).flatten()
        for side in (left, right)
    ]
    left_block, right_block = (
        block.cast(pa.int64()).fill_null(0).to_numpy() for block, *_ in parsed
    )
    max_similarity = np.zeros(len(left))
    for left_shift, left_signatures in enumerate(parsed[0][1:]):
        for right_shift, right_signatures in enumerate(parsed[1][1:]):
            pairs = np.flatnonzero(
                left_block << left_shift == right_block << right_shift
            )
            max_similarity[pairs] = np.maximum(
                max_similarity[pairs],
                _signature_similarity(
                    left_signatures.take(pairs), right_signatures.take(pairs)
                ),
            )
    return pa.array(max_similarity, mask=(left_block == 0) | (right_block == 0))


def with_fingerprints(
    docs: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    max_chunks: int = 64,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a fingerprint column for each entry in ``text_cols``, which maps output names to input columns.

    By default, ``fingerprint`` is computed from ``text``. Each text uses the smallest block size that yields at most
    ``max_chunks`` chunks, so texts of any length are covered evenly. Identical texts and duplicate rows get identical
    fingerprints. Nulls are treated as empty strings, which have empty signatures. Empty input gives an empty result.
    Columns in ``keep`` (default: all) are passed through unless replaced by an output column of the same name.
    Does not shuffle.
    """
    if max_chunks < 1:
        raise ValueError("A fingerprint needs at least one chunk.")
    text_cols = text_cols or {"fingerprint": "text"}
    first_col, *other_cols = text_cols.values()

    def fingerprint_batch(*columns: pa.Array) -> list[pa.Array]:
        return [compute_fingerprints(column, max_chunks) for column in columns]

    added_schema = ", ".join(f"{ident(name)} string" for name in text_cols)
    return annotate(
        docs,
        first_col,
        added_schema,
        fingerprint_batch,
        keep,
        [col(ident(name)) for name in other_cols],
    )


def with_similarity(
    df: DataFrame,
    comparison_cols: Mapping[str, str],
    fingerprint_col: str = "fingerprint",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add similarity scores between ``fingerprint_col`` and other fingerprint columns in the same row.

    ``comparison_cols`` maps output names to the columns to compare against. Similarity ranges from 0 to 1 and estimates
    the fraction of content that two texts share in the same order. It is 1 for identical texts, including empty ones,
    and 0 if the block sizes differ by more than a factor of two. It is null if either value is null or not a valid
    fingerprint. Other columns are handled as in ``with_fingerprints``.
    """

    def score_batch(fingerprints: pa.Array, *columns: pa.Array) -> list[pa.Array]:
        return [fingerprint_similarity(fingerprints, column) for column in columns]

    added_schema = ", ".join(f"{ident(name)} double" for name in comparison_cols)
    return annotate(
        df,
        fingerprint_col,
        added_schema,
        score_batch,
        keep,
        [col(ident(name)) for name in comparison_cols.values()],
    )
