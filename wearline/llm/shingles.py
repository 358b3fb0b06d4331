"""Build word shingles as sorted sets of 64-bit hashes, and count the shingles exclusive to each set."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wearline.llm.batches import (
    TokenizedTexts,
    to_list_column,
    to_python_bytes,
    release_memory,
    find_run_starts,
    slices,
    to_contiguous_array,
)

# Sentinel owner for a shingle found in multiple distinct sets. Fingerprints are odd, so none collides with it.
SHARED = 0
POSTINGS_IN_MEMORY = 1_000_000
MIN_BUCKETS = 64
BLOCK_SCHEMA = "bucket long, keys array<long>, amounts array<long>"
# The multipliers of the SplitMix64 finalizer.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 30) * HASH_MULTIPLIERS[0]
    hashes = (hashes ^ hashes >> 27) * HASH_MULTIPLIERS[1]
    return hashes ^ hashes >> 31


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_bytes(words.distinct)), np.uint64
    )
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that windows never cross into the next one and a short text still fills a window.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = hashes[words.codes]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        shingles = _mix_hashes(shingles + padded[shift : shift + len(shingles)])
    starts = np.cumsum(word_counts + width) - word_counts - width
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop].view(np.int64))
        for start, stop in zip(starts, stops)
    )
    return [
        text_shingles[find_run_starts(text_shingles)]
        for text_shingles in sorted_shingles
    ]


def compute_fingerprints(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a fingerprint of two odd 64-bit integers for each shingle set."""
    return (
        np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
        ).reshape(-1, 2)
        | 1
    )


def count_exclusive_shingles(
    docs: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return a lower bound (``private``) on each set's exclusive shingles, keyed by its first fingerprint (``mark``).

    Counts are exact within ``sample_fraction`` of the hash range. Postings are shuffled in blocks of arrays, and
    map-side aggregation reduces a frequent shingle to one posting per block.
    """
    num_buckets = max(
        MIN_BUCKETS, math.ceil(total_shingles * sample_fraction / POSTINGS_IN_MEMORY)
    )
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, owners = [], []
        for batch in slices(batches, "text"):
            sets = build_shingle_sets(batch["text"], width)
            hashes = np.concatenate(sets)
            shingles.append(hashes[hashes <= max_hash])
            owners.append(
                np.repeat(compute_fingerprints(sets)[:, 0], [len(s) for s in sets])[
                    hashes <= max_hash
                ]
            )
            if sum(map(len, shingles)) >= POSTINGS_IN_MEMORY:
                yield _blocks(
                    *_find_exclusive_owners(
                        np.concatenate(shingles), np.concatenate(owners)
                    ),
                    num_buckets,
                )
                shingles, owners = [], []
        if shingles:
            yield _blocks(
                *_find_exclusive_owners(
                    np.concatenate(shingles), np.concatenate(owners)
                ),
                num_buckets,
            )

    def count_by_owner(blocks: pa.Table) -> pa.Table:
        owners = _find_exclusive_owners(*_flatten_postings(blocks))[1]
        release_memory()
        return pa.Table.from_batches(
            [
                _blocks(
                    *np.unique(owners[owners != SHARED], return_counts=True),
                    num_buckets,
                )
            ]
        )

    def sum_partial_counts(blocks: pa.Table) -> pa.Table:
        owners, counts = _flatten_postings(blocks)
        fingerprints, group_indices = np.unique(owners, return_inverse=True)
        return pa.table(
            {
                "mark": fingerprints,
                "private": np.bincount(group_indices, counts).astype(np.int64),
            }
        )

    postings_df = docs.select("text").mapInArrow(emit_postings, BLOCK_SCHEMA)
    partial_counts_df = postings_df.groupBy("bucket").applyInArrow(
        count_by_owner, BLOCK_SCHEMA
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        sum_partial_counts, "mark long, private long"
    )


def _find_exclusive_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    owners = owners[order]
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return shingles[order[starts]], np.where(
        min_owners == max_owners, min_owners, SHARED
    )


def _blocks(keys: np.ndarray, values: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack key-value pairs into one row per key bucket, sorted by value for better compression."""
    order = np.lexsort((values, keys % num_buckets))
    keys, values = keys[order], values[order]
    starts = find_run_starts(keys % num_buckets)
    columns = (
        keys[starts] % num_buckets,
        to_list_column(keys, starts),
        to_list_column(values, starts),
    )
    return pa.record_batch(list(columns), names=["bucket", "keys", "amounts"])


def _flatten_postings(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        to_contiguous_array(blocks["keys"]).flatten().to_numpy(),
        to_contiguous_array(blocks["amounts"]).flatten().to_numpy(),
    )
