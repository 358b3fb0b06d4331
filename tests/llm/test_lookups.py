"""Tests for joining blocks of keys to a count table, using a dict lookup as the reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from wearline.llm.lookups import lookup_counts


@pytest.mark.parametrize(
    ("known", "keys_per_shard"), [(200, 3), (200, 10_000), (0, 50)]
)
def test_returns_counts_in_key_order(strained, known, keys_per_shard):
    boundary_keys = np.array([0, 2**63 - 1, 2**63, 2**64 - 1], np.uint64)
    keys = np.append(
        boundary_keys,
        np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64),
    )
    counts = {key: i + 1 for i, key in enumerate(keys[:known].view(np.int64).tolist())}
    blocks = dict(
        enumerate(
            map(
                np.sort, [keys[::3], keys[:4], keys[:0], keys[190:], keys[:1], keys[:1]]
            )
        )
    )
    request_rows = [
        (block_id, block_keys.tobytes()) for block_id, block_keys in blocks.items()
    ]
    result_df = lookup_counts(
        strained.createDataFrame(request_rows, "block long, keys binary").coalesce(2),
        strained.createDataFrame(list(counts.items()), "key long, count long"),
        keys_per_shard,
    )
    counts_by_block = defaultdict(list)
    for block_id, _, packed_counts in sorted(result_df.collect()):
        counts_by_block[block_id] += np.frombuffer(packed_counts, np.int64).tolist()
    for block_id, block_keys in blocks.items():
        assert counts_by_block[block_id] == [
            counts.get(key, 0) for key in block_keys.view(np.int64).tolist()
        ]
