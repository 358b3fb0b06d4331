"""Sharded join of blocks of hashed keys to a count table that is too large to broadcast.

Both sides are shuffled by hash range. A block's keys within a range are packed into one row, which is much cheaper than
shuffling one row per key. Keys are unique within a block, so words repeated in the source texts do not create hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearline.llm.batches import (
    from_byte_buffer,
    limit_arrow_batch_size,
    to_byte_buffer,
    find_run_starts,
    slices,
    to_contiguous_array,
)

KEY_BYTES = 8
KEYS_PER_SHARD = 1 << 19


def lookup_counts(
    blocks: DataFrame, key_counts: DataFrame, keys_per_shard: int = KEYS_PER_SHARD
) -> DataFrame:
    """Look up the ``keys`` of each ``block`` in a table of ``key`` and ``count``. Both inputs should be materialized.

    ``keys`` holds packed unsigned 64-bit hashes in ascending order; ``key_counts`` stores the same bits as signed
    integers. Returns ``block``, ``shard`` and ``counts``. Concatenating a block's ``counts`` in shard order gives one
    signed 64-bit count per key, with 0 for missing keys. Blocks without keys produce no rows.
    """
    requests = blocks.select("block", "keys").filter("length(keys) > 0")
    num_requested_keys = (
        requests.selectExpr("sum(length(keys))").first()[0] or 0
    ) // KEY_BYTES
    num_shards = (
        math.ceil((num_requested_keys + key_counts.count()) / keys_per_shard) or 1
    )

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "keys"):
            data, offsets = to_byte_buffer(batch["keys"])
            shard_ids = (data.view(np.uint64) >> 32).astype(np.int64) * num_shards >> 32
            split_offsets = np.union1d(KEY_BYTES * find_run_starts(shard_ids), offsets)
            yield pa.record_batch(
                {
                    "block": batch["block"].take(
                        np.searchsorted(offsets, split_offsets[:-1], "right") - 1
                    ),
                    "shard": shard_ids[split_offsets[:-1] // KEY_BYTES],
                    "keys": from_byte_buffer(data, split_offsets).cast(pa.binary()),
                }
            )

    def lookup_shard(shard_requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffer(to_contiguous_array(shard_requests["keys"]))
        counts = (
            to_contiguous_array(shard_counts["count"])
            .take(
                pc.index_in(
                    data.view(np.int64), to_contiguous_array(shard_counts["key"])
                )
            )
            .fill_null(0)
        )
        packed_counts = from_byte_buffer(
            counts.to_numpy().view(np.uint8), offsets
        ).cast(pa.binary())
        return shard_requests.select(["block", "shard"]).append_column(
            "counts", packed_counts
        )

    sharded_requests = limit_arrow_batch_size(requests).mapInArrow(
        split_by_shard, "block long, shard long, keys binary"
    )
    sharded_counts = key_counts.selectExpr(
        f"shiftright(shiftrightunsigned(key, 32) * {num_shards}, 32) AS shard",
        "key",
        "count",
    )
    cogrouped = sharded_requests.groupBy("shard").cogroup(
        sharded_counts.groupBy("shard")
    )
    return cogrouped.applyInArrow(lookup_shard, "block long, shard long, counts binary")
