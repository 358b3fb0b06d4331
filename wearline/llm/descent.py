"""Data-parallel gradient descent over a full table, with gradients aggregated by Spark.

Examples are encoded once and materialized, either as a full batch or as minibatches assigned by content. In each step,
all tasks compute gradients against the same weights. Up to floating-point rounding, the model therefore depends only
on the data and not on the number of tasks or the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.llm.batches import (
    limit_arrow_batch_size,
    to_list_column,
    to_contiguous_array,
)
from wearline.llm.tables import ROW_GROUP_BYTES
from wearline.plans.staging import work_folder
from wearline.sources.files import Files

# Vectors are split into chunks of this many elements, and each chunk is reduced by a single task.
VECTOR_CHUNK_SIZE = 1 << 16


def materialize_minibatches(blocks: DataFrame, blocks_per_file: int) -> list[DataFrame]:
    """Write encoded examples partitioned by ``batch`` and return the non-empty minibatches in order."""
    spark = blocks.sparkSession
    output_dir = work_folder(blocks.sparkSession, "batches")
    write_options = {
        "compression": "zstd",
        "parquet.block.size": ROW_GROUP_BYTES,
        "maxRecordsPerFile": blocks_per_file,
    }
    blocks.hint("rebalance", "batch").write.options(**write_options).partitionBy(
        "batch"
    ).parquet(output_dir)
    reader = spark.read.schema(blocks.drop("batch").schema)
    return [
        reader.parquet(f"{output_dir}/{name}")
        for name in Files(spark).names(output_dir)
        if name.startswith("batch=")
    ]


def aggregate_vector(
    df: DataFrame, size: int, accumulate: Callable[[pa.RecordBatch, np.ndarray], object]
) -> np.ndarray:
    """Sum all rows into a vector of length ``size``. ``accumulate`` adds one batch's contribution in place."""
    chunk_starts = np.arange(0, size, VECTOR_CHUNK_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float32)
        for batch in batches:
            accumulate(batch, total)
        yield pa.record_batch(
            {"start": chunk_starts, "numbers": to_list_column(total, chunk_starts)}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["numbers"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .sum(axis=0, dtype=np.float64)
            )
        yield pa.record_batch(
            {
                "start": batch["start"][:1],
                "numbers": to_list_column(total.astype(np.float32), [0]),
            }
        )

    schema = "start long, numbers array<float>"
    chunk_sums = (
        limit_arrow_batch_size(df)
        .mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_partial_sums, schema)
    )
    return (
        to_contiguous_array(chunk_sums.toArrow().sort_by("start")["numbers"])
        .flatten()
        .to_numpy()
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with updates of about 1 per weight. Moments decay fast for short runs."""

    def __init__(self, beta1: float = 0.8, beta2: float = 0.98) -> None:
        self._momentum, self._memory = beta1, beta2
        self._steps = self._mean = self._square = 0

    def direction(self, gradient: np.ndarray, epsilon: float) -> np.ndarray:
        """Return the next update, damping gradients well below ``epsilon`` to avoid amplifying rounding errors."""
        self._steps += 1
        self._mean = self._momentum * self._mean + (1 - self._momentum) * gradient
        self._square = self._memory * self._square + (1 - self._memory) * gradient**2
        rms = np.sqrt(self._square / (1 - self._memory**self._steps))
        return self._mean / (1 - self._momentum**self._steps) / (rms + epsilon)
