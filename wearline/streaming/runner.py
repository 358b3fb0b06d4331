"""Helpers for starting streaming queries and replaying a stored table as a stream."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearline.session import apply_default_settings
from wearline.sources.stores import KeyedTable, VersionedFolder

# Late readings are never dropped, so state grows with the fleet and is kept on disk. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MIN_FILE_ROWS = 5000


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder``, resuming from any existing checkpoint.

    ``every`` is the trigger interval, such as "1 minute". If None, the query processes the available data and stops.
    """
    apply_default_settings(spark, STATE_STORE_SETTINGS)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's updated rows to ``batch_handler``, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: batch_handler(batch_df)
    )
    return start(stream.sparkSession, writer, folder, every)


def upsert_changes(
    stream: DataFrame,
    key: list[str],
    folder: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Upsert the updates of a streaming aggregation into a keyed table. Replaying a batch is idempotent."""
    table = KeyedTable(stream.sparkSession, f"{folder}/table", key, partition_by)

    def upsert_batch(batch_df: DataFrame) -> None:
        # The first batch is written by the stream's own session, where AQE is off and rebalance hints are ignored.
        # Without an explicit repartition, every task would write a file into every partition.
        needs_repartition = bool(partition_by) and not table.exists()
        table.upsert(
            (
                batch_df.repartition(*map(expr, partition_by))
                if needs_repartition
                else batch_df
            ),
            gathered=needs_repartition,
        )

    return StreamJob(for_each_batch(stream, upsert_batch, folder, every), table.read)


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, folder: str, n_batches: int = 3
) -> DataFrame:
    """Read a Parquet table as a stream of about ``n_batches`` micro-batches, e.g. to backfill from an archive.

    A table with enough files is read in place. Otherwise it is first split, once, into files under ``folder``.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(n_batches, 2):
        path = _split_into_files(df, f"{folder}/input", n_batches)
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = max(1, math.ceil(len(df.inputFiles()) / n_batches))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _split_into_files(df: DataFrame, location: str, n_batches: int) -> str:
    """Write one file per core for each batch, or fewer if the files would be too small. Return the output path."""
    versioned_folder = VersionedFolder(df.sparkSession, location)
    if not versioned_folder.exists():
        rows_per_batch = math.ceil(df.count() / n_batches)
        files_per_batch = max(
            1,
            min(
                df.sparkSession.sparkContext.defaultParallelism,
                rows_per_batch // MIN_FILE_ROWS,
            ),
        )
        with versioned_folder.publish() as version_path:
            df.write.option(
                "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
            ).parquet(f"{version_path}/rows")
    return f"{versioned_folder.current()}/rows"
