"""Helpers for checkpointing intermediate results to survive executor loss, and for improving cluster utilization."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from wearline.functions import packing
from wearline.functions.sql import quote_identifiers
from wearline.session import is_local

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.wearline.outputDir"
MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")

_temporary_dfs: ContextVar[list[DataFrame]] = ContextVar("temporary")


def shared_folder(spark: SparkSession) -> str:
    """Returns the directory shared by all executors, and sets it as the checkpoint directory if the session has none.

    The path comes from ``spark.checkpoint.dir``. Only a local session can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        path = tempfile.mkdtemp(prefix="wearline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Returns a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Returns the root directory for persistent output: ``OUTPUT_SETTING`` if set, otherwise the shared directory."""
    return (spark.conf.get(OUTPUT_SETTING, None) or shared_folder(spark)).rstrip("/")


def output_folder(spark: SparkSession, prefix: str) -> str:
    """Returns a unique output path under ``output_root``."""
    path = f"{output_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("Writing to %s", path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoints the DataFrame to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_compressed(
    rows: DataFrame,
    transform: Callable[[Iterator], Iterator] = iter,
    schema: StructType | None = None,
) -> DataFrame:
    """Like ``materialize``, for data as large as the readings: compresses it and removes upstream shuffle files.

    Preserves partitions and row order. ``transform`` and its ``schema``, as in ``mapInArrow``, apply on every read.
    """
    compressed_df = rows.mapInArrow(packing.pack, packing.SCHEMA)
    checkpoint_df = materialize(compressed_df)
    unpack = packing.unpack
    _temporary_dfs.get([]).append(checkpoint_df)
    compressed_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpoint_df.mapInArrow(
        lambda batches: transform(unpack(batches)), schema or rows.schema
    )


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Deletes, on exit, the checkpoints that ``materialize_compressed`` creates in this block and thread.

    They must not be read afterwards. Spark only deletes checkpoints if configured to at startup, and only after a GC.
    """
    token = _temporary_dfs.set(checkpoints := [])
    try:
        yield
    finally:
        _temporary_dfs.reset(token)
        for checkpoint_df in checkpoints:
            path = spark._jvm.org.apache.hadoop.fs.Path(
                checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def split_into_waves(
    rows: DataFrame, key: Sequence[str], n_waves: int
) -> list[DataFrame]:
    """Splits the rows into ``n_waves`` DataFrames by hash of ``key``, so rows with the same key stay together."""
    wave_expr = f"pmod(xxhash64({quote_identifiers(key)}), {n_waves})"
    return (
        [rows.filter(f"{wave_expr} = {wave}") for wave in range(n_waves)]
        if n_waves > 1
        else [rows]
    )


@contextmanager
def held_on_executors(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoints and caches the rows for reuse within the block. Lost partitions are reread from the checkpoint."""
    cached_df = materialize(rows).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Builds a small DataFrame as a plan literal. Unlike ``createDataFrame``, reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows],
        default=lambda dt: dt.isoformat(),
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartitions a scan with a high per-row cost across all cores, unless it already has enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Runs independent Spark actions concurrently and returns their results in input order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
