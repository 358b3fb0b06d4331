"""Read corpus tables, materialize intermediate tables, and draw samples of a bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, shiftrightunsigned, xxhash64

from wearline.plans.staging import work_folder
from wearline.sources.files import Files
from wearline.sources.tables import read_as_stored, table_path

# A reader decodes thousands of rows of a row group at once, so for large rows the row group size bounds its memory.
ROW_GROUP_BYTES = 32 << 20
# Spark's minimum file split size, and the minimum input size that justifies the overhead of starting a task.
MIN_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 512 << 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it across cores if it is too small to split."""
    df = read_as_stored(spark, data_dir, name)
    size_bytes = Files(spark).size(table_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * MIN_SPLIT_BYTES
        else df
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared work folder. Unlike a checkpoint, this supports column pruning."""
    path = work_folder(df.sparkSession, purpose)
    df.write.options(
        **{"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES}
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sampling_rate(sample_size: int, total_rows: int) -> float:
    """Return the fraction of ``total_rows`` to sample to get at least ``sample_size`` rows with high probability."""
    return (sample_size + 5 * math.sqrt(sample_size) + 10) / max(total_rows, 1)


def bounded_sample(df: DataFrame, key: str, size: int, total_rows: int) -> DataFrame:
    """Sample at most ``size`` rows by the hash of ``key``, filtering out nearly all other rows during the scan."""
    return (
        df.filter(hash_fraction(key) < sampling_rate(size, total_rows))
        .orderBy(hash_fraction(key), key)
        .limit(size)
    )


def top_k_by_count(counts_df: DataFrame, k: int) -> dict:
    """Return the top ``k`` entries of a materialized table of keys and positive counts, by descending count, then key.

    A plain top-k would have every task send ``k`` rows, so a histogram of the counts prunes nearly all of them first.
    """
    binned_df = counts_df.toDF("key", "amount").withColumn(
        "grade", expr("floor(8 * log2(amount))")
    )
    min_bin = cumulative_count = 0
    for min_bin, key_count in sorted(
        binned_df.groupBy("grade").count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + key_count) >= k:
            break
    return dict(
        binned_df.filter(col("grade") >= min_bin)
        .drop("grade")
        .orderBy(desc("amount"), "key")
        .take(k)
    )
