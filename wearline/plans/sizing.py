"""Size thresholds and estimates used to choose skew-safe plans."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from wearline.functions.sql import ident

MIN_SHARE_SETTING = "spark.wearline.minRowsPerShare"
DEFAULT_MIN_SHARE = 4096
SHARES_PER_PARTITION = 8
MAX_SHARES = 16384
STORED_VALUES_SETTING = "spark.wearline.maxStoredValues"
DEFAULT_STORED_VALUES = 50_000_000
# Number of readings, with their features, that one task can sort in memory.
ROWS_PER_TASK = 200_000
LEARNED_ROWS_SETTING = "spark.wearline.maxRowsLearnedAtOnce"
DEFAULT_LEARNED_ROWS = 5_000_000
UNBINNED_VALUES_SETTING = "spark.wearline.maxUnbinnedValues"
DEFAULT_UNBINNED_VALUES = 5_000_000
WAVE_ROWS_SETTING = "spark.wearline.rowsPerWave"
DEFAULT_WAVE_ROWS = 2_000_000
# Each wave rescans the source, so the number of waves must not grow with the input size.
MAX_WAVES = 4


class TableStats(NamedTuple):
    """Row counts of a table and of its largest group."""

    total: int
    largest: int


def get_skew_threshold(df: DataFrame, stats: TableStats | None = None) -> int | None:
    """Returns the row count above which one key would skew a shuffle, or None if no key can exceed it.

    Triggers a count unless ``stats`` is provided.
    """
    conf = df.sparkSession.conf
    n_shares = min(
        SHARES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")), MAX_SHARES
    )
    total_rows, max_group_rows = stats or (df.count(),) * 2
    threshold = max(
        int(conf.get(MIN_SHARE_SETTING, str(DEFAULT_MIN_SHARE))),
        math.ceil(total_rows / n_shares),
    )
    return threshold if max_group_rows > threshold else None


def is_cheap_to_store(spark: SparkSession, n_values: int) -> bool:
    """Checks whether an intermediate result of ``n_values`` derived values is within ``STORED_VALUES_SETTING``."""
    return n_values <= int(
        spark.conf.get(STORED_VALUES_SETTING, str(DEFAULT_STORED_VALUES))
    )


def is_worth_binning(spark: SparkSession, n_values: int) -> bool:
    """Checks whether a training set of ``n_values`` values exceeds ``UNBINNED_VALUES_SETTING``."""
    return n_values > int(
        spark.conf.get(UNBINNED_VALUES_SETTING, str(DEFAULT_UNBINNED_VALUES))
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Returns a task count for at most ``ROWS_PER_TASK`` each, a multiple of the core count except for small inputs."""
    cores = spark.sparkContext.defaultParallelism
    return (
        min(
            cores * math.ceil(n_rows / (cores * ROWS_PER_TASK)),
            math.ceil(n_rows / DEFAULT_MIN_SHARE),
        )
        or 1
    )


def estimate_num_waves(spark: SparkSession, n_rows: int) -> int:
    """Returns how many waves (batches) to shuffle wide rows in, so only one's shuffle files are on disk at a time."""
    return (
        min(
            math.ceil(
                n_rows / int(spark.conf.get(WAVE_ROWS_SETTING, str(DEFAULT_WAVE_ROWS)))
            ),
            MAX_WAVES,
        )
        or 1
    )


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Returns how many models to fit concurrently, given that each keeps a binned copy of the rows on the executors."""
    return max(
        1,
        int(spark.conf.get(LEARNED_ROWS_SETTING, str(DEFAULT_LEARNED_ROWS)))
        // max(n_rows, 1),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measures the table against ``spark.sql.autoBroadcastJoinThreshold``."""
    max_bytes = _parse_size(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if max_bytes <= 0:
        return False
    row_bytes = " + ".join(
        _byte_size_sql(ident(field.name), field.dataType) for field in df.schema
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= max_bytes


def _parse_size(size: str) -> int:
    amount, unit = re.fullmatch(r"(-?\d+)([bkmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _byte_size_sql(f"{expr}.{ident(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 16, (size, item) -> size + {_byte_size_sql('item', data_type.elementType)}), 8)"
    return "8"
