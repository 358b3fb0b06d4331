"""SparkSession creation and this library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model searches and streams reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# The JVM does not JIT-compile methods over 8,000 bytes, which a stage over two dozen measures easily exceeds.
# Above this limit Spark falls back from whole-stage codegen to smaller methods, which runs about twice as fast.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Sensors have limited resolution, so trend values repeat, but too far apart for Snappy's compression window.
# Large zstd pages store the same values in 30% less space with about the same write time.
TREND_TABLE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.page.size": str(8 * 2**20),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply performance defaults without overriding existing settings. None of them affects query results."""
    apply_default_settings(spark, WIDE_TABLE_SETTINGS)
    if is_local(spark):
        apply_default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("wearline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())
