"""Versioned storage with atomic commits and safely retryable writes.

Every write goes to a new numbered directory and is committed by creating a marker file. Nothing is overwritten or
deleted, so this works on object stores, a failed job leaves the previous version readable, and a DataFrame stays on
the snapshot it was read from. Retention of superseded directories is left to the store's operator.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wearline.functions.sql import ident, to_aliased_columns
from wearline.layout import ENGINES, Layout
from wearline.plans.joins import null_safe_join, sift
from wearline.plans.segments import top_n_per_group
from wearline.plans.staging import materialize
from wearline.sources.files import COMPLETE_MARKER, Files

STARTED_MARKER = "_STARTED"
METADATA_FILE = "_note.json"
# Derived column that names a table's partition directories. Its source columns stay in the data files.
PARTITION_COLUMN = "part"
MAX_RANGE_BUCKETS = 1024
UNITS_PER_PARTITION_SETTING = "spark.wearline.unitsPerPartition"
DEFAULT_UNITS_PER_PARTITION = 64
CYCLES_PER_PARTITION = 1 << 20
# Partitions that average no more than this many rows per file are compacted when rewritten.
MIN_ROWS_PER_FILE = 2048
WRITE_OPTIONS = {
    "json": {"ignoreNullFields": False},
    "parquet": {"compression": "zstd"},
}
_ROW_AND_FILE_COUNTS = ("count(*)", "count(DISTINCT file)")


def range_bucket_sql(number: str, width: int) -> str:
    """Return a SQL partition expression for an id's range bucket. Buckets wrap around to cap the partition count."""
    return f"pmod({number} DIV {width}, {MAX_RANGE_BUCKETS})"


def unit_bucket_sql(spark: SparkSession, layout: Layout = ENGINES) -> str:
    """Return SQL for a unit's range bucket, with the width configured by ``UNITS_PER_PARTITION_SETTING``.

    Units that enter service together have adjacent numbers, so they tend to share a bucket.
    """
    return range_bucket_sql(
        ident(layout.unit),
        int(
            spark.conf.get(
                UNITS_PER_PARTITION_SETTING, str(DEFAULT_UNITS_PER_PARTITION)
            )
        ),
    )


def series_buckets_sql(spark: SparkSession, layout: Layout = ENGINES) -> list[str]:
    """Return SQL for the unit and cycle buckets. The cycle bucket spreads a very long series across partitions."""
    return [
        unit_bucket_sql(spark, layout),
        range_bucket_sql(ident(layout.cycle), CYCLES_PER_PARTITION),
    ]


def repartition_for_write(df: DataFrame, partition_sql: str) -> DataFrame:
    """Add ``PARTITION_COLUMN`` and rebalance on it, so a small partition yields one file and a large one many."""
    return df.withColumn(PARTITION_COLUMN, F.expr(partition_sql)).hint(
        "rebalance", PARTITION_COLUMN
    )


def write_partition_if_absent(df: DataFrame, partition_path: str) -> None:
    """Add a partition to a plain Parquet table unless it exists. Concurrent readers never see a partial write."""
    fs = Files(df.sparkSession)
    staging_path = f"{partition_path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    if not fs.exists(partition_path):
        df.write.parquet(staging_path)
        fs.reveal(staging_path, partition_path)


class VersionedFolder:
    """A directory of numbered versions in which the latest committed version is current."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._files = Files(spark)

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self._files.names(self.root)
            if re.fullmatch(r"v\d{6,}", name)
        )

    def _path(self, number: int) -> str:
        return f"{self.root}/v{number:06d}"

    def parts(self, table_path: str) -> list[str]:
        """Return the names of a table's partition directories."""
        return [
            name
            for name in self._files.names(table_path)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def versions(self) -> Iterator[str]:
        """Iterate over the paths of committed versions, newest first."""
        paths = map(self._path, reversed(self._numbers()))
        return (
            path for path in paths if self._files.exists(f"{path}/{COMPLETE_MARKER}")
        )

    def exists(self) -> bool:
        return any(self.versions())

    def current(self) -> str:
        for path in self.versions():
            return path
        raise FileNotFoundError(f"{self.root} holds no complete version.")

    def note(self, version_path: str) -> dict[str, Any]:
        """Return the metadata passed to ``publish`` for the given version."""
        return self._files.read_json(f"{version_path}/{METADATA_FILE}")

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block exits without an error."""
        number = max(self._numbers(), default=0) + 1
        while not self._files.create_marker(f"{self._path(number)}/{STARTED_MARKER}"):
            number += 1
        path = self._path(number)
        yield path
        self._files.write_json(f"{path}/{METADATA_FILE}", metadata)
        self._files.create_marker(f"{path}/{COMPLETE_MARKER}")


class MultiTableStore(VersionedFolder):
    """A set of tables partitioned by the same ``key``, such as a delivery id.

    Each version atomically replaces the partitions it contains across all tables. Other partitions are unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, key: str) -> None:
        super().__init__(spark, root)
        self._key = key

    def divided(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the store's key for a write partitioned by ``PARTITION_COLUMN``."""
        return repartition_for_write(df, ident(self._key))

    def paths(self, table_name: str) -> list[str]:
        """Return the paths of a table's current partitions."""
        paths, superseded = [], set()
        for version_path in self.versions():
            partitions_by_table = {
                name: self.parts(f"{version_path}/{name}")
                for name in self._files.names(version_path)
                if name[0] != "_"
            }
            paths += [
                f"{version_path}/{table_name}/{partition}"
                for partition in partitions_by_table.get(table_name, ())
                if partition not in superseded
            ]
            superseded.update(*partitions_by_table.values())
        return paths


class PartitionedTable:
    """A table stored as ``rows/written_in=<version>/part=<value>``, where each version lists its current partitions.

    ``partition_by`` holds SQL expressions for values that rows in one write tend to share, such as a day or a
    ``range_bucket_sql`` bucket. Partitioning is fixed at table creation. Only one process may write at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, root)
        self._format = file_format
        self._base = f"{self._versions.root}/rows"
        partition_sql = " || '_' || ".join(
            f"coalesce(nullif(STRING({expr}), ''), 'none')" for expr in partition_by
        )
        self._empty_state = {
            "rule": partition_sql or "'all'",
            "folders": [],
            "schema": None,
        }

    def exists(self) -> bool:
        return self._versions.exists()

    def _state(self) -> dict[str, Any]:
        return next(
            map(self._versions.note, self._versions.versions()), self._empty_state
        )

    def paths(self) -> list[str]:
        """Return the directories that contain exactly the current rows. Any reader of the format can open them."""
        return [f"{self._base}/{folder}" for folder in self._state()["folders"]]

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            partition
            for partition, in df.selectExpr(self._state()["rule"]).distinct().collect()
        ]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows in ``near`` belong to."""
        return self._read(None if near is None else self.parts_of(near))

    def _read(self, partitions: Collection[str] | None) -> DataFrame:
        state = self._state()
        if not state["schema"]:
            raise FileNotFoundError(
                f"Nothing has been written to {self._versions.root}."
            )
        reader = self._spark.read.format(self._format).schema(
            StructType.fromJson(state["schema"]).add(PARTITION_COLUMN, "string")
        )
        paths = [f"{self._base}/{folder}" for folder in state["folders"]]
        df = reader.load(paths, basePath=self._base) if paths else reader.load([])
        return (
            df
            if partitions is None
            else df.filter(col(PARTITION_COLUMN).isin(list(partitions)))
        ).drop("written_in", PARTITION_COLUMN)

    def _write(
        self,
        *dfs_to_rebalance: DataFrame,
        gathered: Sequence[DataFrame] = (),
        replacing: Collection[str] | None = None,
        observe: Sequence = (),
    ) -> None:
        """Commit a version that appends the rows or, if ``replacing`` is given, replaces those partitions with them.

        DataFrames in ``gathered`` are already clustered (few table partitions per task) and are written without a
        shuffle. ``observe`` holds the arguments for ``DataFrame.observe``.
        """
        state = self._state()
        dfs = [
            df.withColumn(PARTITION_COLUMN, F.expr(state["rule"])) for df in gathered
        ]
        if dfs_to_rebalance:
            dfs.append(
                repartition_for_write(
                    reduce(DataFrame.unionByName, dfs_to_rebalance), state["rule"]
                )
            )
        output_df, folders = reduce(DataFrame.unionByName, dfs), list(state["folders"])
        schema = output_df.drop(PARTITION_COLUMN).schema.jsonValue()
        # The metadata is written when the block exits, so it includes the in-place updates to ``folders``.
        with self._versions.publish(
            rule=state["rule"], schema=schema, folders=folders
        ) as version_path:
            new_folder = f"written_in={version_path.rpartition('/')[2]}"
            writer = (
                output_df.observe(*observe) if observe else output_df
            ).write.partitionBy(PARTITION_COLUMN)
            writer.save(
                f"{self._base}/{new_folder}",
                self._format,
                **WRITE_OPTIONS.get(self._format, {}),
            )
            if replacing is None:
                folders.append(new_folder)
            else:
                replaced_partitions = set(replacing)
                folders[:] = [
                    name
                    for name in folders
                    if unquote(name.rpartition("=")[2]) not in replaced_partitions
                ]
                folders += [
                    f"{new_folder}/{name}"
                    for name in self._versions.parts(f"{self._base}/{new_folder}")
                ]


class AppendOnlyTable(PartitionedTable):
    """An append-only table that commits each batch atomically."""

    def append(self, df: DataFrame) -> None:
        self._write(df)


class DeduplicatingStore(PartitionedTable):
    """An insert-only table that deduplicates rows by key, using null-safe equality.

    A row's partition must be determined by its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, root, partition_by, file_format)
        self._empty_state["schema"], self._columns, self._key = (
            schema.jsonValue(),
            schema.names,
            list(key),
        )

    def append(
        self,
        df: DataFrame,
        first_by: str | None = None,
        counts: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Atomically insert the rows whose key is not yet in the table.

        If ``df`` may contain duplicate keys, ``first_by`` is the SQL ordering that selects the row to keep. Return the
        number of inserted rows matching each SQL condition in ``counts``, or by default the total under ``"rows"``.
        """
        key, insert_df = self._key, df
        existing_keys_df = self.read(near=df).select(*key) if self.exists() else None
        if first_by and existing_keys_df is not None:
            # Existing keys sort before incoming rows, so one shuffle both deduplicates and excludes existing keys.
            candidate_keys_df = sift(existing_keys_df, df, key)[0].withColumn(
                "_is_stored", lit(True)
            )
            combined_df = df.unionByName(candidate_keys_df, allowMissingColumns=True)
            insert_df = top_n_per_group(
                combined_df, key, f"_is_stored NULLS LAST, {first_by}"
            ).filter("_is_stored IS NULL")
        elif first_by:
            insert_df = top_n_per_group(df, key, first_by)
        elif existing_keys_df is not None:
            insert_df = null_safe_join(df, existing_keys_df, key, "left_anti")
        observation = Observation()
        metrics = to_aliased_columns(
            {
                name: f"count_if({condition})"
                for name, condition in (counts or {"rows": "true"}).items()
            }
        )
        self._write(insert_df.select(*self._columns), observe=(observation, *metrics))
        return observation.get


class KeyedTable(PartitionedTable):
    """A Parquet table where an upsert replaces all existing rows with the same key.

    Rows with the same key must share a partition, and only the affected partitions are rewritten. Upserts are
    idempotent, so replaying a micro-batch is safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.key = list(key)

    def upsert(
        self, df: DataFrame, delete: DataFrame | None = None, gathered: bool = False
    ) -> DataFrame:
        """Upsert ``df`` and remove any other keys listed in ``delete`` in one commit. Return the rows as written.

        Set ``gathered`` to skip the shuffle if ``df`` is already clustered (few table partitions per task). Unless
        their files need compaction, unchanged rows are not shuffled either, except for false positives from ``sift``.
        """

        def write(
            dfs_to_rebalance: list[DataFrame],
            clustered_dfs: list[DataFrame],
            replacing: Collection[str],
        ) -> None:
            (clustered_dfs if gathered else dfs_to_rebalance).append(df)
            self._write(*dfs_to_rebalance, gathered=clustered_dfs, replacing=replacing)

        if not self.exists():
            write([], [], ())
            return self.read()
        changes_df = df = materialize(df)
        if delete is not None:
            changes_df = df.unionByName(
                materialize(delete.select(*self.key)), allowMissingColumns=True
            )
        if affected_partitions := self.parts_of(changes_df):
            existing_df = self._read(affected_partitions)
            changed_keys_df = changes_df.select(*self.key)
            n_rows, n_files = (
                existing_df.selectExpr("input_file_name() AS file")
                .selectExpr(*_ROW_AND_FILE_COUNTS)
                .first()
            )
            candidates_df, *unchanged_dfs = (
                sift(existing_df, changed_keys_df, self.key)
                if n_rows > MIN_ROWS_PER_FILE * n_files
                else [existing_df]
            )
            write(
                [
                    null_safe_join(
                        candidates_df, changed_keys_df.distinct(), self.key, "left_anti"
                    )
                ],
                unchanged_dfs,
                affected_partitions,
            )
        return df
