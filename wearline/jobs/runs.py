"""Artifact folder layout and training run tracking.

An active run logs small JSON files to ``<log>/open/<run id>-<attempt>``. When the attempt succeeds or fails, its
entries are compacted once into the partition ``<log>/closed/run_id=<id>/attempt=<n>`` of a plain Parquet table, and
the JSON files are never read again.
"""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wearline.operators.metrics import RUN
from wearline.sources.files import Files
from wearline.sources.stores import (
    STARTED_MARKER,
    VersionedFolder,
    write_partition_if_absent,
)
from wearline.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

MODEL = "model"


@dataclass(frozen=True)
class Run:
    """A training run whose stages write under ``folder``. Its id is its start time in microseconds since the epoch.

    Logs are written to ``log_location``, which defaults to ``<root>/run_log``.
    """

    root: str
    run_id: int
    log_location: str | None = None

    @classmethod
    def start(
        cls, spark: SparkSession, root: str, log_location: str | None = None
    ) -> Run:
        while True:
            run = cls(root.rstrip("/"), time.time_ns() // 1000, log_location)
            if Files(spark).create_marker(f"{run.folder}/{STARTED_MARKER}"):
                return run

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        root: str,
        folder: str | None = None,
        log_location: str | None = None,
    ) -> Run:
        """Return the run with the given folder path or name, or the latest run if none is given."""
        run_ids = [
            int(name) for name in Files(spark).names(f"{root}/runs") if name.isdigit()
        ]
        matching_ids = [
            run_id
            for run_id in run_ids
            if folder is None or str(run_id) == folder.rstrip("/").rpartition("/")[2]
        ]
        if not matching_ids:
            raise FileNotFoundError(f"There is no run {folder or 'yet'} below {root}.")
        return cls(root.rstrip("/"), max(matching_ids), log_location)

    @property
    def folder(self) -> str:
        return f"{self.root}/runs/{self.run_id}"

    @property
    def features_folder(self) -> str:
        return f"{self.folder}/features"

    @property
    def trials_folder(self) -> str:
        return f"{self.folder}/trials"

    @property
    def log_folder(self) -> str:
        return self.log_location or f"{self.root}/run_log"

    def trainings(self, spark: SparkSession) -> VersionedFolder:
        """Return the versioned output folder of the training stage. Retraining a run adds a version."""
        return VersionedFolder(spark, f"{self.folder}/training")

    def record(
        self,
        spark: SparkSession,
        model_family: str | None = None,
        **values_by_kind: Mapping[str, object],
    ) -> None:
        """Log values by kind (``param``, ``metric``, ``tag``) and name for a model family or the whole run.

        Each call writes one small new file and modifies no others, so runs and threads can log concurrently.
        """
        now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        common_fields = {RUN: self.run_id, "model": model_family, "logged_at": now}
        entries = [
            {
                **common_fields,
                "kind": kind,
                "entry_name": name,
                "entry_value": None if value is None else str(value),
            }
            for kind, values in values_by_kind.items()
            for name, value in values.items()
        ]
        Files(spark).add_json(
            self._open_log(self._attempt(spark)), f"{uuid.uuid4().hex}.json", entries
        )

    def close_log(self, spark: SparkSession) -> None:
        """Close the current attempt. Entries are also copied to the run's own ``log`` table to be archived with it."""
        attempt = self._attempt(spark)
        if Files(spark).exists(self._open_log(attempt)):
            entries_df = _read_log_entries(
                spark, "json", [self._open_log(attempt)]
            ).repartition(1)
            for table_path in (f"{self.folder}/log", self._closed_log):
                write_partition_if_absent(entries_df, f"{table_path}/attempt={attempt}")

    def read_log(self, spark: SparkSession) -> DataFrame:
        """Return all log entries of this run without listing or opening the files of other runs."""
        closed_df = _read_log_entries(spark, "parquet", [self._closed_log])
        return _union_open_entries(closed_df, [self._open_log(self._attempt(spark))])

    @property
    def _closed_log(self) -> str:
        return f"{self.log_folder}/closed/{RUN}={self.run_id}"

    def _open_log(self, attempt: int) -> str:
        return f"{self.log_folder}/open/{self.run_id}-{attempt}"

    def _attempt(self, spark: SparkSession) -> int:
        return 1 + sum(
            name.startswith("attempt=") for name in Files(spark).names(self._closed_log)
        )

    @contextmanager
    def recording_failure(self, spark: SparkSession) -> Iterator[None]:
        """Tag the run as failed if the block raises an exception, then re-raise it."""
        try:
            yield
        except BaseException as error:
            self.record(spark, tag={"status": "failed", "error": repr(error)})
            try:
                self.close_log(spark)
            except (OSError, Py4JError, PySparkException):
                log.warning(
                    "The log of run %d stays open; it can be read all the same.",
                    self.run_id,
                )
            raise


def _read_log_entries(
    spark: SparkSession, file_format: str, folders: list[str]
) -> DataFrame:
    existing_folders = list(filter(Files(spark).exists, folders))
    return spark.read.load(existing_folders, file_format, SCHEMAS["run_log"]).drop(
        "attempt"
    )


def _union_open_entries(closed_df: DataFrame, open_folders: list[str]) -> DataFrame:
    open_df = _read_log_entries(closed_df.sparkSession, "json", open_folders)
    return (
        open_df.unionByName(closed_df)
        if open_df.inputFiles()
        else closed_df.select(*open_df.columns)
    )


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return all entries in a log folder, with the schema that ``operators.runs`` expects."""
    closed_df = _read_log_entries(spark, "parquet", [f"{folder}/closed"])
    closed_attempts = {
        "-".join(re.search(r"=(\d+)/attempt=(\d+)/[^/]*$", path).groups())
        for path in closed_df.inputFiles()
    }
    open_attempts = set(Files(spark).names(f"{folder}/open")) - closed_attempts
    return _union_open_entries(
        closed_df, [f"{folder}/open/{name}" for name in sorted(open_attempts)]
    )


def current_models(spark: SparkSession, root: str) -> VersionedFolder:
    """Return the versioned folder of published models. The current version is used for scoring."""
    return VersionedFolder(spark, f"{root}/current")


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the current model of an artifact root, falling back to a model saved directly at ``location``."""
    published_models = current_models(spark, location)
    return PipelineModel.load(
        f"{published_models.current()}/{MODEL}"
        if published_models.exists()
        else location
    )
