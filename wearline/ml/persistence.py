"""Save and load the library's Spark ML stages, standalone or inside a ``PipelineModel``."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from wearline.layout import Layout
from wearline.sources.files import Files

# Spark reads a saved stage's class name from this file.
METADATA_FILE = "metadata/part-00000"


class Stage(MLWritable, MLReadable):
    """Base class for dataclass estimators and transformers whose fields are serialized as JSON."""

    def __post_init__(self) -> None:
        super().__init__()

    def _save_state(self, path: str) -> dict[str, Any]:
        """Return the state to store in the metadata. Stages that hold a DataFrame also write it under ``path``."""
        return asdict(self)

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> Stage:
        return cls(**state)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self._stage)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "state": self._stage._save_state(path),
        }
        Files(self.sparkSession).write_json(f"{path}/{METADATA_FILE}", metadata)


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Stage:
        state = Files(self.sparkSession).read_json(f"{path}/{METADATA_FILE}")["state"]
        if "layout" in state:
            state["layout"] = Layout(**state["layout"])
        return self._kind._load_state(self.sparkSession, path, state)
