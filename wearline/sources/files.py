"""File system utilities for any storage that Spark can access. Nothing here deletes or overwrites a file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

# Marker files that signal a fully written directory: Spark's for a table, and ours for a version.
SUCCESS_MARKER = "_SUCCESS"
COMPLETE_MARKER = "_COMPLETE"
# Characters that make Spark's readers treat a path as a glob.
WILDCARD_PATTERN = r"[*?\[\]{}\\]"


class Files:
    """Wrapper around the Hadoop FileSystem API for marker files, small JSON files and directory listings."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def depth(self, path: str) -> int:
        """Return the number of path components, counted from the file system root."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).depth()

    def shared_depth(self, patterns: Iterable[str]) -> int:
        """Return the depth, from the file system root, of the glob patterns' common wildcard-free prefix."""

        def get_prefix_components(pattern: str) -> list[str]:
            fs, hadoop_path = self._locate(pattern)
            prefix = re.sub(
                f"[^/]*{WILDCARD_PATTERN}.*",
                "",
                fs.makeQualified(hadoop_path).toUri().getPath(),
            )
            return list(filter(None, prefix.split("/")))

        return len(os.path.commonprefix(list(map(get_prefix_components, patterns))))

    def arrow_uri(self, path: str) -> str:
        """Return an absolute URI for the path that PyArrow can resolve inside a task."""
        fs, hadoop_path = self._locate(path)
        return re.sub(
            "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def create_marker(self, path: str) -> bool:
        """Create an empty file, or return False if it already exists."""
        fs, hadoop_path = self._locate(path)
        return fs.createNewFile(hadoop_path)

    def head(self, path: str, num_bytes: int) -> bytes:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, path: str, *records: Any) -> None:
        """Write records as JSON Lines. The file must not already exist."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(
                "".join(json.dumps(record) + "\n" for record in records).encode()
            )

    def add_json(self, folder: str, name: str, records: Iterable[Any]) -> None:
        """Write JSON Lines to a hidden file, then rename it so concurrent readers never see a partial file."""
        self.write_json(f"{folder}/.{name}", *records)
        self.reveal(f"{folder}/.{name}", f"{folder}/{name}")

    def reveal(self, staging_path: str, path: str) -> None:
        """Rename a hidden staging file or directory to its final path."""
        fs, hadoop_path = self._locate(staging_path)
        if not fs.rename(hadoop_path, self._path_class(path)):
            raise OSError(f"Could not create {path}.")
