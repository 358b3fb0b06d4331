"""Shared temporary directories that tasks can access with local file I/O."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from wearline.plans.staging import shared_folder
from wearline.sources.files import Files


@contextmanager
def mounted_folder(spark: SparkSession, purpose: str) -> Iterator[str | None]:
    """Yield a temporary directory in the shared folder, deleted on exit, or None if that folder is not a mount."""
    uri = Files(spark).arrow_uri(shared_folder(spark))
    if not uri.startswith("file:"):
        yield None
        return
    fs, parent_dir = FileSystem.from_uri(uri)
    fs.create_dir(parent_dir)
    temp_dir = tempfile.mkdtemp(prefix=f"{purpose}-", dir=parent_dir)
    try:
        # Copy the parent's permissions because executors may run as another user.
        shutil.copymode(parent_dir, temp_dir)
        yield temp_dir
    finally:
        shutil.rmtree(temp_dir, ignore_errors=True)
