"""Mirror the runs under an artifact root to an archive, where each can be read or restored independently.

An artifact is a direct subfolder of a run: ``runs/<id>/<artifact>``, or ``runs/run=<id>/artifact=<name>`` when Spark
wrote many runs at once. Each archived artifact has an ``ARCHIVE_MARKER`` file, which is empty during an update.
Nothing is ever deleted from the archive, so it retains files that have been removed from the root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import to_column_map, ident, literal, to_aliased_columns
from wearline.operators.metrics import RUN
from wearline.plans.staging import materialize, run_concurrently
from wearline.sources.files import SUCCESS_MARKER, Files
from wearline.sources.trees import (
    add_to_tables,
    copy_files,
    list_files,
    read_tables,
    write_small_files,
)

log = logging.getLogger(__name__)

ARCHIVE_MARKER = "_ARCHIVED"
ADDED = "added"
UPDATED = "updated"
UNCHANGED = "unchanged"

# The value Spark uses for null in a partition folder name.
_NULL_RUN_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_IS_ARCHIVE_MARKER = f"endswith(name, '/{ARCHIVE_MARKER}')"
_ARTIFACT_FOLDER = "nullif(regexp_extract(name, '^([^/]+/[^/]+)/', 1), '')"


def append_run_artifacts(df: DataFrame, root: str, artifact: str) -> None:
    """Append each run's rows to a Parquet table in that run's folder. Existing files are left unchanged."""
    run_expr = f"coalesce(STRING({RUN}), '{_NULL_RUN_PARTITION}')"
    add_to_tables(
        df,
        f"{root}/runs",
        f"'run=' || {run_expr} || {literal(f'/artifact={artifact}')}",
    )
    Files(df.sparkSession).create_marker(f"{root}/runs/{SUCCESS_MARKER}")


def mirror_runs(spark: SparkSession, root: str, archive: str) -> DataFrame:
    """Copy all run files whose archived copy is missing, differs in size, or is not newer than the source.

    Returns one row per run and artifact with ``n_files``, ``n_bytes``, ``n_copied`` and ``outcome``. An interrupted
    sync does not mark its artifacts as complete, and the next one copies only what is still missing.
    """
    source, target = f"{root}/runs", f"{archive}/runs"
    if not Files(spark).exists(source):
        raise FileNotFoundError(f"There are no runs below {root}.")
    source_files, archived_files = run_concurrently(
        spark, [lambda: list_files(spark, source), lambda: list_files(spark, target)]
    )
    copies = archived_files.toDF("name", "copy_size", "copied_at")
    joined = source_files.filter(
        f"contains(name, '/') AND NOT {_IS_ARCHIVE_MARKER}"
    ).join(copies, "name", "left")
    needs_copy = "copy_size IS NULL OR copy_size != size OR copied_at <= modified"
    files = materialize(
        joined.select(
            "name",
            "size",
            *to_aliased_columns(folder=_ARTIFACT_FOLDER, is_due=needs_copy),
        )
    )

    aggregations = to_aliased_columns(
        n_files="count(*)", n_bytes="sum(size)", n_copied="count_if(is_due)"
    )
    markers = archived_files.filter(_IS_ARCHIVE_MARKER).select(
        *to_aliased_columns(folder=_ARTIFACT_FOLDER, is_sealed="size > 0")
    )
    outcome_expr = f"IF(is_sealed IS NULL, '{ADDED}', IF(is_sealed AND n_copied = 0, '{UNCHANGED}', '{UPDATED}'))"
    artifacts = (
        files.dropna(subset="folder")
        .groupBy("folder")
        .agg(*aggregations)
        .join(markers, "folder", "left")
    )
    artifacts = materialize(artifacts.withColumns(to_column_map(outcome=outcome_expr)))

    def write_markers(condition: str, content_expr: str) -> None:
        marker_files = artifacts.filter(condition).select(
            *to_aliased_columns(
                name=f"folder || '/{ARCHIVE_MARKER}'", content=content_expr
            )
        )
        write_small_files(marker_files, target)

    write_markers(f"outcome = '{UPDATED}'", "''")
    log.info(
        "Copied %d files to %s",
        copy_files(files.filter("is_due"), source, target),
        archive,
    )
    write_markers(f"outcome != '{UNCHANGED}'", "to_json(struct(n_files, n_bytes))")
    run_expr, artifact_expr = (
        f"substring_index(split_part(folder, '/', {segment}), '=', -1)"
        for segment in (1, 2)
    )
    key_columns = to_aliased_columns(
        {RUN: f"try_cast({run_expr} AS BIGINT)"}, artifact=artifact_expr
    )
    return artifacts.select(*key_columns, "outcome", "n_files", "n_bytes", "n_copied")


def find_artifact_folder(
    spark: SparkSession, root: str, run_id: int, artifact: str
) -> str:
    """Return the path of a run's artifact in a root or an archive, without listing other runs."""
    return _find_child_folder(
        spark,
        _find_child_folder(spark, f"{root}/runs", "run", run_id),
        "artifact",
        artifact,
    )


def _find_child_folder(
    spark: SparkSession, parent: str, partition_key: str, name: object
) -> str:
    for path in filter(
        Files(spark).exists, (f"{parent}/{name}", f"{parent}/{partition_key}={name}")
    ):
        return path
    raise FileNotFoundError(f"There is no {partition_key} {name} in {parent}.")


def restore_run(spark: SparkSession, archive: str, run_id: int, root: str) -> str:
    """Copy a completely archived run to a root where it does not exist yet, and return its new folder."""
    source = _find_child_folder(spark, f"{archive}/runs", "run", run_id)
    target = f"{root}/runs/{source.rpartition('/')[2]}"
    files = list_files(spark, source)
    if Files(spark).exists(target):
        raise FileExistsError(target)
    by_artifact = files.filter("contains(name, '/')").groupBy(
        *to_aliased_columns(artifact="split_part(name, '/', 1)")
    )
    if (
        incomplete := by_artifact.agg(
            *to_aliased_columns(is_sealed=f"some({_IS_ARCHIVE_MARKER} AND size > 0)")
        )
        .filter("NOT is_sealed")
        .first()
    ):
        raise FileNotFoundError(
            f"The {incomplete.artifact} of run {run_id} is not completely archived."
        )
    copy_files(files.filter(f"NOT {_IS_ARCHIVE_MARKER}"), source, target)
    return target


def read_run_artifacts(
    spark: SparkSession, root: str, artifact: str, schema: str
) -> DataFrame:
    """Read one artifact written by ``append_run_artifacts`` across all runs of a root or an archive."""
    is_artifact_file = f"split_part(name, '/', 2) = {literal(f'artifact={artifact}')} AND endswith(name, '.parquet')"
    return read_tables(
        list_files(spark, f"{root}/runs").filter(is_artifact_file),
        f"{root}/runs",
        schema,
    )


def summarize_artifact_by_run(df: DataFrame, time_col: str) -> DataFrame:
    """Return ``n_rows``, ``n_distinct`` and the range of ``time_col`` (``first_at``, ``last_at``) for each run."""
    distinct_rows = df.groupBy(*map(ident, df.columns)).agg(
        *to_aliased_columns(_copies="count(*)")
    )
    return distinct_rows.groupBy(RUN).agg(
        *to_aliased_columns(
            n_rows="sum(_copies)",
            n_distinct="count(*)",
            first_at=f"min({ident(time_col)})",
            last_at=f"max({ident(time_col)})",
        )
    )
