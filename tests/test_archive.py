"""Tests for listing and mirroring directory trees, and for the run log."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.compare import get_physical_plan, collect_sorted_rows
from wearline.jobs import archive
from wearline.jobs.runs import Run, read_run_log
from wearline.plans.staging import create_literal_df


def write(root, files):
    for name, content in files.items():
        (root / "runs" / name).parent.mkdir(parents=True, exist_ok=True)
        (root / "runs" / name).write_bytes(content)


def read_folder_contents(folder):
    paths = (
        path
        for path in Path(folder).rglob("[!.]*")
        if path.is_file() and path.name != archive.ARCHIVE_MARKER
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def run_mirror(spark, tmp_path):
    report_df = archive.mirror_runs(spark, f"{tmp_path}/root", f"{tmp_path}/store")
    return {
        (row.run_id, row.artifact): (row.outcome, row.n_copied)
        for row in report_df.collect()
    }


def test_only_new_and_changed_files_are_copied(spark, tmp_path):
    write(
        tmp_path / "root",
        {
            "1/_STARTED": b"",
            "1/log/a": b"one",
            "1/model/in/b.gz": b"\x00\xff",
            "2/log/a": b"old",
        },
    )
    assert run_mirror(spark, tmp_path) == dict.fromkeys(
        [(1, "log"), (1, "model"), (2, "log")], ("added", 1)
    )
    write(tmp_path / "root", {"1/log/b": b"two", "2/log/a": b"new", "3/log/a": b""})
    assert run_mirror(spark, tmp_path) == {
        (1, "log"): ("updated", 1),
        (1, "model"): ("unchanged", 0),
        (2, "log"): ("updated", 1),
        (3, "log"): ("added", 1),
    }
    assert set(run_mirror(spark, tmp_path).values()) == {("unchanged", 0)}
    assert read_folder_contents(tmp_path / "store") == read_folder_contents(
        tmp_path / "root"
    )


def test_restores_only_requested_run_with_identical_rows(spark, tmp_path):
    df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (1, None), (2, "b")], "run_id bigint, text string"
    )
    for _ in range(2):
        archive.append_run_artifacts(df, f"{tmp_path}/root", "log")
    assert run_mirror(spark, tmp_path) == {
        (1, "log"): ("added", 2),
        (2, "log"): ("added", 2),
    }
    archive.restore_run(spark, f"{tmp_path}/store", 1, f"{tmp_path}/back")
    restored_df = spark.read.parquet(
        archive.find_artifact_folder(spark, f"{tmp_path}/back", 1, "log")
    )
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        df.union(df).filter("run_id = 1")
    )
    with pytest.raises(FileNotFoundError, match="no run 2"):
        archive.find_artifact_folder(spark, f"{tmp_path}/back", 2, "log")


def test_closed_log_is_compacted_to_one_partition_and_open_log_is_readable(
    spark, tmp_path
):
    finished, resumed, running = runs = [
        Run.start(spark, str(tmp_path)) for _ in range(3)
    ]
    assert read_run_log(spark, finished.log_folder).isEmpty()
    for run in runs:
        for step in range(20):
            run.record(spark, "adaboost", metric={f"rmse_{step}": step})
    rows_before_close = collect_sorted_rows(read_run_log(spark, finished.log_folder))
    finished.close_log(spark)
    resumed.close_log(spark)
    for file in tmp_path.glob(f"run_log/open/{finished.run_id}-1/*.json"):
        file.write_text("Made unreadable for the test, so that reading it would show.")
    assert (
        collect_sorted_rows(read_run_log(spark, finished.log_folder))
        == rows_before_close
        and len(rows_before_close) == 60
    )

    resumed.record(spark, tag={"status": "running"})
    assert [run.read_log(spark).count() for run in runs] == [20, 21, 20]
    assert len(finished.read_log(spark).inputFiles()) == 1
    single_run_df = read_run_log(spark, running.log_folder).filter(
        f"run_id = {resumed.run_id}"
    )
    assert (
        "PartitionFilters: [isnotnull(run_id" in get_physical_plan(single_run_df)
        and single_run_df.count() == 21
    )


def test_artifacts_are_listed_and_read_on_executors_and_failed_append_adds_no_rows(
    spark, tmp_path
):
    df = spark.range(0, 60, 1, 2).selectExpr(
        "nullif(id % 20, 0) AS run_id",
        "IF(id % 3 = 0, NULL, 'é' || id) AS text",
        "IF(id % 4 = 0, DOUBLE('nan'), nullif(id, 1)) AS score",
        "TIMESTAMP_NTZ '1500-01-02 03:04:05.000006' AS at",
    )
    archive.append_run_artifacts(df, str(tmp_path), "log")
    archive.append_run_artifacts(df.limit(3), str(tmp_path), "trials")
    with pytest.raises(Exception, match="disk full"):
        archive.append_run_artifacts(
            df.filter("assert_true(text != 'é59', 'disk full') IS NULL"),
            str(tmp_path),
            "log",
        )
    artifacts_df = archive.read_run_artifacts(
        spark, str(tmp_path), "log", df.schema.toNullable().toDDL()
    )
    assert (
        sorted(map(repr, artifacts_df.collect())) == sorted(map(repr, df.collect()))
        and not artifacts_df.inputFiles()
    )
