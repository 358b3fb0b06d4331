"""Tests that store writes are atomic: readers never see a partial write."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import get_physical_plan, collect_sorted_rows
from wearline.plans.staging import create_literal_df
from wearline.sources.stores import (
    PARTITION_COLUMN,
    DeduplicatingStore,
    KeyedTable,
    MultiTableStore,
    VersionedFolder,
    range_bucket_sql,
    write_partition_if_absent,
)


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "key string, value int")


def make_failing_df(spark):
    return spark.range(0, 4, 1, 2).selectExpr(
        "STRING(id) AS key", "IF(id < 3, 0, raise_error('disk full')) AS value"
    )


def test_uncommitted_version_never_becomes_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish(status="PASS") as first_version:
        assert not folder.exists()
    with pytest.raises(OSError), folder.publish():
        raise OSError("disk full")
    assert (folder.current(), folder.note(first_version)) == (
        first_version,
        {"status": "PASS"},
    )
    with folder.publish() as third_version:
        assert folder.current() == first_version
    assert list(folder.versions()) == [third_version, first_version]


def test_append_deduplicates_by_key_even_after_failed_load(spark, tmp_path):
    store = DeduplicatingStore(
        spark, str(tmp_path), pairs(spark).schema, ["key"], "json"
    )
    assert store.read().isEmpty()
    assert store.append(
        pairs(spark, ("a", 2), ("a", 1), (None, 3)), first_by="value"
    ) == {"rows": 2}
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.append(make_failing_df(spark))
    assert store.append(pairs(spark, ("a", 9), (None, 9), ("0", 4))) == {"rows": 1}
    assert set(collect_sorted_rows(store.read())) == {("a", 1), (None, 3), ("0", 4)}


@pytest.mark.parametrize("partition_by", [["key"], []])
def test_upserts_replace_and_delete_by_key(spark, tmp_path, partition_by):
    table = KeyedTable(spark, str(tmp_path), ["key"], partition_by)
    table.upsert(pairs(spark, ("a", 1), ("a", 2), ("b", 1), (None, 1), ("c", 1)))
    initial_snapshot = table.read()
    table.upsert(
        pairs(spark, ("a", 3), (None, 3)),
        delete=pairs(spark, ("a", 0), ("b", 0), ("c", 0)),
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(make_failing_df(spark))
    for _ in range(2):
        assert collect_sorted_rows(table.upsert(pairs(spark, ("b", 4)))) == [("b", 4)]
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 4), (None, 3)]
    assert initial_snapshot.count() == 5


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], [range_bucket_sql("INT(key)", 10_000)]
    )
    table.upsert(
        spark.range(50_000).selectExpr("STRING(id) AS key", "INT(id) AS value")
    )
    initial_paths = table.paths()
    for step in range(3):
        table.upsert(pairs(spark, ("7", -step)), delete=pairs(spark, (str(step), 0)))
    assert (
        len(initial_paths) == len(table.paths()) == 5
        and len(set(initial_paths) - set(table.paths())) == 1
    )
    parquet_df = spark.read.parquet(*table.paths())
    assert (
        collect_sorted_rows(parquet_df.filter("value < 5"))
        == [("3", 3), ("4", 4), ("7", -2)]
        and parquet_df.count() == 49_997
    )
    assert (
        "Join" not in get_physical_plan(table.read())
        and get_physical_plan(table.read()).count("FileScan") == 1
    )


def test_deletes_partitions_with_empty_or_special_character_names(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["key"])
    special_df = pairs(spark, ("a/b=c %", 1), ("", 1))
    table.upsert(special_df)
    table.upsert(pairs(spark), delete=special_df)
    assert (
        table.paths() == []
        and table.read().columns == special_df.columns
        and table.read(near=special_df).isEmpty()
    )


def test_append_prunes_partitions_using_original_partition_spec(spark, tmp_path):
    def open_store(bucket_width):
        return DeduplicatingStore(
            spark,
            str(tmp_path),
            incoming_df.schema,
            ["key"],
            "parquet",
            [range_bucket_sql("INT(key)", bucket_width)],
        )

    incoming_df = pairs(spark, ("5", 2), ("150", 2), ("999", 2))
    open_store(25).append(pairs(spark, *((str(key), 0) for key in range(100))))
    open_store(7).append(pairs(spark, *((str(key), 1) for key in range(200))))
    assert open_store(
        7
    ).read().count() == 200 and f"PartitionFilters: [{PARTITION_COLUMN}#" in get_physical_plan(
        open_store(7).read(near=incoming_df)
    )
    unrelated_files = list(tmp_path.glob(f"rows/*/{PARTITION_COLUMN}=[!06]/*.parquet"))
    for file in unrelated_files:
        file.write_text("Made unreadable for the test, so that opening it is an error.")
    assert len(unrelated_files) == 6 and open_store(7).append(incoming_df) == {
        "rows": 1
    }


def test_partition_write_is_atomic_and_does_not_overwrite(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_partition_if_absent(make_failing_df(spark), f"{tmp_path}/batch=0")
    for value in (1, 2):
        write_partition_if_absent(pairs(spark, ("a", value)), f"{tmp_path}/batch=0")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [("a", 1, 0)]


def test_republishing_replaces_only_that_key_across_all_tables(spark, tmp_path):
    store = MultiTableStore(spark, str(tmp_path), "key")
    for tables in (
        {"x": [("a", 1), ("b", 1)], "y": [("a", 1), ("b", 1)]},
        {"x": [("b", 2)], "y": []},
    ):
        with store.publish() as folder:
            for name, rows in tables.items():
                store.divided(pairs(spark, *rows)).write.partitionBy(
                    PARTITION_COLUMN
                ).parquet(f"{folder}/{name}")
    assert [
        collect_sorted_rows(spark.read.parquet(*store.paths(name))) for name in "xy"
    ] == [[("a", 1), ("b", 2)], [("a", 1)]]
