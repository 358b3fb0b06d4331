"""Tests for readers and writers. The malformed files and documents used here are synthetic."""

from __future__ import annotations

import csv
import json
import logging
import math
import random

import pytest

from tests import fleets
from tests.compare import assert_same_rows, collect_sorted_rows
from wearline.jobs.exports import export_csv
from wearline.jobs.loading import append_monthly_loads, document_store, load_deliveries
from wearline.plans.staging import create_literal_df
from wearline.queries import inputs
from wearline.sources import delimited, deliveries
from wearline.sources.stores import VersionedFolder
from wearline.sources.tables import read_table


def make_text_df(spark, texts, schema):
    return create_literal_df(spark, list(enumerate(texts)), schema)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded\t",
        'a"b',
        '""',
        "a,b",
        "\\N",
        "null",
        "back\\slash\\",
        "#1",
    ]
    texts += ["two\nlines", "\r", "x\r\ny"]
    rows = [(row_id, text, 0.1 * row_id + 1e-13) for row_id, text in enumerate(texts)]
    df = create_literal_df(spark, rows, "id int, text string, value double")
    delimited.write_csv(df, str(tmp_path / "csv"))
    for reader in (delimited.read_csv, delimited.read_back_csv):
        assert (
            collect_sorted_rows(reader(spark, str(tmp_path / "csv"), df.schema)) == rows
        )
    assert delimited.read_csv(spark, str(tmp_path / "csv")).dtypes == df.dtypes


def test_csv_export_ignores_missing_columns(spark, sound_data, tmp_path):
    exported_df = export_csv(
        inputs.load_telemetry(spark, sound_data),
        str(tmp_path / "csv"),
        ["sensor_1", "no_such_column"],
    )
    assert "sensor_1" not in exported_df.columns and "sensor_2" in exported_df.columns
    assert {path.name for path in (tmp_path / "csv").glob("dataset=*")} == {
        "dataset=train",
        "dataset=test",
    }


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    (tmp_path / "17").mkdir()
    (tmp_path / "17" / "RUL_FD001.txt").write_text(
        "".join(f"{3 * unit} \r\n\n" for unit in range(1, 10_001))
    )
    truth_df = deliveries.extract_truth(
        deliveries.read_delivery_folders(session, str(tmp_path))
    )
    expected = [(17, unit, 2 * unit - 1, 3 * unit) for unit in range(1, 10_001)]
    assert (
        collect_sorted_rows(truth_df, "delivery_id", "unit_number", "line_no", "rul")
        == expected
    )


def test_similarly_named_folders_are_distinct_deliveries(spark, tmp_path):
    root = tmp_path / "in box"
    folder_names = ["north/7", "south/7", "07", "7"]
    for rul, name in enumerate(folder_names):
        files = {"test_FD001.txt": [f"1 1 {rul}"], "RUL_FD001.txt": [str(rul)]}
        fleets.write_delivery_folder(root / name, fleets.make_file_lines(0, files))
    fleets.write_delivery_folder(
        root / "8", fleets.make_file_lines(0, {"readme.md": ["Nothing was measured."]})
    )

    lines = deliveries.read_delivery_folders(spark, f"{root}/")
    assert load_deliveries(lines, f"{tmp_path}/store") == {
        "train": 0,
        "test": 4,
        "truth": 4,
    }
    stored_df = (
        document_store(spark, f"{tmp_path}/store")
        .read()
        .groupBy("delivery_id", "unit_number")
        .max("ops_1", "rul")
    )
    assert collect_sorted_rows(stored_df.drop("delivery_id")) == [
        (1, float(rul), rul) for rul in range(4)
    ]
    assert collect_sorted_rows(
        lines.filter("delivery_id BETWEEN 0 AND 1000").select("delivery_id").distinct()
    ) == [(7,), (8,)]
    assert collect_sorted_rows(
        deliveries.list_deliveries(spark, f"{root}/north/7"), "delivery_id"
    ) == [(7,)]
    with pytest.raises(
        ValueError, match="north/7 and .*south/7 would both be delivery 7"
    ):
        deliveries.read_delivery_folders(spark, f"{root}/*th")


def test_reload_inserts_missing_rows_without_duplicates(spark, rough_data, tmp_path):
    lines = read_table(spark, rough_data, "fleet_lines")
    store_path = str(tmp_path)
    first_counts = load_deliveries(lines.filter("delivery_id = 1"), store_path)
    second_counts = load_deliveries(lines, store_path)
    assert second_counts == {"train": 5, "test": 7, "truth": 84}
    assert load_deliveries(lines, store_path) == {"train": 0, "test": 0, "truth": 0}
    stored_counts = document_store(spark, store_path).read().groupBy("dataset").count()
    assert dict(collect_sorted_rows(stored_counts)) == {
        name: first_counts[name] + second_counts[name] for name in first_counts
    }

    rejected_df = spark.read.parquet(
        f"{VersionedFolder(spark, f'{store_path}/combined').current()}/rejected"
    )
    assert_same_rows(
        collect_sorted_rows(
            rejected_df.filter("file_name = 'train_FD002.txt'"),
            "line_no",
            "rejected_because",
        ),
        [
            (6, "too_many_fields"),
            *((line_no, "unreadable_unit_or_cycle") for line_no in (5, 9, 10, 12)),
        ],
    )
    with pytest.raises(FileNotFoundError, match="no train, test or truth file"):
        load_deliveries(lines.filter("delivery_id = 3"), store_path)


def test_monthly_loads_are_idempotent(spark, rough_data, tmp_path):
    readings = inputs.load_telemetry(spark, rough_data)
    total = sum(
        row.n_inserted
        for row in append_monthly_loads(readings, str(tmp_path)).collect()
    )
    assert set(
        collect_sorted_rows(
            append_monthly_loads(readings, str(tmp_path)), "n_inserted", "n_stored"
        )
    ) == {(0, total)}
