"""Tests on small synthetic fleets that the large-fleet plans return the same results without shuffling wide rows."""

from __future__ import annotations

import threading

import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array

from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.test_models import BASELINE_RMSE, FEW_SENSORS
from wearline.jobs.loading import append_monthly_loads
from wearline.ml.families import RANDOM_FOREST, candidate
from wearline.ml.fitting import prepare_training_data
from wearline.operators.metrics import regression_metrics
from wearline.operators.temporal import OutputPartitioning, rolling_statistics
from wearline.plans.joins import SkewAwareLookup, sift
from wearline.plans.sizing import STORED_VALUES_SETTING
from wearline.queries import inputs
from wearline.sources import stores

FOREST = candidate(RANDOM_FOREST, trees=3, depth=4)


@pytest.fixture(scope="module")
def frugal(spark):
    """A session that treats every feature table as too large to materialise."""
    session = spark.newSession()
    session.conf.set(STORED_VALUES_SETTING, "0")
    return session


@pytest.fixture
def stored_columns(spark, monkeypatch):
    """The names of all columns that have been checkpointed."""
    df_class = type(spark.range(0))
    checkpointed_columns = set()
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or original_checkpoint(df),
    )
    return checkpointed_columns


def test_large_fleet_training_is_deterministic_without_checkpointing_features(
    spark, frugal, sound_data, stored_columns
):
    def collect_feature_rows(df):
        return collect_sorted_rows(
            df.withColumn("features", vector_to_array("features"))
        )

    train_df = inputs.load_series_readings(frugal, sound_data, "train")
    vectors_df, repartitioned_df = (
        prepare_training_data(df, FEW_SENSORS)[1]
        for df in (train_df, train_df.repartition(3, "sensor_2"))
    )
    assert not stored_columns & {
        "features",
        "sensor_2_rmean5",
    } and "Exchange" not in get_physical_plan(vectors_df)
    assert (
        vectors_df.select("record_id").collect()
        == repartitioned_df.select("record_id").collect()
    )
    assert_same_rows(
        collect_feature_rows(vectors_df),
        collect_feature_rows(
            prepare_training_data(
                inputs.load_series_readings(spark, sound_data, "train"), FEW_SENSORS
            )[1]
        ),
    )
    assert (
        regression_metrics(FOREST.learner("rul").fit(vectors_df).transform(vectors_df))
        .first()
        .rmse
        < 0.6 * BASELINE_RMSE
    )


def test_join_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id")
    keys_df = df.filter("id % 10 = 0").selectExpr("INT(key) AS key")
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in sift(df, keys_df, ["key"])
    )
    assert (
        set(range(0, 20_000, 10)) <= candidate_ids
        and len(candidate_ids) < 3000
        and unmatched_ids == set(range(20_000)) - candidate_ids
    )


def test_conflict_detection_joins_only_readings_with_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    join_row_counts = []
    original_attach = SkewAwareLookup.attach
    monkeypatch.setattr(
        SkewAwareLookup,
        "attach",
        lambda *args: join_row_counts.append(args[1].count()) or original_attach(*args),
    )
    readings_df = spark.range(1010).selectExpr(
        "id AS record_id",
        "'train' AS split",
        "STRING(NULL) AS subset",
        "id % 10 AS unit_number",
        "id % 1000 AS time_in_cycles",
        "make_timestamp_ntz(2025, 1 + INT(id DIV 600), 1, 0, 0, 0) AS loaded_at",
        *(f"DOUBLE(id > 1005) AS {name}" for name in FEW_SENSORS.measures),
    )
    report_df = append_monthly_loads(readings_df, str(tmp_path), FEW_SENSORS)
    assert [row[1:] for row in collect_sorted_rows(report_df)] == [
        (600, 600, 0, 0, 600),
        (410, 400, 10, 4, 1000),
    ]
    assert max(join_row_counts) < 50


def test_stored_tables_use_zstd_compression(spark, tmp_path):
    stores.KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(10))
    (file,) = tmp_path.glob("rows/*/*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("by_number", [False, True])
def test_output_partitioning_shuffles_once_with_or_without_series_splitting(
    spark, strained, by_number
):
    for session in (spark, strained):
        readings_df = session.range(300).selectExpr(
            "id AS record_id",
            "STRING(id % 2) AS split",
            "STRING(id % 2) AS subset",
            "id % 2 AS unit_number",
            "id DIV 2 AS time_in_cycles",
            "id * id AS sensor_2",
        )
        partitioning = OutputPartitioning(3, by_number=by_number)
        partitioned_df = rolling_statistics(
            readings_df, ["sensor_2"], ["diff"], ["record_id"], placement=partitioning
        )
        assert get_physical_plan(partitioned_df).count("Exchange") == 1
