"""Tests for checkpoints written during training and scoring, using large-fleet plans on small synthetic fleets."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from tests import fleets
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.test_binned_forest import as_large_fleet
from tests.test_large_fleets import FOREST
from tests.test_models import FEW_SENSORS
from wearline.jobs.scoring import score_uploads
from wearline.ml.fitting import fit_model, prepare_training_data
from wearline.ml.preprocessing import CorrelationPruner
from wearline.operators.readings import get_valid_readings
from wearline.operators.temporal import OutputPartitioning, rolling_statistics
from wearline.plans.sizing import UNBINNED_VALUES_SETTING
from wearline.plans.staging import materialize, materialize_compressed
from wearline.queries import inputs
from wearline.streaming import arrivals


def test_compressed_checkpoint_preserves_rows_and_partitioning_and_is_smaller(
    spark, rough_data
):
    def get_latest_checkpoint_size():
        checkpoint_dir = Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        )
        latest = max(
            checkpoint_dir.glob("rdd-*"),
            key=lambda path: int(path.name.removeprefix("rdd-")),
        )
        return sum(part.stat().st_size for part in latest.glob("part-*"))

    def collect_with_partition_ids(df):
        return df.selectExpr("spark_partition_id()", "to_json(struct(*))").collect()

    df = (
        inputs.load_telemetry(spark, rough_data)
        .repartition(2, "unit_number")
        .sortWithinPartitions("record_id")
    )
    uncompressed_df = materialize(df)
    uncompressed_bytes = get_latest_checkpoint_size()
    compressed_df = materialize_compressed(df)
    compressed_bytes = get_latest_checkpoint_size()
    assert (
        collect_with_partition_ids(compressed_df)
        == collect_with_partition_ids(uncompressed_df)
        and compressed_df.schema == uncompressed_df.schema
        and compressed_bytes < uncompressed_bytes
    )
    assert materialize_compressed(df.limit(0)).isEmpty()


def test_pruning_and_training_share_one_shuffle_for_large_fleet(
    spark, sound_data, monkeypatch
):
    plans, original_fit = [], CorrelationPruner.fit
    monkeypatch.setattr(
        CorrelationPruner,
        "fit",
        lambda pruner, df: plans.append(get_physical_plan(df))
        or original_fit(pruner, df),
    )
    prepare_training_data(
        get_valid_readings(as_large_fleet(spark, sound_data)[0], "train"), FEW_SENSORS
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]


@pytest.fixture(scope="module")
def saved_model(spark, sound_data, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('saved')}/model"
    fit_model(
        get_valid_readings(as_large_fleet(spark, sound_data)[0], "train"),
        FOREST,
        FEW_SENSORS,
    ).save(path)
    return path


@pytest.fixture
def unpacked_columns(spark, monkeypatch):
    """Record the names of all columns that are checkpointed directly rather than inside a compressed batch."""
    df_class = type(spark.range(0))
    checkpointed_columns = set()
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or original_checkpoint(df),
    )
    return checkpointed_columns


@pytest.fixture
def content():
    return fleets.format_upload_text(
        fleets.make_engine_readings(random.Random(9), "test", "FD001", 1, 40)
    )


@pytest.fixture
def uploads(spark, content, tmp_path):
    (tmp_path / "inbox").mkdir()
    fleets.write_table(
        tmp_path / "inbox" / "1.parquet", "upload_files", fleets.make_uploads([content])
    )
    return spark.read.parquet(f"{tmp_path}/inbox")


def assert_rul_decreases(scores_df):
    predictions = [
        row[1] for row in collect_sorted_rows(scores_df, "row_no", "prediction")
    ]
    assert len(predictions) == 40 and predictions[0] > predictions[-1]


def test_upload_scoring_uses_compressed_checkpoint(
    saved_model, uploads, unpacked_columns, tmp_path
):
    assert_rul_decreases(
        score_uploads(uploads, saved_model, f"{tmp_path}/scores").predictions.read()
    )
    assert "sensor_2" not in unpacked_columns


def test_stream_scoring_writes_only_compressed_checkpoints(
    spark, saved_model, uploads, unpacked_columns, tmp_path
):
    stream = spark.readStream.schema(uploads.schema).parquet(f"{tmp_path}/inbox")
    assert_rul_decreases(
        arrivals.score_uploads(stream, saved_model, f"{tmp_path}/scores").result()
    )
    assert "sensor_2" not in unpacked_columns


def test_training_and_stream_scoring_delete_compressed_checkpoints(
    spark, sound_data, uploads, monkeypatch, tmp_path
):
    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if df.columns == ["batch"]:
            checkpoint_paths.append(
                Path(
                    checkpointed_df._jdf.logicalPlan()
                    .rdd()
                    .getCheckpointFile()
                    .get()
                    .removeprefix("file:")
                )
            )
        return checkpointed_df

    checkpoint_paths = []
    original_checkpoint = type(uploads).checkpoint
    monkeypatch.setattr(type(uploads), "checkpoint", checkpoint_spy)
    fit_model(
        get_valid_readings(as_large_fleet(spark, sound_data)[0], "train"),
        FOREST,
        FEW_SENSORS,
    ).save(f"{tmp_path}/model")
    stream = spark.readStream.schema(uploads.schema).parquet(f"{tmp_path}/inbox")
    assert_rul_decreases(
        arrivals.score_uploads(
            stream, f"{tmp_path}/model", f"{tmp_path}/scores"
        ).result()
    )
    assert len(checkpoint_paths) >= 2 and not any(
        path.exists() for path in checkpoint_paths
    )


def test_multi_pass_partitioning_preserves_rolling_statistics(spark, strained):
    for session in (spark, strained):
        df = session.range(900).selectExpr(
            "id AS record_id",
            "STRING(id % 3) AS split",
            "STRING(id % 3) AS subset",
            "id % 9 AS unit_number",
            "id DIV 9 AS time_in_cycles",
            "id * id AS sensor_2",
        )
        args = df, ["sensor_2"], ["diff", "rmean3"], ["record_id"]
        partitioned_df = rolling_statistics(
            *args, placement=OutputPartitioning(4, stored=True, waves=2)
        )
        assert_same_rows(
            collect_sorted_rows(partitioned_df),
            collect_sorted_rows(rolling_statistics(*args)),
        )
        assert partitioned_df.rdd.getNumPartitions() == 4


@pytest.fixture
def middling(spark, sound_data, monkeypatch):
    """Return a session where the fleet is at the size limit for one Spark ML fit, with tree regressors patched to fail."""
    session = spark.newSession()
    vectors_df = prepare_training_data(
        inputs.load_series_readings(spark, sound_data, "train"), FEW_SENSORS
    )[1]
    session.conf.set(
        UNBINNED_VALUES_SETTING,
        str(vectors_df.count() * len(vectors_df.first().features)),
    )
    for estimator_class in (DecisionTreeRegressor, GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(estimator_class, "_fit", None)
    return session
