"""Tests that a stream that crashes, restarts and receives more input matches a batch run over all the data."""

from __future__ import annotations

import itertools
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import fleets
from tests.compare import assert_matches_sql
from wearline.layout import Layout
from wearline.operators.temporal import moving_moments, rolling_statistics
from wearline.queries import exchange_sql, inputs, updates_sql
from wearline.sources.files import COMPLETE_MARKER, Files
from wearline.sources.tables import SCHEMAS, table_path
from wearline.streaming import arrivals, monitors
from wearline.streaming.runner import replay_as_stream

ONE_SENSOR = Layout(settings=(), sensors=("heat",))


def make_unit_readings(spark, cycle_filter):
    """Generate one unit's readings for the cycles from 0 to 200,000 that match a SQL predicate on ``id``."""
    key_exprs = (
        "id AS record_id",
        "'test' AS split",
        "'A' AS subset",
        "1L AS unit_number",
        "id AS time_in_cycles",
    )
    return (
        spark.range(0, 200_001, 1, 2)
        .filter(cycle_filter)
        .selectExpr(*key_exprs, "DOUBLE(id * id) AS heat")
    )


class FileStreamSource:
    """A streaming source that delivers the dirty fleet's rows in random order as three Parquet files."""

    def __init__(self, spark, folder, table):
        rows = fleets.make_dirty_fleet()[table]
        random.Random(2).shuffle(rows)
        self._folder = folder
        self._table = table
        self._parts = enumerate([rows[:150], rows[150:160], rows[160:]])
        folder.mkdir()
        self.stream = (
            spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def deliver(self, num_files):
        for number, rows in itertools.islice(self._parts, num_files):
            fleets.write_table(self._folder / f"{number}.parquet", self._table, rows)


def crash_after_commit(monkeypatch, number):
    """Fail the job right after its n-th write is committed, before the stream checkpoints the micro-batch."""
    create_marker = Files.create_marker
    commit_counter = itertools.count(1)

    def create_marker_then_crash(fs, path):
        created = create_marker(fs, path)
        if path.endswith(COMPLETE_MARKER) and next(commit_counter) == number:
            raise OSError("machine lost")
        return created

    monkeypatch.setattr(Files, "create_marker", create_marker_then_crash)


def assert_recovers_from_crash(job, sql, source, folder, data_dir):
    source.deliver(2)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        job(source.stream, folder=folder).result()
    source.deliver(1)
    assert_matches_sql(job(source.stream, folder=folder).result(), sql, data_dir)


def merge_with_crash_replay(store, batches):
    """Merge the batches, replaying the one that fails as a restarted stream would."""
    crashes = 0
    for batch in batches:
        try:
            store.merge(batch)
        except OSError:
            crashes += 1
            store.merge(batch)
    assert crashes == 1


def test_weekly_drift_recovers_from_crash(spark, rough_data, tmp_path, monkeypatch):
    monitors.save_drift_baseline(
        inputs.load_telemetry(spark, rough_data), f"{tmp_path}/baseline"
    )
    crash_after_commit(monkeypatch, 2)
    job = partial(monitors.weekly_drift, baseline_location=f"{tmp_path}/baseline")
    assert_recovers_from_crash(
        job,
        updates_sql.WEEKLY_DRIFT,
        FileStreamSource(spark, tmp_path / "feed", "telemetry"),
        str(tmp_path),
        rough_data,
    )


def test_routing_resumes_from_checkpoint(spark, rough_data, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", "fleet_documents")
    for num_files in (1, 2, 0):
        source.deliver(num_files)
        routed_df = arrivals.route_documents(source.stream, str(tmp_path)).result()
    assert_matches_sql(
        arrivals.summarize_daily_routing(routed_df),
        exchange_sql.DOCUMENTS_PER_ROUTE_AND_DAY,
        rough_data,
    )


def test_running_stddev_is_numerically_stable_for_large_values(spark, tmp_path):
    readings = [
        {"split": "train", "subset": "FD001", "sensor_2": 1e9 + step % 2}
        for step in range(300)
    ]
    data_dir = fleets.write_data_folder(
        tmp_path, {"telemetry": fleets.stored(readings)}
    )
    stream = replay_as_stream(
        spark,
        table_path(data_dir, "telemetry"),
        SCHEMAS["telemetry"],
        f"{tmp_path}/job",
    )
    job = monitors.monitor_normalization_statistics(stream, f"{tmp_path}/job")
    assert job.result().filter("measure = 'sensor_2'").first().std == pytest.approx(
        (75 / 299) ** 0.5, rel=1e-6
    )
    assert [progress.numInputRows for progress in job.query.recentProgress] == [
        100,
        100,
        100,
    ]
