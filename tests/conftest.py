from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import fleets
from wearline.plans.sizing import MIN_SHARE_SETTING
from wearline.session import build_session
from wearline.sources.stores import UNITS_PER_PARTITION_SETTING


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        UNITS_PER_PARTITION_SETTING: "3",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale plans on tiny tables: split groups, salted keys, no broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(MIN_SHARE_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def given_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(given_data: Path) -> str:
    return str(given_data / "sf0.001")


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return fleets.write_data_folder(
        tmp_path_factory.mktemp("rough"), fleets.make_dirty_fleet()
    )


@pytest.fixture(scope="session")
def sound_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    fleet = fleets.make_valid_fleet()
    tables = {
        **fleet,
        "fleet_documents": fleets.documents(fleet),
        "fleet_lines": fleets.make_delivery_lines(1, fleet),
    }
    return fleets.write_data_folder(tmp_path_factory.mktemp("sound"), tables)


@pytest.fixture
def result(started, query):
    return started[query].result()
