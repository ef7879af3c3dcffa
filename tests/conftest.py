"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from returnrisk.config import Settings
from returnrisk.operators import joins
from returnrisk.session import build_session
from tests.awkward import deployed_model, write_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one with a DST gap.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def every_key_hot(monkeypatch):
    """Force small tables to use the salted shuffle join intended for large ones."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 0.5)
    monkeypatch.setattr(joins, "MIN_SAMPLE_FRACTION", 1.0)


@pytest.fixture
def settings(tmp_path):
    """Return default settings with a temporary work directory that the test can inspect."""
    return Settings(work_dir=str(tmp_path / "work"))


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), deployed_model=deployed_model()
    )
