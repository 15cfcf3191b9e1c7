"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pulseward.operators import beats
from pulseward.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries, as on a cluster. Its time zone has DST, which must not affect results."""
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={spark_dir}"
        ),
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_option(spark):
    """Yield a function that sets a Spark config option for the duration of the test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def set_marks_per_task(monkeypatch):
    """Return a function that caps the beats sorted per task, so small tables take the large-table code path."""
    return lambda n_marks: monkeypatch.setattr(beats, "MARKS_PER_TASK", n_marks)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of synthetic hospital tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a directory of small tables that cover boundary values and tolerated data quality violations."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
