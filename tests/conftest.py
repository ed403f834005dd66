"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tests.floor import FactoryDataBuilder
from yieldline import start_session

SPARK_CONF = {
    # Use a time zone with DST to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/Chicago",
    "spark.sql.shuffle.partitions": "3",
    # Disable per-stream class loaders so generated code is compiled once for all tests.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = start_session(4, SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def floor(tmp_path):
    return FactoryDataBuilder(tmp_path / "data")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_batches(monkeypatch):
    """Make every batch exceed the driver lookup limit, and fail if its keys are still broadcast."""

    def fail_on_broadcast(df):
        raise AssertionError(f"{df.columns} would pass through the driver")

    monkeypatch.setattr("yieldline.plans.loading.used_keys.MAX_LOOKUP_BYTES", 100)
    monkeypatch.setattr("pyspark.sql.functions.broadcast", fail_on_broadcast)
