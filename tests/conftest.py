"""Shared fixtures: one local Spark session, small reading builders, table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from linewise.schema import READINGS_SCHEMA, SPEC_LIMITS_SCHEMA


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("linewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="linewise-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make_readings(spark):
    def build(rows):
        return spark.createDataFrame(rows, READINGS_SCHEMA)

    return build


@pytest.fixture(scope="session")
def spec_limits(spark):
    # The spec limits used throughout the edge cases.
    rows = [
        ("temperature", 45.0, 78.0, "degC"),
        ("pressure", 4.0, 9.5, "bar"),
        ("motor_current", 8.0, 28.0, "A"),
        ("flow_rate", 30.0, 72.0, "l/min"),
        ("energy", 5.0, 14.0, "kWh"),
    ]
    return spark.createDataFrame(rows, SPEC_LIMITS_SCHEMA)
