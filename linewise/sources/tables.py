"""Parquet scans of the stored tables with their declared schemas.

Columns are bound by name, so a file with extra or reordered columns still
loads; Catalyst prunes the columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.schema import MACHINES_SCHEMA, READINGS_SCHEMA, SPEC_LIMITS_SCHEMA
from linewise.session import table_path


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed readings table, as stored."""
    return spark.read.schema(READINGS_SCHEMA).parquet(table_path(data_dir, "readings"))


def read_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine master, one row per registered machine."""
    return spark.read.schema(MACHINES_SCHEMA).parquet(table_path(data_dir, "machines"))


def read_spec_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process spec limits, one row per sensor."""
    return spark.read.schema(SPEC_LIMITS_SCHEMA).parquet(table_path(data_dir, "spec_limits"))
