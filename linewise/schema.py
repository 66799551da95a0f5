"""Declared schemas and default parameters of the telemetry model."""

from __future__ import annotations

from pyspark.sql import types as T

# Sensor columns of a reading, in table order.
SENSORS = ("temperature", "pressure", "motor_current", "flow_rate", "energy")

# Planned production time: 06:00 inclusive to 22:00 exclusive, every day.
SHIFT_START_HOUR = 6
SHIFT_END_HOUR = 22

# World-class OEE target used by the trend chart and escalation reports.
OEE_TARGET = 0.85

# Control band width in standard deviations.
SIGMA_WIDTH = 3.0

# The SPC chart shows every fifteenth running point.
CHART_STEP = 15

RUNNING = "RUNNING"
DOWN = "DOWN"

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("motor_current", T.DoubleType()),
        T.StructField("flow_rate", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("units_produced", T.LongType()),
        T.StructField("good_units", T.LongType()),
        T.StructField("defective_units", T.LongType()),
        T.StructField("planned", T.IntegerType()),
        T.StructField("ideal_cycle_time_sec", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

READINGS_COLUMNS = tuple(f.name for f in READINGS_SCHEMA.fields)

MACHINES_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("ideal_cycle_time_sec", T.DoubleType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
        T.StructField("notes", T.StringType()),
    ]
)

SPEC_LIMITS_SCHEMA = T.StructType(
    [
        T.StructField("sensor", T.StringType()),
        T.StructField("limit_low", T.DoubleType()),
        T.StructField("limit_high", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("limit_low", T.DoubleType()),
        T.StructField("limit_high", T.DoubleType()),
        T.StructField("severity", T.StringType()),
    ]
)
