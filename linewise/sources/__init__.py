"""Scans, conformance checks and sinks for readings and report feeds."""

from linewise.sources.conform import conform_readings, loaded_readings, quarantine_readings, timed_readings
from linewise.sources.tables import read_machines, read_readings, read_spec_limits

__all__ = [
    "conform_readings",
    "loaded_readings",
    "quarantine_readings",
    "read_machines",
    "read_readings",
    "read_spec_limits",
    "timed_readings",
]
