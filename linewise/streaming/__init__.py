"""Structured Streaming jobs over readings as they land.

Every job reads a landing folder of reading files as a stream, with the
declared schema, and keeps its progress in a checkpoint folder, so a job
stopped at any point resumes without losing or repeating a row. No row is
dropped for lateness: sums are kept without a watermark, and stoppages are
worked out anew for the hours that late rows touch.
"""

from linewise.streaming.jobs import (
    StreamPaths,
    readings_stream,
    start_cycle_time_hourly,
    start_downtime_events,
    start_ingest,
    start_oee_daily,
    start_spc_alerts,
    start_spec_alerts,
)

__all__ = [
    "StreamPaths",
    "readings_stream",
    "start_cycle_time_hourly",
    "start_downtime_events",
    "start_ingest",
    "start_oee_daily",
    "start_spc_alerts",
    "start_spec_alerts",
]
