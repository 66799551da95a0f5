"""Named jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding ``readings``,
``machines`` and ``spec_limits`` (Parquet), and returns the job's result as
a DataFrame. Jobs that store outputs (loads, exports, dashboards, streams)
write below the cluster's shared folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import alerts as al
from linewise.operators import capability, concurrency, dims, downtime, losses, oee, quality, reporting, run_rules, spc
from linewise.operators import defect_risk as defects
from linewise.sources import conform, tables

# Default slicer of the report: the largest plant over four days.
SLICE_PLANTS = ("PLT-00000",)
SLICE_FIRST_DAY = dt.date(2026, 6, 2)
SLICE_LAST_DAY = dt.date(2026, 6, 5)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_readings(spark, data_dir)


# Loading and conformance


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loaded readings with NaN as NULL and a day column."""
    return conform.conform_readings(_readings(spark, data_dir))


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the load rejects, with the reason."""
    return conform.quarantine_readings(_readings(spark, data_dir))


def reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..N of loaded readings in machine, time, msg_id order."""
    from linewise.plans.load import assign_ids

    loaded = conform.loaded_readings(_readings(spark, data_dir)).select("msg_id", "machine_id", "timestamp")
    return assign_ids(loaded).select("id", "msg_id", "machine_id", "timestamp")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows, distinct machines and rejected rows, as one row."""
    from linewise.plans.load import audit

    return audit(_readings(spark, data_dir)).select("n_rows", "n_machines", "n_rejected")


# Dimensions


def machine_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.machine_dim(_readings(spark, data_dir), tables.read_machines(spark, data_dir))


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.date_dim(_readings(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.star_join(_readings(spark, data_dir), tables.read_machines(spark, data_dir))


def machine_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their machine's ideal cycle; the report of unknown machines is stored beside."""
    from linewise.session import commit_version, new_version

    enriched, unknown = dims.machine_enrich(_readings(spark, data_dir), tables.read_machines(spark, data_dir))
    root = _output_root(spark, "machine_enrich", data_dir)
    version, folder = new_version(root)
    unknown.write.parquet(f"{folder}/unknown_machines")
    commit_version(spark, root, version)
    return enriched


def unknown_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_machines(_readings(spark, data_dir), tables.read_machines(spark, data_dir))


# Row flags


def planned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.planned_flag(_readings(spark, data_dir))


def out_of_spec_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.out_of_spec_flag(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))


# OEE and cycle time


def oee_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.oee_daily(_readings(spark, data_dir))


def oee_daily_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.oee_daily_by_shift(_readings(spark, data_dir))


def cycle_time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.cycle_time_hourly(_readings(spark, data_dir))


def cycle_loss_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.cycle_loss_by_machine(_readings(spark, data_dir))


def plant_oee_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.plant_oee_daily(_readings(spark, data_dir))


def plant_kpis_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.plant_kpis_by_plant(_readings(spark, data_dir))


def oee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.oee_trend(oee_daily(spark, data_dir))


def oee_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.oee_components(oee_daily(spark, data_dir))


def machine_oee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.machine_oee_summary(oee_daily(spark, data_dir))


def oee_below_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.oee_below_target(oee_daily(spark, data_dir))


def worst_oee_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.worst_oee_days(oee_daily(spark, data_dir))


def oee_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.oee_target_streaks(oee_daily(spark, data_dir))


def status_minutes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_minutes_daily(_readings(spark, data_dir))


# Downtime


def downtime_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return downtime.downtime_events(_readings(spark, data_dir))


def downtime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return downtime.downtime_summary(downtime_events(spark, data_dir))


def downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return downtime.downtime_pareto(downtime_summary(spark, data_dir))


def downtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return downtime.downtime_daily(downtime_events(spark, data_dir))


def longest_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    return downtime.longest_stoppages(downtime_events(spark, data_dir))


def mtbf_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean running minutes between stoppages and mean repair minutes per machine."""
    readings = _readings(spark, data_dir)
    return downtime.mtbf_mttr(readings, downtime.downtime_events(readings))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_gaps(_readings(spark, data_dir))


# Statistical process control


def spc_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return spc.spc_limits(_readings(spark, data_dir))


def spc_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return spc.spc_temperature(_readings(spark, data_dir))


def spc_violation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return spc.spc_violation_count(_readings(spark, data_dir))


def spc_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return spc.spc_chart_series(_readings(spark, data_dir))


def spc_limits_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return spc.spc_limits_all_sensors(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))


def spc_limits_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    return spc.spc_limits_iterative(_readings(spark, data_dir))


# Alerts


def spec_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.spec_alerts(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))


def spc_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spc.spc_alerts(_readings(spark, data_dir))


def sensor_drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive running readings with one sensor outside spec."""
    return al.drift_episodes(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert feed in delivery order."""
    feed = al.alert_feed(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))
    return al.ordered_feed(feed)


def alert_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert feed as episodes of lasting problems."""
    return al.debounced(al.alert_feed(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir)))


def stoppage_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stoppages with the alerts that came in the hour before them."""
    readings = _readings(spark, data_dir)
    feed = al.alert_feed(readings, tables.read_spec_limits(spark, data_dir))
    return al.stoppage_warnings(downtime.downtime_events(readings), feed)


def alert_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = al.alert_feed(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))
    return al.alert_counts_daily(feed)


def alert_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = al.alert_feed(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))
    return al.alert_counts_by_type(feed)


# Trends and quantiles


def sensor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sensor_trend(_readings(spark, data_dir))


def sensor_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sensor_daily_trend(_readings(spark, data_dir))


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sensor_quantiles(_readings(spark, data_dir))


def arrival_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_lag_quantiles(_readings(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_readings(_readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_readings(_readings(spark, data_dir))


# KPIs and report measures


def plant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.plant_kpis(_readings(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.kpi_labels(plant_kpis(spark, data_dir))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures for the largest plant's machines from 2026-06-02 to 2026-06-05."""
    readings = _readings(spark, data_dir)
    limits = tables.read_spec_limits(spark, data_dir)
    picked = reporting.plant_machines(tables.read_machines(spark, data_dir), SLICE_PLANTS)
    return reporting.sliced_measures(
        oee.oee_daily(readings),
        downtime.downtime_events(readings),
        al.alert_feed(readings, limits),
        picked,
        SLICE_FIRST_DAY,
        SLICE_LAST_DAY,
    )



# Composed jobs. Their outputs live below the shared folder, in a place fixed
# by the job and the input folder, so a rerun replaces them.


def _output_root(spark: SparkSession, job: str, data_dir: str) -> str:
    import hashlib
    import os

    from linewise.session import shared_dir

    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/linewise-tables/{job}/{tag}"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh load of the fact table; returns the audit row."""
    from linewise.plans.load import Store
    from linewise.plans.load import load_readings as run_load

    return run_load(spark, data_dir, Store(_output_root(spark, "load_readings", data_dir)))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five analytic views over the readings and report their sizes."""
    from linewise.plans.views import publish_views as publish
    from linewise.plans.views import view_sizes

    names = publish(spark, _readings(spark, data_dir))
    return view_sizes(spark, names)


def ad_hoc_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's SQL over the published views: machine health by OEE, stoppages and SPC points."""
    from linewise.plans.views import run_sql

    return run_sql(spark, _readings(spark, data_dir))


def _feed_frames(readings: DataFrame, spec_limits: DataFrame) -> dict[str, DataFrame]:
    from linewise.plans import export
    from linewise.plans.load import assign_ids

    return export.feed_frames(readings, assign_ids(conform.conform_readings(readings)), spec_limits)


def export_feeds(spark: SparkSession, data_dir: str, fractions: bool = False) -> DataFrame:
    """Write the seven CSV feeds and return each feed's row count."""
    from linewise.plans import export

    frames = _feed_frames(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))
    return export.export_feeds(spark, frames, _output_root(spark, "export_feeds", data_dir), fractions)


def refresh_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export what had arrived by the end of the last day, then everything, and report how each feed changed."""
    from linewise.plans import export

    readings, limits = _readings(spark, data_dir), tables.read_spec_limits(spark, data_dir)
    root = _output_root(spark, "refresh_feeds", data_dir)
    last_day = readings.agg(F.to_date(F.max("timestamp"))).first()[0]
    in_time = readings.where(F.lit(last_day is not None) & (F.to_date("received_at") <= F.lit(last_day)))
    export.export_feeds(spark, _feed_frames(in_time, limits), root)
    return export.refresh_feeds(spark, _feed_frames(readings, limits), root)


def report_machine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feeds, load them as the report's typed tables, and return its figures per machine and day."""
    from linewise.plans import report

    export_feeds(spark, data_dir)
    return report.machine_days(report.publish_report_tables(spark, _output_root(spark, "export_feeds", data_dir)))


def reload_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feeds, read them back with types, and count what failed to survive."""
    from linewise.plans import export

    export_feeds(spark, data_dir, fractions=True)
    return export.reload_feeds(spark, _output_root(spark, "export_feeds", data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five dashboard data sets and return their row counts."""
    from linewise.plans import dashboard

    frames = dashboard.dashboard_frames(_readings(spark, data_dir))
    return dashboard.dashboard_refresh(spark, frames, _output_root(spark, "dashboard_refresh", data_dir))


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, export, then refresh the dashboard; one row per stage and data set."""
    from linewise.plans.run_all import run_all as run

    return run(spark, data_dir, _output_root(spark, "run_all", data_dir))


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readings batch by arrival day; returns the final table."""
    from linewise.plans import merge

    path = _output_root(spark, "merge_late_readings", data_dir) + "/readings"
    merge.merge_by_arrival_day(spark, _readings(spark, data_dir), path)
    return merge.read_merged(spark, path)


def oee_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily OEE figures that late or corrected readings changed, from a full replay of the arrivals."""
    from linewise.plans import merge
    from linewise.session import new_version

    _version, folder = new_version(_output_root(spark, "oee_restatements", data_dir))
    return merge.oee_restatements(spark, _readings(spark, data_dir), f"{folder}/readings")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the clean fact table: one row per registered machine and minute."""
    from linewise.plans import clean

    machines = tables.read_machines(spark, data_dir)
    return clean.store_clean_readings(spark, _readings(spark, data_dir), machines, _output_root(spark, "clean_readings", data_dir))


# Losses, capability and risk


def oee_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned minutes per machine and day, split into losses and productive time."""
    return losses.oee_losses(_readings(spark, data_dir))


def energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per machine and day, in standby, and per good unit."""
    return losses.energy_daily(_readings(spark, data_dir))


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cp and Cpk of every machine and spec sensor."""
    return capability.process_capability(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))


def concurrent_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with the same number of a plant's machines down."""
    return concurrency.concurrent_stoppages(downtime.downtime_events(_readings(spark, data_dir)), tables.read_machines(spark, data_dir))


def spc_run_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of sensor values that complete a control-chart rule."""
    return run_rules.spc_run_rules(_readings(spark, data_dir))


def defect_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every running reading with its expected share of defective units."""
    return defects.defect_risk(_readings(spark, data_dir), tables.read_spec_limits(spark, data_dir))
