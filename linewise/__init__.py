"""linewise: production-line telemetry analytics on Spark.

From a table of per-minute machine readings it computes overall equipment
effectiveness (OEE), stoppages and their Pareto ranking, hourly cycle-time
loss, statistical process control limits, spec and control alerts, plant
KPIs and trends. Every operator is a ``DataFrame -> DataFrame`` function;
``linewise.jobs`` wires them to the stored tables.
"""

__version__ = "0.1.0"
