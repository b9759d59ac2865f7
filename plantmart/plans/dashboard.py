"""The dashboard: six reports answered from the stored star schema and stored as tables of their own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.snapshots import SnapshotStore
from . import analytics
from .warehouse import StoredWarehouse

# Each report with the facts and dimensions it reads and the measure that sums it up.
REPORTS = {
    "production_kpis": (["fact_production", "dim_date", "dim_factory"], "total_units"),
    "telemetry_vs_defects": (["fact_sensor_readings", "fact_production", "dim_time", "dim_date", "dim_machine"], "defects"),
    "alert_sla": (["fact_alerts", "dim_alert_type", "dim_date"], "alert_count"),
    "maintenance_cost": (["fact_maintenance", "dim_machine", "dim_maintenance_type"], "total_cost"),
    "quality_by_order": (["fact_quality", "dim_order", "dim_product"], "total_defects"),
    "top_anomalous_sensors": (["fact_sensor_readings", "dim_sensor", "dim_machine"], "anomaly_count"),
}


def refresh_dashboard(star: StoredWarehouse, reports: SnapshotStore) -> DataFrame:
    """Store every report as the newest version of its table; returns report_name, row_count, measure_sum."""
    version, sums = reports.next_version(), []
    for name, (tables, measure) in REPORTS.items():
        reports.write(name, getattr(analytics, name)(*[star.output.read(t, star.version) for t in tables]), version)
        sums.append(reports.read(name, version).agg(F.count("*").alias("row_count"), F.sum(measure).cast("double").alias("measure_sum"))
                    .select(F.lit(name).alias("report_name"), "row_count", "measure_sum"))
    return reduce(DataFrame.unionByName, sums)


DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count, CAST(sum({measure}) AS DOUBLE) AS measure_sum "
    f"FROM ({getattr(analytics, name.upper() + '_SQL')})" for name, (_, measure) in REPORTS.items())
