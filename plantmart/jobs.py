"""Ready-to-run jobs: each takes a SparkSession and the folder of raw tables.

A job reads ``<folder>/<table>.parquet`` (and the payload documents in
``<folder>/payloads.parquet``), builds the warehouse plans it needs and returns
the result as a DataFrame.  Jobs that store snapshots, exports or stream state
work in a fresh sub-folder of the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import cleaning
from .plans import analytics, followup, history, operations, reports, signals, statistics
from .plans.etl import Lake
from .plans.warehouse import StoredWarehouse, Warehouse
from .schemas import ALL_TABLES
from .session import ensure_utc
from .sources.raw import read_table


def warehouse(spark: SparkSession, folder: str, tables: list[str] | None = None, few_days: bool = False) -> Warehouse | StoredWarehouse:
    """The warehouse plans over a raw folder (tables read lazily), or the stored tables if the folder is a lake.

    ``few_days`` is for queries that need only a few days of the readings.  Also applies the job session settings.
    """
    ensure_utc(spark)
    lake = Lake(spark, folder)
    if lake.output.latest_run():
        return StoredWarehouse(lake.processed, lake.output)
    return Warehouse.from_folder(spark, folder, tables=tables, few_days=few_days)


# -- cleaning ---------------------------------------------------------------------------------------------------

def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Generic cleaning shown on the largest table, the sensor readings."""
    return warehouse(spark, folder, ["sensor_readings"]).cleaned("sensor_readings")


def clean_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts cleaned: repeats and id-less rows out, acknowledgement back-filled, resolver defaulted, status derived."""
    return warehouse(spark, folder, ["alerts"]).cleaned("alerts")


def clean_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Defect records from the payloads cleaned, with a default corrective action."""
    return warehouse(spark, folder, ["defects"]).cleaned("defects")


def clean_maintenance_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Maintenance logs cleaned, with a default for missing replaced parts."""
    return warehouse(spark, folder, ["maintenance_logs"]).cleaned("maintenance_logs")


def clean_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Quality checks cleaned, with a default for missing notes."""
    return warehouse(spark, folder, ["quality_checks"]).cleaned("quality_checks")


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated machine rows removed."""
    return cleaning.dedup_rows(warehouse(spark, folder, ["machines"]).raw["machines"])


def drop_null_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Machine rows without an id removed."""
    return cleaning.drop_null_ids(warehouse(spark, folder, ["machines"]).raw["machines"], "machine_id")


def alert_status(spark: SparkSession, folder: str) -> DataFrame:
    """Alert id, back-filled acknowledgement, default resolver and derived status."""
    return clean_alerts(spark, folder).select("alert_id", "acknowledged_at", "resolved_by", "status")


# -- dimensions and facts ---------------------------------------------------------------------------------------

def _dimension(name: str, tables: list[str]):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return warehouse(spark, folder, tables).dimension(name)
    job.__name__ = name
    job.__doc__ = f"The {name} dimension built from the raw folder."
    return job


dim_date = _dimension("dim_date", [])
dim_time = _dimension("dim_time", [])
dim_factory = _dimension("dim_factory", ["factories"])
dim_production_line = _dimension("dim_production_line", ["production_lines"])
dim_machine = _dimension("dim_machine", ["machines"])
dim_sensor = _dimension("dim_sensor", ["sensors"])
dim_shift = _dimension("dim_shift", ["shifts"])
dim_operator = _dimension("dim_operator", ["operators"])
dim_order = _dimension("dim_order", ["production_orders"])
dim_product = _dimension("dim_product", ["production_orders"])
dim_alert_type = _dimension("dim_alert_type", ["alerts"])
dim_maintenance_type = _dimension("dim_maintenance_type", ["maintenance_logs"])


def fact_production(spark: SparkSession, folder: str) -> DataFrame:
    """The production fact: one row per output record with its keys and measures."""
    return warehouse(spark, folder).fact("fact_production")


def fact_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality fact: one row per inspection with its keys, defect rate and pass flag."""
    return warehouse(spark, folder).fact("fact_quality")


def fact_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The reading fact: one row per reading with date, hour, sensor, machine and line keys."""
    return warehouse(spark, folder).fact("fact_sensor_readings")


def fact_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """The maintenance fact: one row per intervention with its keys, cost and hours."""
    return warehouse(spark, folder).fact("fact_maintenance")


def fact_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert fact: one row per alert with its keys, resolution time and acknowledgement."""
    return warehouse(spark, folder).fact("fact_alerts")


# -- analytic queries -------------------------------------------------------------------------------------------

def production_kpis(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Yearly units, defective units and mean efficiency per factory and line."""
    wh = warehouse(spark, folder)
    return analytics.production_kpis(wh.fact("fact_production"), wh.dimension("dim_date"),
                                     wh.dimension("dim_factory"), year)


def telemetry_vs_defects(spark: SparkSession, folder: str, date_from: str = "2025-01-01",
                         date_to: str = "2025-01-07") -> DataFrame:
    """Hourly mean sensor value per machine name next to its line's defects of the day, for a week."""
    wh = warehouse(spark, folder, few_days=True)
    return analytics.telemetry_vs_defects(wh.fact("fact_sensor_readings"), wh.fact("fact_production"),
                                          wh.dimension("dim_time"), wh.dimension("dim_date"),
                                          wh.dimension("dim_machine"), date_from, date_to)


def alert_sla(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Yearly alert count and mean resolution minutes per alert type and severity, slowest first."""
    wh = warehouse(spark, folder)
    return analytics.alert_sla(wh.fact("fact_alerts"), wh.dimension("dim_alert_type"), wh.dimension("dim_date"), year)


def alert_sla_by_ack(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """The alert SLA split by whether alerts were acknowledged."""
    wh = warehouse(spark, folder)
    return analytics.alert_sla_by_ack(wh.fact("fact_alerts"), wh.dimension("dim_alert_type"),
                                      wh.dimension("dim_date"), year)


def maintenance_cost(spark: SparkSession, folder: str, date_from: int = 20250101, date_to: int = 20251231) -> DataFrame:
    """Maintenance events, cost and downtime per machine name and type over a day range, costliest first."""
    wh = warehouse(spark, folder)
    return analytics.maintenance_cost(wh.fact("fact_maintenance"), wh.dimension("dim_machine"),
                                      wh.dimension("dim_maintenance_type"), date_from, date_to)


def quality_by_order(spark: SparkSession, folder: str, date_from: int = 20250101, date_to: int = 20251231,
                     threshold: float = 5.0) -> DataFrame:
    """Orders whose mean inspection defect rate exceeds the threshold, worst first."""
    wh = warehouse(spark, folder)
    return analytics.quality_by_order(wh.fact("fact_quality"), wh.dimension("dim_order"),
                                      wh.dimension("dim_product"), date_from, date_to, threshold)


def top_anomalous_sensors(spark: SparkSession, folder: str, date_from: int = 20250101, date_to: int = 20251231,
                          k: int = 50) -> DataFrame:
    """The k sensor, line and machine-name groups with the most device-flagged anomalies."""
    wh = warehouse(spark, folder)
    return analytics.top_anomalous_sensors(wh.fact("fact_sensor_readings"), wh.dimension("dim_sensor"),
                                           wh.dimension("dim_machine"), date_from, date_to, k)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its machine name and calendar date."""
    wh = warehouse(spark, folder)
    return analytics.star_join(wh.fact("fact_sensor_readings"), wh.dimension("dim_machine"), wh.dimension("dim_date"))


def fact_to_fact_join(spark: SparkSession, folder: str, date_from: int = 20250101,
                      date_to: int = 20250107) -> DataFrame:
    """Each reading of a week paired with every production record of its line and day."""
    wh = warehouse(spark, folder, few_days=True)
    return analytics.fact_to_fact_join(wh.fact("fact_sensor_readings"), wh.fact("fact_production"), date_from, date_to)


def alert_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of alerts per machine, from the plant's and the machine controllers' alerts together."""
    from .sources.raw import table_path

    ensure_utc(spark)
    columns = ["alert_id", "machine_id", "triggered_at"]
    both = [spark.read.parquet(table_path(folder, name)).select(*columns) for name in ("alerts", "controller_alerts")]
    return operations.alert_storms(both[0].union(both[1]))


def defect_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """The defect types of every line, most frequent first, with cumulative shares."""
    wh = warehouse(spark, folder, ["defects", "production_output"])
    return operations.defect_pareto(wh.cleaned("defects"), wh.cleaned("production_output"))


def line_oee_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Overall equipment effectiveness per line and day, against the plant calendar."""
    from .sources.raw import table_path

    output = warehouse(spark, folder, ["production_output"]).cleaned("production_output")
    calendar = spark.read.parquet(table_path(folder, "line_calendar"))
    return operations.line_oee_daily(output, cleaning.drop_null_ids(cleaning.dedup_rows(calendar), "calendar_id"))


def maintenance_schedule_compliance(spark: SparkSession, folder: str, as_of: str = "2026-01-01") -> DataFrame:
    """Every maintenance schedule with its last logged work, its due date and the days it is late."""
    wh = warehouse(spark, folder, ["maintenance_schedules", "maintenance_logs"])
    return operations.maintenance_schedule_compliance(wh.cleaned("maintenance_schedules"), wh.cleaned("maintenance_logs"), as_of)


def alert_reading_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert of a sensor with that sensor's last reading and its preceding 24 hours."""
    wh = warehouse(spark, folder, ["alerts", "sensor_readings"])
    return operations.alert_reading_context(wh.cleaned("alerts"), wh.cleaned("sensor_readings"))


def _register(spark: SparkSession, folder: str, name: str, id_column: str) -> DataFrame:
    """A table that is no part of the star schema, cleaned like the others."""
    ensure_utc(spark)
    return cleaning.clean_table(read_table(spark, folder, name), id_column)


def dim_machine_history(spark: SparkSession, folder: str) -> DataFrame:
    """The line and status of every machine over time: a stored history of all snapshots but the last, with the last one taken in on top."""
    return _machine_history(spark, folder).drop("seen_on")


def _machine_history(spark: SparkSession, folder: str) -> DataFrame:
    snapshots, store = _register(spark, folder, "machine_snapshots", "record_id"), _lake(spark, "machine-history").output
    last = snapshots.agg({"snapshot_date": "max"}).first()[0]
    first = store.next_version()
    store.write("dim_machine_history", history.machine_history(snapshots.where(F.col("snapshot_date") < F.lit(last))), first)
    version = store.next_version()
    store.write("dim_machine_history", history.machine_history(snapshots, store.read("dim_machine_history", first)), version)
    return store.read("dim_machine_history", version)


def line_anomalies_by_machine_history(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and anomalies per month and line, each charged to the line where its machine stood at the time."""
    return history.line_anomalies(warehouse(spark, folder, ["sensor_readings"]).cleaned("sensor_readings"), _machine_history(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which machines are new, gone or changed in each snapshot, from the stored rows to remove and to add."""
    ensure_utc(spark)
    return history.snapshot_changes(_stored(spark, "snapshot_steps", history.snapshot_steps(read_table(spark, folder, "machine_snapshots"))))


def sensor_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The lasting levels of every sensor's process signal."""
    return signals.sensor_level_shifts(_register(spark, folder, "process_signals", "signal_id"))


def sensor_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors of one machine that follow each other, and by how many hours."""
    return signals.sensor_followers(_register(spark, folder, "process_signals", "signal_id"))


def production_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Production totals of all plants, factories, lines, products and shifts."""
    return analytics.production_totals(warehouse(spark, folder).fact("fact_production"))


def time_to_failure_by_machine_type(spark: SparkSession, folder: str) -> DataFrame:
    """The share of machines of each type that runs on without failure, by days."""
    wh = warehouse(spark, folder, ["machines", "maintenance_logs"])
    return statistics.time_to_failure(wh.cleaned("machines"), wh.cleaned("maintenance_logs"))


def output_release_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each production record with whether its units can be shipped, by the next inspection of its order."""
    wh = warehouse(spark, folder, ["production_output", "quality_checks"])
    return followup.output_release_decisions(wh.cleaned("production_output"), wh.cleaned("quality_checks"))


def maintenance_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalous readings in the two weeks before and after maintenance, per maintenance type."""
    wh = warehouse(spark, folder, ["maintenance_logs", "sensor_readings"])
    return followup.maintenance_effectiveness(wh.cleaned("maintenance_logs"), wh.cleaned("sensor_readings"))


def open_alert_load(spark: SparkSession, folder: str) -> DataFrame:
    """How many alerts are open at the same time, per severity and day."""
    return followup.open_alert_load(warehouse(spark, folder, ["alerts"]).cleaned("alerts"))


def _stored(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """The table as read back from its first snapshot in a new lake."""
    store = _lake(spark, name).rollups
    version = store.next_version()
    store.write(name, table, version)
    return store.read(name, version)


def daily_sensor_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and sensor: readings, minimum, maximum, mean and anomalies."""
    return _stored(spark, "daily_sensor_rollup", analytics.daily_sensor_rollup(warehouse(spark, folder).fact("fact_sensor_readings")))


def weekly_production_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO week and line: records, units, defective units and downtime."""
    wh = warehouse(spark, folder)
    return _stored(spark, "weekly_production_rollup", analytics.weekly_production_rollup(wh.fact("fact_production"), wh.dimension("dim_date")))


def sensor_detail_retention(spark: SparkSession, folder: str, as_of: str = "2026-01-01 00:00:00",
                            days: int = 90) -> DataFrame:
    """The reading detail of the last 90 days before the cut-off, once the rollup of all days is stored."""
    from .plans import etl

    lake = _lake(spark, "retention")
    lake.output.write("fact_sensor_readings", warehouse(spark, folder).fact("fact_sensor_readings"), lake.next_version())
    kept = etl.apply_detail_retention(spark, lake.output, lake.rollups, as_of, days)
    return analytics.sensor_detail_retention(kept, as_of, days)


def _after_retention(spark: SparkSession, folder: str, as_of: tuple[str, ...], days: int) -> Lake:
    """A lake whose reading detail went through successive retention runs."""
    from .plans import etl

    lake = _lake(spark, "rollup-retention")
    lake.output.write("fact_sensor_readings", warehouse(spark, folder).fact("fact_sensor_readings"), lake.next_version())
    for day in as_of:
        etl.apply_detail_retention(spark, lake.output, lake.rollups, day, days)
    return lake


def daily_rollup_retention_job(spark: SparkSession, folder: str, as_of: tuple[str, ...] = ("2025-07-01", "2026-01-01"),
                               days: int = 90) -> DataFrame:
    """The stored daily rollup after successive retention runs, with the detail rows each group still has."""
    lake = _after_retention(spark, folder, as_of, days)
    return analytics.rollup_with_detail(lake.rollups.read("daily_sensor_rollup").drop("value_summary"), lake.output.read("fact_sensor_readings"))


def sensor_percentiles_after_retention(spark: SparkSession, folder: str, as_of: tuple[str, ...] = ("2025-07-01", "2026-01-01"),
                                       days: int = 90) -> DataFrame:
    """Percentiles of each sensor and quarter from the stored daily rollup, most of whose reading detail is gone."""
    return analytics.quarterly_percentiles(_after_retention(spark, folder, as_of, days).rollups.read("daily_sensor_rollup"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then answer and store the dashboard's reports from the stored star schema alone."""
    from .plans import dashboard, etl
    from .sources.snapshots import SnapshotStore

    lake, version = _landed_lake(spark, folder, "dashboard")
    etl.build_warehouse(spark, lake, version)
    return dashboard.refresh_dashboard(warehouse(spark, lake.root), SnapshotStore(spark, f"{lake.root}/reports"))


def maintenance_cost_per_operating_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: maintenance cost over its operating hours."""
    wh = warehouse(spark, folder)
    return analytics.maintenance_cost_per_operating_hour(wh.fact("fact_maintenance"), wh.dimension("dim_machine"))


def units_lost_on_failing_orders(spark: SparkSession, folder: str, date_from: int = 20250101,
                                 date_to: int = 20251231, threshold: float = 5.0) -> DataFrame:
    """Units produced and defective on the orders flagged by the quality threshold."""
    wh = warehouse(spark, folder)
    flagged = analytics.quality_by_order(wh.fact("fact_quality"), wh.dimension("dim_order"),
                                         wh.dimension("dim_product"), date_from, date_to, threshold)
    return analytics.units_lost_on_failing_orders(flagged, wh.fact("fact_production"), date_from, date_to)


def production_by_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and shift: records, units, defective units, downtime and mean efficiency."""
    wh = warehouse(spark, folder)
    return analytics.production_by_shift(wh.fact("fact_production"), wh.dimension("dim_shift"))


def line_downtime_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and line: production downtime minutes next to maintenance downtime hours."""
    wh = warehouse(spark, folder)
    return analytics.line_downtime_monthly(wh.fact("fact_production"), wh.fact("fact_maintenance"),
                                           wh.dimension("dim_date"))


def order_fulfillment(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: good units against the quantity ordered, and whether production ran late."""
    wh = warehouse(spark, folder, ["production_orders", "production_output"])
    return analytics.order_fulfillment(wh.cleaned("production_orders"), wh.cleaned("production_output"))


def inspector_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per inspector and certification level: checks, failures and mean defect rate."""
    wh = warehouse(spark, folder)
    return analytics.inspector_quality_summary(wh.fact("fact_quality"), wh.dimension("dim_operator"))


def technician_maintenance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per technician: events, cost, labour hours and distinct machines."""
    return analytics.technician_maintenance_summary(warehouse(spark, folder).fact("fact_maintenance"))


def alerts_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Alert volume, acknowledgement and resolution by part of day and peak hours."""
    wh = warehouse(spark, folder)
    return analytics.alerts_by_time_of_day(wh.fact("fact_alerts"), wh.dimension("dim_time"))


def factory_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per factory and day: output, defects, alerts and maintenance cost."""
    wh = warehouse(spark, folder)
    return analytics.factory_daily_scorecard(wh.fact("fact_production"), wh.fact("fact_alerts"),
                                             wh.fact("fact_maintenance"), wh.dimension("dim_production_line"),
                                             wh.dimension("dim_factory"))


def machine_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: readings, anomalies, alerts, open alerts, maintenance events and cost."""
    wh = warehouse(spark, folder)
    return analytics.machine_health_summary(wh.fact("fact_sensor_readings"), wh.fact("fact_alerts"),
                                            wh.fact("fact_maintenance"))


def product_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per product code: units, defective units and good share."""
    wh = warehouse(spark, folder)
    return analytics.product_yield(wh.fact("fact_production"), wh.dimension("dim_product"))


def rolling_defect_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per line and production day: seven-day rolling defective share."""
    wh = warehouse(spark, folder)
    return analytics.rolling_defect_rate(wh.fact("fact_production"), wh.dimension("dim_date"))


def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Per line and day: exact readings and an approximate count of reporting sensors."""
    return analytics.approx_distinct_sensors(warehouse(spark, folder).fact("fact_sensor_readings"))


# -- statistics and operations ----------------------------------------------------------------------------------

def quality_control_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Daily defect proportion per line against its three-sigma p-chart limits."""
    return statistics.quality_control_limits(warehouse(spark, folder).fact("fact_quality"))


def sensor_zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than three standard deviations from their sensor's mean."""
    return statistics.sensor_zscore_anomalies(warehouse(spark, folder, ["sensor_readings"]).cleaned("sensor_readings"))


def approx_sensor_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: exact reading count and approximate median, 95th and 99th percentiles."""
    return statistics.approx_sensor_percentiles(
        warehouse(spark, folder, ["sensor_readings"]).cleaned("sensor_readings"))


def machine_mtbf(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days between corrective or emergency maintenance per machine."""
    return statistics.machine_mtbf(warehouse(spark, folder, ["maintenance_logs"]).cleaned("maintenance_logs"))


def anomaly_threshold_check(spark: SparkSession, folder: str) -> DataFrame:
    """Device anomaly flags against sensor thresholds: false alarms and missed breaches."""
    wh = warehouse(spark, folder, ["sensor_readings", "sensors"])
    return operations.anomaly_threshold_check(wh.cleaned("sensor_readings"), wh.cleaned("sensors"))


def alerts_before_corrective_maintenance(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Alerts followed by corrective maintenance of their machine within the window."""
    wh = warehouse(spark, folder, ["alerts", "maintenance_logs"])
    return operations.alerts_before_corrective_maintenance(wh.cleaned("alerts"), wh.cleaned("maintenance_logs"), days)


def open_alerts_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved alerts per machine and severity with the oldest one."""
    return operations.open_alerts_by_machine(warehouse(spark, folder, ["alerts"]).cleaned("alerts"))


# -- data-quality reports ---------------------------------------------------------------------------------------

def validate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ids and unreadable times per raw table; breaking rows go to a quarantine table."""
    from .plans import etl

    lake = _lake(spark, "validate")
    return etl.validate_and_quarantine(spark, warehouse(spark, folder, ALL_TABLES).raw, lake.raw,
                                       lake.next_version())


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per foreign key: child rows, NULL references and references to missing parents."""
    wh = warehouse(spark, folder, ALL_TABLES)
    return reports.orphan_key_report({t: wh.cleaned(t) for t in ALL_TABLES})


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: ids still held by more than one row after cleaning."""
    wh = warehouse(spark, folder, ALL_TABLES)
    return reports.duplicate_key_report({t: wh.cleaned(t) for t in ALL_TABLES})


# -- payloads, snapshots, CSV and the ETL run -------------------------------------------------------------------
# These jobs write; each works in a fresh folder under the session's shared work folder.

def _lake(spark: SparkSession, name: str):
    from .session import scratch_dir

    ensure_utc(spark)
    return Lake(spark, scratch_dir(spark, name))


def payload_split(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered record of every payload document."""
    from .sources.payloads import payload_split as split
    from .sources.raw import read_table

    return split(read_table(spark, folder, "payloads"))


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered defect records typed by the declared schema, repeats kept."""
    return warehouse(spark, folder, ["defects"]).raw["defects"]


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store machines as a new snapshot version and read that version back."""
    from .sources.raw import read_table

    lake = _lake(spark, "snapshot-write")
    version = lake.raw.next_version()
    lake.raw.write("machines", read_table(spark, folder, "machines"), version)
    return lake.raw.read("machines", version)


def snapshot_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Two versions of machines (all rows, then active rows only); read the latest."""
    from pyspark.sql import functions as F

    from .sources.raw import read_table

    lake = _lake(spark, "snapshot-latest")
    machines = read_table(spark, folder, "machines")
    first = lake.raw.next_version()
    lake.raw.write("machines", machines, first)
    second = lake.raw.next_version()
    lake.raw.write("machines", machines.where(F.col("is_active") == F.lit(True)), second)
    return lake.raw.read("machines")


def csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write quality checks as CSV and read them back with their own types."""
    from .schemas import RAW_SCHEMAS
    from .sources.csv import read_csv, write_csv
    from .sources.raw import read_table

    lake = _lake(spark, "csv-write")
    path = f"{lake.exports}/quality_checks.csv"
    write_csv(read_table(spark, folder, "quality_checks"), path)
    return read_csv(spark, path, RAW_SCHEMAS["quality_checks"])


def extract_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Split the payload documents into raw snapshots; manifest of tables and record counts."""
    from .plans import etl
    from .sources.raw import read_table

    lake = _lake(spark, "extract")
    return etl.extract_payloads(spark, read_table(spark, folder, "payloads"), lake.raw, lake.next_version())


def _landed_lake(spark: SparkSession, folder: str, name: str):
    from .plans import etl
    from .sources.raw import read_table

    lake = _lake(spark, name)
    version = lake.next_version()
    etl.land_tables(spark, folder, lake, version)
    etl.extract_payloads(spark, read_table(spark, folder, "payloads"), lake.raw, version)
    return lake, version


def clean_all(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every raw table into the processed layer; manifest with row counts and id sums."""
    from .plans import etl

    lake, version = _landed_lake(spark, folder, "clean-all")
    return etl.clean_all(spark, lake.raw, lake.processed, version)


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store all dimensions; manifest with row counts and key sums."""
    from .plans import etl

    lake, version = _landed_lake(spark, folder, "build-dimensions")
    etl.clean_all(spark, lake.raw, lake.processed, version)
    return etl.build_dimensions(spark, lake.processed, lake.output, version)


def build_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the five facts; manifest with row counts and date key sums."""
    from .plans import etl

    lake, version = _landed_lake(spark, folder, "build-facts")
    etl.clean_all(spark, lake.raw, lake.processed, version)
    etl.build_dimensions(spark, lake.processed, lake.output, version)
    return etl.build_facts(spark, lake.processed, lake.output, version)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Raw layer to star schema in one run; manifest of every table written per layer."""
    from .plans import etl

    lake, version = _landed_lake(spark, folder, "build-warehouse")
    return etl.build_warehouse(spark, lake, version)


def export_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then export every output table as CSV; manifest of exported tables."""
    from .plans import etl

    lake, version = _landed_lake(spark, folder, "export")
    etl.build_warehouse(spark, lake, version)
    return etl.export_tables(spark, lake.output, lake.exports)


def daily_etl_run(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Extract, transform and load once for a day from a landing folder; the export manifest."""
    import datetime as dt

    from .plans import etl

    lake = _lake(spark, "daily")
    return etl.daily_etl_run(spark, folder, lake, run_date or dt.date.today().isoformat())


# -- streaming --------------------------------------------------------------------------------------------------
# Each job streams the folder's table file through a fresh checkpoint until all
# available input is consumed, then returns what its sink holds.

def _stream_source(folder: str, table: str) -> str:
    """A file-stream source path for a table: its folder, or a glob matching exactly its single file."""
    from .sources.raw import table_path

    path = table_path(folder, table)
    return path[:-1] + "[t]"


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    from .session import scratch_dir

    ensure_utc(spark)
    base = scratch_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The reading fact loaded from the readings file as a stream."""
    from .streaming import jobs as streams

    wh = warehouse(spark, folder, ["sensors", "machines", "production_lines"])
    sink, checkpoint = _stream_paths(spark, "stream-readings")
    query = streams.stream_sensor_readings(
        spark, _stream_source(folder, "sensor_readings"), sink, checkpoint, wh.dimension("dim_date"),
        wh.dimension("dim_time"), wh.dimension("dim_sensor"), wh.dimension("dim_machine"),
        wh.dimension("dim_production_line"))
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_sensor_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-sensor statistics computed by the streaming job over the readings file."""
    from .streaming import jobs as streams

    sink, checkpoint = _stream_paths(spark, "stream-window-stats")
    streams.stream_sensor_window_stats(spark, _stream_source(folder, "sensor_readings"), sink,
                                       checkpoint).awaitTermination()
    return streams.read_window_stats(spark, sink).drop("is_final")


def stream_threshold_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """One alarm for each time a sensor left its allowed range, from the streamed readings."""
    from .streaming import jobs as streams

    sink, checkpoint = _stream_paths(spark, "stream-alarms")
    sensors = warehouse(spark, folder, ["sensors"]).cleaned("sensors")
    streams.stream_threshold_alarms(spark, _stream_source(folder, "sensor_readings"), sensors, sink, checkpoint).awaitTermination()
    return streams.read_alarms(spark, sink)


def sensor_silence_report(spark: SparkSession, folder: str, hours: int = 72) -> DataFrame:
    """Sensors and machines that stopped reporting for more than ``hours``, from the streamed readings."""
    from .streaming import jobs as streams

    sink, checkpoint = _stream_paths(spark, "stream-reporting-days")
    streams.stream_reporting_days(spark, _stream_source(folder, "sensor_readings"), sink, checkpoint).awaitTermination()
    return streams.read_silences(spark, sink, hours)


def stream_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alert counts computed by the streaming job over the alerts file."""
    from .streaming import jobs as streams

    sink, checkpoint = _stream_paths(spark, "stream-alert-counts")
    streams.stream_alert_counts(spark, _stream_source(folder, "alerts"), sink, checkpoint).awaitTermination()
    return streams.read_alert_counts(spark, sink)


# -- learned scores ---------------------------------------------------------------------------------------------

def reading_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-reading anomaly score learned from the device flags (held-out AUC in the log)."""
    import logging

    from .plans import models

    wh = warehouse(spark, folder, ["sensor_readings", "sensors"])
    result = models.reading_anomaly_model(wh.cleaned("sensor_readings"), wh.cleaned("sensors"))
    logging.getLogger(__name__).info("reading anomaly model: held-out AUC %.4f", result.test_auc)
    return result.scores


def maintenance_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and day, the chance of corrective or emergency maintenance within seven days."""
    import logging

    from .plans import models

    wh = warehouse(spark, folder, ["alerts", "sensor_readings", "maintenance_logs", "machines"])
    result = models.maintenance_risk_model(wh.cleaned("alerts"), wh.cleaned("sensor_readings"),
                                           wh.cleaned("maintenance_logs"), wh.cleaned("machines"))
    logging.getLogger(__name__).info("maintenance risk model: held-out AUC %.4f", result.test_auc)
    return result.scores


# -- single operators over the cleaned plant tables -------------------------------------------------------------
# Each shows one building block of the warehouse on real tables: the row id and what the operator computes.

def _cleaned(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return warehouse(spark, folder, [table]).cleaned(table)


def fill_from_column(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts without an acknowledgement time take their resolution time."""
    from pyspark.sql import functions as F

    alerts = cleaning.drop_null_ids(cleaning.dedup_rows(warehouse(spark, folder, ["alerts"]).raw["alerts"]), "alert_id")
    filled = cleaning.fill_from_column("acknowledged_at", "resolved_at")
    return alerts.select("alert_id", filled.alias("acknowledged_at"), F.col("resolved_at"))


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts without a resolver get the fixed label; empty strings stay."""
    alerts = cleaning.drop_null_ids(cleaning.dedup_rows(warehouse(spark, folder, ["alerts"]).raw["alerts"]), "alert_id")
    filled = cleaning.fill_constant("resolved_by", cleaning.UNKNOWN_RESOLVER)
    return alerts.select("alert_id", filled.alias("resolved_by"))


def entity_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The generic entity-dimension projection shown on machines (key copy first, declared columns)."""
    from .plans.dimensions import entity_dimension as project

    return project("machines", _cleaned(spark, folder, "machines"))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Machines stored as a named snapshot version and scanned back from that version's folder."""
    from .sources.raw import read_table

    lake = _lake(spark, "parquet-scan")
    version = lake.raw.next_version()
    path = lake.raw.write("machines", read_table(spark, folder, "machines"), version)
    return spark.read.parquet(path)


def _readings_keys(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    """The warehouse and the cleaned readings reduced to id, machine id and parsed time ``ts``."""
    from .functions.times import parse_time

    wh = warehouse(spark, folder, ["sensor_readings", "machines", "production_lines"])
    readings = wh.cleaned("sensor_readings").select("reading_id", "machine_id", parse_time("timestamp").alias("ts"))
    return wh, readings


def lookup_key(spark: SparkSession, folder: str) -> DataFrame:
    """Reading id and the machine key found for its machine id (NULL when unmatched)."""
    from .operators.lookups import lookup

    wh, readings = _readings_keys(spark, folder)
    return lookup(readings, wh.dimension("dim_machine"), "machine_id", "machine_id",
                  {"machine_sk": "machine_sk"}).select("reading_id", "machine_sk")


def lookup_date(spark: SparkSession, folder: str) -> DataFrame:
    """Reading id and the calendar key of its day (NULL outside the calendar)."""
    from pyspark.sql import functions as F

    from .operators.lookups import lookup_date as by_day

    wh, readings = _readings_keys(spark, folder)
    return by_day(readings, wh.dimension("dim_date"), F.to_date("ts")).select("reading_id", "date_sk")


def lookup_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Reading id and the hour key of its time."""
    from pyspark.sql import functions as F

    from .operators.lookups import lookup_hour as by_hour

    wh, readings = _readings_keys(spark, folder)
    return by_hour(readings, wh.dimension("dim_time"), F.col("ts")).select("reading_id", "time_sk")


def lookup_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Reading id with its machine key and, through the machine, its line key."""
    from .operators.lookups import lookup_parent as two_hops

    wh, readings = _readings_keys(spark, folder)
    return two_hops(readings, wh.dimension("dim_machine"), "machine_id", "machine_sk", "line_id",
                    wh.dimension("dim_production_line"), "line_id", "line_sk", left="machine_id",
                    out_child="machine_sk", out_parent="line_sk").select("reading_id", "machine_sk", "line_sk")


def lookup_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Alert id and the alert-type key matched on type and severity together."""
    from .operators.lookups import lookup_composite as on_pairs

    wh = warehouse(spark, folder, ["alerts"])
    return on_pairs(wh.cleaned("alerts"), wh.dimension("dim_alert_type"),
                    [("alert_type", "alert_type_name"), ("severity", "severity_level")],
                    "alert_type_sk", "alert_type_sk").select("alert_id", "alert_type_sk")


def lookup_extracted_id(spark: SparkSession, folder: str) -> DataFrame:
    """Maintenance log id and the operator key read from the digits of ``performed_by``."""
    from .operators.lookups import lookup_extracted_id as by_digits

    wh = warehouse(spark, folder, ["maintenance_logs", "operators"])
    return by_digits(wh.cleaned("maintenance_logs"), wh.dimension("dim_operator"), "performed_by", "operator_id",
                     "operator_sk", "operator_sk").select("log_id", "operator_sk")


def enrich_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Output id with the product code and ordered quantity of every order row of its order."""
    from .operators.lookups import lookup

    wh = warehouse(spark, folder, ["production_output", "production_orders"])
    return lookup(wh.cleaned("production_output"), wh.cleaned("production_orders"), "order_id", "order_id",
                  {"product_code": "product_code", "quantity_ordered": "quantity_ordered"}
                  ).select("output_id", "product_code", "quantity_ordered")


def dense_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product codes of the orders with their dense key."""
    from .operators.keys import dense_key

    return dense_key(_cleaned(spark, folder, "production_orders"), ["product_code"], "product_sk")


def fact_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Alert id with a generated unique row key."""
    from .operators.keys import row_key

    return _cleaned(spark, folder, "alerts").select("alert_id", row_key().alias("alert_sk"))


def cycle_time_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Output id and its average cycle time."""
    from .functions import measures

    outputs = _cleaned(spark, folder, "production_output")
    return outputs.select("output_id", measures.cycle_time_avg().alias("cycle_time_avg"))


def defect_rate_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Check id and its defect rate in percent."""
    from .functions import measures

    checks = _cleaned(spark, folder, "quality_checks")
    return checks.select("check_id", measures.defect_rate_pct().alias("defect_rate_pct"))


def check_passed(spark: SparkSession, folder: str) -> DataFrame:
    """Check id and whether it passed."""
    from .functions import measures

    checks = _cleaned(spark, folder, "quality_checks")
    return checks.select("check_id", measures.check_passed().alias("check_passed"))


def resolution_time_min(spark: SparkSession, folder: str) -> DataFrame:
    """Alert id and its resolution time in minutes."""
    from .functions import measures
    from .functions.times import parse_time

    minutes = measures.resolution_time_min(parse_time("triggered_at"), parse_time("resolved_at"))
    return _cleaned(spark, folder, "alerts").select("alert_id", minutes.alias("resolution_time_min"))


def acknowledged_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Alert id and whether it was acknowledged."""
    from .functions import measures

    alerts = _cleaned(spark, folder, "alerts")
    return alerts.select("alert_id", measures.acknowledged_flag().alias("acknowledged_flag"))


def labor_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Log id and its labour hours."""
    from .functions import measures

    logs = _cleaned(spark, folder, "maintenance_logs")
    return logs.select("log_id", measures.labor_hours().alias("labor_hours"))


def normalize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Reading id with its parsed time and typed measures."""
    from .functions import measures
    from .functions.times import parse_time

    return _cleaned(spark, folder, "sensor_readings").select(
        "reading_id", parse_time("timestamp").alias("timestamp"), "value", "is_anomaly",
        measures.quality_score_int().alias("quality_score"))


def alert_category(spark: SparkSession, folder: str) -> DataFrame:
    """Alert id, type and category."""
    from .functions import measures

    alerts = _cleaned(spark, folder, "alerts")
    return alerts.select("alert_id", "alert_type", measures.alert_category().alias("category"))


def requires_ack(spark: SparkSession, folder: str) -> DataFrame:
    """Alert id, severity and whether acknowledgement is required."""
    from .functions import measures

    alerts = _cleaned(spark, folder, "alerts")
    return alerts.select("alert_id", "severity", measures.requires_ack().alias("requires_ack"))
