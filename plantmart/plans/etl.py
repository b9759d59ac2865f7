"""The batch ETL run: extract payloads, clean, build dimensions and facts, export CSV.

Each stage reads the latest finished snapshots of the layer before it and
writes whole new snapshots, all stamped with one UTC version per run.  Nothing
is appended, so rerunning a stage can never add rows twice; a version counts
only once its write finished, so a stopped run never exposes half a table.
Every stage returns a small manifest DataFrame.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_whole
from ..schemas import ALL_TABLES, FILE_TABLES, RAW_SCHEMAS, TABLE_IDS, cleaned_schema
from ..session import scratch_dir
from ..sources import storage
from ..sources.csv import write_csv
from ..sources.payloads import payload_split, read_payload_files, table_names, type_records
from ..sources.raw import read_table, table_path
from ..sources.snapshots import SnapshotStore
from .dimensions import DERIVED_BUILDERS, DIMENSION_ORDER
from .facts import FACT_ORDER
from .warehouse import Warehouse
from .warehouse_sql import with_warehouse

log = logging.getLogger(__name__)

LAYERS = ("raw", "processed", "output")

#: Facts that are stored in folders by this column: the large ones, which are read, cut and replaced by day.
#: The others have so few rows a day that a folder for each would cost more than it saves.
DAY_FOLDERS = {"fact_sensor_readings": "date_sk", "fact_production": "date_sk"}

#: The fact that refers to each derived dimension, and its column of keys.
DERIVED_FACTS = {"dim_product": ("fact_production", "product_sk"), "dim_alert_type": ("fact_alerts", "alert_type_sk"),
                 "dim_maintenance_type": ("fact_maintenance", "maintenance_type_sk")}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _in_parallel(tasks: list, max_workers: int = 8) -> list:
    """Run independent table writes as concurrent Spark jobs; results in task order.

    Each task is a zero-argument callable.  Spark schedules the jobs of all
    threads on the same executors, so small tables no longer wait on each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


@dataclass
class Lake:
    """The layers of one warehouse: raw, processed, output and rollup snapshots plus CSV exports."""

    spark: SparkSession
    root: str

    @property
    def raw(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/raw")

    @property
    def processed(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/processed")

    @property
    def output(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/output")

    @property
    def rollups(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/rollups")

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    def next_version(self) -> str:
        stores = [self.raw, self.processed, self.output, self.rollups]
        return max(s.next_version() for s in stores)


def _manifest(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _write_counted(store: SnapshotStore, tables: dict[str, DataFrame], version: str, sums: dict[str, str], sum_name: str,
                   by: dict[str, str] | None = None) -> DataFrame:
    """Store the tables at the same time, counting rows and adding up one column of each as they are written.

    Tables named in ``by`` get one folder for each value of that column.  Returns table_name, row_count and the sum as ``sum_name``.
    """
    seen = {name: Observation() for name in tables}

    def write(name: str) -> None:
        total = F.sum(F.col(sums[name]).cast("decimal(38,0)")).alias(sum_name)
        table, column = tables[name], (by or {}).get(name)
        # Rows of one value come together, and values with many rows are split again, so that files are few and none is huge.
        # They are observed after that, by the tasks that write them.
        table = table.hint("rebalance", F.col(column)) if column else table
        store.write(name, table.observe(seen[name], F.count(F.lit(1)).alias("row_count"), total), version, column)

    _in_parallel([lambda n=n: write(n) for n in tables])
    rows = [(name, found["row_count"], found[sum_name]) for name, found in ((n, o.get) for n, o in seen.items())]
    return _manifest(next(iter(tables.values())).sparkSession, rows, f"table_name string, row_count bigint, {sum_name} decimal(38,0)")


def land_tables(spark: SparkSession, folder: str, lake: Lake, version: str,
                tables: list[str] | None = None) -> list[str]:
    """Store the landed raw tables of a folder as raw snapshots; returns the names stored."""
    stored = []
    for name in tables or FILE_TABLES:
        if not storage.exists(spark, table_path(folder, name)):
            log.warning("raw table %s is not in %s; skipped", name, folder)
            continue
        stored.append(name)
    raw = lake.raw
    _in_parallel([lambda n=n: raw.write(n, read_table(spark, folder, n), version) for n in stored])
    return stored


class NoRecordsError(ValueError):
    """A delivery holds no payload record."""


def landed_payloads(spark: SparkSession, folder: str) -> DataFrame | None:
    """A day's payload documents: the table ``payloads.parquet``, or else one JSON document per file in ``payloads/``."""
    if storage.exists(spark, table_path(folder, "payloads")):
        return read_table(spark, folder, "payloads")
    if storage.exists(spark, f"{folder}/payloads"):
        return read_payload_files(spark, f"{folder}/payloads")
    return None


def extract_payloads(spark: SparkSession, payloads: DataFrame, raw: SnapshotStore, version: str) -> DataFrame:
    """Split payload documents into typed raw tables, one new snapshot per table.

    The documents are parsed once; the exploded records are stored compressed in
    the shared work folder, where each table's typing reads only the parts that
    hold its own records instead of parsing all documents again.
    Names whose lists are all empty or null are skipped and logged; if no
    document holds a record at all the job fails.
    """
    stored = scratch_dir(spark, "records")
    payload_split(payloads).select("table_name", "record").write.option("compression", "zstd").parquet(stored)
    records = spark.read.schema("table_name string, record string").parquet(stored)
    names = table_names(records)
    if not names:
        raise NoRecordsError("no payload document holds a record")
    listed = (payloads.select(F.explode(F.map_keys(F.from_json("body", "struct<tables: map<string, string>>")
                                                   .getField("tables"))).alias("n")).distinct())
    skipped = sorted(set(r["n"] for r in listed.collect()) - set(names))
    if skipped:
        log.warning("payload tables without records skipped: %s", ", ".join(skipped))
    _in_parallel([lambda n=n: raw.write(n, type_records(records, n), version) for n in names])
    return records.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def clean_all(spark: SparkSession, raw: SnapshotStore, processed: SnapshotStore, version: str) -> DataFrame:
    """Clean the latest raw snapshot of every table into a new processed snapshot.

    Absent tables are skipped and logged.  Manifest: table_name, row_count, id_sum.
    """
    present = []
    for table in ALL_TABLES:
        try:
            present.append((table, raw.read(table, schema=RAW_SCHEMAS[table])))
        except KeyError:
            log.warning("raw table %s has no snapshot; skipped", table)
    if not present:
        raise ValueError("no raw table has a snapshot")
    return _write_counted(processed, {t: clean_whole(t, df) for t, df in present}, version, TABLE_IDS, "id_sum")


def _latest_all(store: SnapshotStore, names: list[str]) -> dict[str, DataFrame]:
    """The latest cleaned snapshot of each present table, read with its known schema."""
    out = {}
    for name in names:
        try:
            out[name] = store.read(name, schema=cleaned_schema(name))
        except KeyError:
            continue
    return out


def build_dimensions(spark: SparkSession, processed: SnapshotStore, output: SnapshotStore,
                     version: str) -> DataFrame:
    """Build every dimension whose source is present; manifest: table_name, row_count, key_sum.

    Members of derived dimensions keep the keys of the latest stored version, also of a run that was stopped.
    """
    known = {name: output.read(name) for name in DERIVED_BUILDERS if output.versions(name)}
    wh = Warehouse.from_cleaned(spark, _latest_all(processed, ALL_TABLES), known=known)
    names = []
    for name in DIMENSION_ORDER:
        if not wh.can_build_dimension(name):
            log.warning("dimension %s skipped: its source table is absent", name)
            continue
        names.append(name)
    plans = {n: wh.dimension(n) for n in names}
    return _write_counted(output, plans, version, {n: plan.columns[0] for n, plan in plans.items()}, "key_sum")


def build_facts(spark: SparkSession, processed: SnapshotStore, output: SnapshotStore, version: str,
                strict: bool = True) -> DataFrame:
    """Build each fact whose inputs are all present, from the dimensions of ``version``, those of DAY_FOLDERS in one folder per day.

    Manifest: table_name, row_count, date_key_sum.
    """
    present = [name for name in DIMENSION_ORDER if output.has_version(name, version)]
    dims = dict(zip(present, _in_parallel([lambda n=n: output.read(n, version) for n in present])))
    wh = Warehouse.from_cleaned(spark, _latest_all(processed, ALL_TABLES), strict=strict, dimensions=dims)
    from .facts import FACT_INPUTS

    names = []
    for name in FACT_ORDER:
        sources, needed = FACT_INPUTS[name]
        if not all(wh.has(t) for t in sources) or not all(d in dims for d in needed):
            log.warning("fact %s skipped: an input is missing", name)
            continue
        names.append(name)
    if not names:
        return _manifest(spark, [], "table_name string, row_count bigint, date_key_sum decimal(38,0)")
    # Within files, rows are ordered by day, so that the statistics of a row group cover few days.
    return _write_counted(output, {n: wh.fact(n) if n in DAY_FOLDERS else wh.fact(n).sortWithinPartitions("date_sk") for n in names}, version, dict.fromkeys(names, "date_sk"), "date_key_sum", by=DAY_FOLDERS)


def register_views(spark: SparkSession, output: SnapshotStore) -> list[str]:
    """Make the latest snapshot of every output table queryable by name in ``spark.sql``."""
    names = []
    for table in output.tables():
        try:
            output.read(table).createOrReplaceTempView(table)
            names.append(table)
        except KeyError:
            continue
    return names


def build_warehouse(spark: SparkSession, lake: Lake, version: str, strict: bool = True) -> DataFrame:
    """Raw layer to star schema: clean, then dimensions, then facts, all under one version.

    Manifest: layer, table_name, row_count.
    """
    cleaned = clean_all(spark, lake.raw, lake.processed, version)
    dims = build_dimensions(spark, lake.processed, lake.output, version)
    facts = build_facts(spark, lake.processed, lake.output, version, strict=strict)
    lake.output.finish_run(version)
    register_views(spark, lake.output)
    return _union([
        cleaned.select(F.lit("processed").alias("layer"), "table_name", "row_count"),
        dims.select(F.lit("output").alias("layer"), "table_name", "row_count"),
        facts.select(F.lit("output").alias("layer"), "table_name", "row_count"),
    ])


def member_keys(output: SnapshotStore) -> DataFrame:
    """Every member of the derived dimensions with its key, the number of the finished run that first had it, and its rows in the latest fact.

    Returns dimension, member_key, member_name, severity (alert types only), first_run, fact_rows.
    """
    runs = output.runs()
    if not runs:
        raise ValueError(f"no finished run under {output.root}")
    parts = []
    for name, (fact, reference) in DERIVED_FACTS.items():
        stored = output.spark.read.parquet(*(output.path(name, run) for run in runs if output.has_version(name, run)))
        key, member = stored.columns[:2]
        severity = F.col("severity_level") if "severity_level" in stored.columns else F.lit(None).cast("string")
        run = F.regexp_extract("_metadata.file_path", rf"/{name}/(\w+)/", 1)
        members = (stored.select(F.col(key).alias("member_key"), F.col(member).alias("member_name"), severity.alias("severity"), run.alias("run"))
                   .groupBy("member_key", "member_name", "severity").agg(F.min("run").alias("run")))
        rows = output.read(fact, runs[-1]).groupBy(F.col(reference).alias("member_key")).agg(F.count("*").alias("fact_rows"))
        number = F.array_position(F.array(*map(F.lit, runs)), F.col("run")).cast("int")
        parts.append(members.join(rows, "member_key", "left").select(F.lit(name).alias("dimension"), "member_key", "member_name", "severity",
                                                                     number.alias("first_run"), F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")))
    return _union(parts)


def warehouse_from_documents(spark: SparkSession, documents: DataFrame, lake: Lake) -> DataFrame:
    """Build the whole warehouse from JSON documents (payload_id, body) that together hold every raw table.

    Returns every table written to the processed and output layers: layer, table_name, row_count, null_count.
    """
    version = lake.next_version()
    extract_payloads(spark, documents, lake.raw, version)
    build_warehouse(spark, lake, version)
    return _union([table_sizes(store, version).select(F.lit(layer).alias("layer"), "*")
                   for layer, store in (("processed", lake.processed), ("output", lake.output))])


def table_sizes(store: SnapshotStore, version: str) -> DataFrame:
    """Rows, and NULL values over all columns, of every table of a version."""
    tables = {name: store.read(name, version) for name in store.tables() if store.has_version(name, version)}
    return _union([table.agg(F.count("*").alias("row_count"), sum((F.count_if(F.isnull(c)) for c in table.columns), F.lit(0)).alias("null_count"))
                   .select(F.lit(name).alias("table_name"), "row_count", "null_count") for name, table in tables.items()])


def export_tables(spark: SparkSession, output: SnapshotStore, exports_root: str,
                  version: str | None = None) -> DataFrame:
    """Export the latest snapshot of every output table as ``<table>.csv``, replacing earlier exports.

    The files are compressed with gzip, as the text of a large fact takes several times the room of its snapshot.
    A table folder without a finished snapshot is an error naming that table.
    Manifest: table_name, row_count.
    """
    snaps = []
    for table in output.tables():
        try:
            snaps.append((table, output.read(table, version) if version else output.read(table)))
        except KeyError as exc:
            raise ValueError(f"output table {table!r} has no snapshot to export") from exc
    _in_parallel([lambda t=t, df=df: write_csv(df, f"{exports_root.rstrip('/')}/{t}.csv", compression="gzip") for t, df in snaps])
    frames = []
    for table, snap in snaps:
        frames.append(snap.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"),
                                                                             "row_count"))
    if not frames:
        raise ValueError(f"no output table under {output.root}")
    return _union(frames)


def _stage_marker(lake: Lake, run_date: str, stage: str) -> str:
    return f"{lake.root}/_runs/{run_date}/{stage}.done"


def _stage_done(lake: Lake, run_date: str, stage: str) -> bool:
    return storage.exists(lake.spark, _stage_marker(lake, run_date, stage))


def _mark_stage(lake: Lake, run_date: str, stage: str, version: str) -> None:
    storage.mark(lake.spark, _stage_marker(lake, run_date, stage), version)


def daily_etl_run(spark: SparkSession, landing: str, lake: Lake, run_date: str, strict: bool = True) -> DataFrame:
    """One day's run: land and extract, transform, load, each only after the previous succeeded.

    Stages that finished for ``run_date`` are recorded, so a restarted run skips
    them and redoes only the rest; since stages replace whole snapshots and only
    finished versions are read, the final exports equal those of one
    uninterrupted run.  A day without payload records still exports the latest
    snapshots.  Schedule it once a day (for example from cron or a workflow
    scheduler, without catch-up of missed days).
    """
    version = lake.next_version()
    if not _stage_done(lake, run_date, "extract"):
        land_tables(spark, landing, lake, version)
        payloads = landed_payloads(spark, landing)
        try:
            if payloads is None:
                raise NoRecordsError(f"no payload documents in {landing}")
            extract_payloads(spark, payloads, lake.raw, version)
        except NoRecordsError as missing:
            log.warning("%s: %s", run_date, missing)
        _mark_stage(lake, run_date, "extract", version)
    if not _stage_done(lake, run_date, "transform"):
        build_warehouse(spark, lake, version, strict=strict)
        if {"fact_sensor_readings", "fact_production"} <= set(lake.output.tables()):
            build_rollups(spark, lake.output, lake.rollups, version)
        _mark_stage(lake, run_date, "transform", version)
    manifest = export_tables(spark, lake.output, lake.exports)
    _mark_stage(lake, run_date, "load", version)
    return manifest


# -- manifests of a full run in plain SQL over the raw tables, for checking --------------------------------------

_DIM_CTES = {"dim_date": ("d_date", "date_sk"), "dim_time": ("d_time", "time_sk"),
             "dim_factory": ("d_factory", "factory_sk"), "dim_production_line": ("d_line", "line_sk"),
             "dim_machine": ("d_machine", "machine_sk"), "dim_sensor": ("d_sensor", "sensor_sk"),
             "dim_shift": ("d_shift", "shift_sk"), "dim_operator": ("d_operator", "operator_sk"),
             "dim_order": ("d_order", "order_sk"), "dim_product": ("d_product", "product_sk"),
             "dim_alert_type": ("d_alert_type", "alert_type_sk"),
             "dim_maintenance_type": ("d_maintenance_type", "maint_type_sk")}
_FACT_CTES = {"fact_production": "f_production", "fact_quality": "f_quality",
              "fact_sensor_readings": "f_sensor_readings", "fact_maintenance": "f_maintenance",
              "fact_alerts": "f_alerts"}

_CLEAN_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST(sum({i}) AS DECIMAL(38,0)) AS id_sum FROM c_{t}"
    for t, i in TABLE_IDS.items())
_DIM_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS table_name, count(*) AS row_count, CAST(sum({k}) AS DECIMAL(38,0)) AS key_sum FROM {c}"
    for d, (c, k) in _DIM_CTES.items())
_FACT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS table_name, count(*) AS row_count, CAST(sum(date_sk) AS DECIMAL(38,0)) AS date_key_sum FROM {c}"
    for f, c in _FACT_CTES.items())

CLEAN_ALL_SQL = with_warehouse(_CLEAN_COUNTS)
BUILD_DIMENSIONS_SQL = with_warehouse(_DIM_COUNTS)
BUILD_FACTS_SQL = with_warehouse(_FACT_COUNTS)
BUILD_WAREHOUSE_SQL = with_warehouse(
    f"SELECT 'processed' AS layer, table_name, row_count FROM ({_CLEAN_COUNTS})\nUNION ALL\n"
    f"SELECT 'output' AS layer, table_name, row_count FROM ({_DIM_COUNTS})\nUNION ALL\n"
    f"SELECT 'output' AS layer, table_name, row_count FROM ({_FACT_COUNTS})")
EXPORT_TABLES_SQL = with_warehouse(
    f"SELECT table_name, row_count FROM ({_DIM_COUNTS})\nUNION ALL\n"
    f"SELECT table_name, row_count FROM ({_FACT_COUNTS})")
EXTRACT_PAYLOADS_SQL = """
SELECT k AS table_name, CAST(sum(coalesce(json_array_length(json_extract(body, '$.tables."' || k || '"')), 0))
       AS BIGINT) AS row_count
FROM (SELECT body, unnest(json_keys(body, '$.tables')) AS k FROM payloads)
GROUP BY k HAVING sum(coalesce(json_array_length(json_extract(body, '$.tables."' || k || '"')), 0)) > 0"""
SNAPSHOT_MACHINES_SQL = "SELECT * FROM machines"
ACTIVE_MACHINES_SQL = "SELECT * FROM machines WHERE is_active"
QUALITY_CHECKS_SQL = "SELECT * FROM quality_checks"


# -- rollups, detail retention and raw-data quarantine ----------------------------------------------------------

def build_rollups(spark: SparkSession, output: SnapshotStore, rollups: SnapshotStore, version: str) -> DataFrame:
    """Store the daily sensor rollup, with a summary of each day's values, and the weekly production rollup under ``version``.

    Days whose reading detail was shortened since keep their earlier rollup.
    Manifest: table_name, row_count.
    """
    from .analytics import daily_sensor_rollup, value_summary, weekly_production_rollup

    fresh = {
        "daily_sensor_rollup": _with_history(daily_sensor_rollup(output.read("fact_sensor_readings"), value_summary()), rollups, "daily_sensor_rollup"),
        "weekly_production_rollup": weekly_production_rollup(output.read("fact_production"), output.read("dim_date")),
    }
    _in_parallel([lambda n=n: rollups.write(n, fresh[n], version) for n in fresh])
    return _union([rollups.read(n, version).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in fresh])


def _with_history(fresh: DataFrame, rollups: SnapshotStore, name: str) -> DataFrame:
    """A daily rollup in which each day comes from the stored or the fresh one, whichever has seen more of its readings."""
    try:
        stored = rollups.read(name, schema=fresh.schema)
    except KeyError:
        return fresh
    both = fresh.withColumn("is_fresh", F.lit(True)).unionByName(stored.withColumn("is_fresh", F.lit(False)))
    seen = both.groupBy("date_sk", "is_fresh").agg(F.sum("reading_count").alias("seen"))
    chosen = seen.groupBy("date_sk").agg(F.max_by("is_fresh", F.struct("seen", "is_fresh")).alias("is_fresh"))
    # One row for each day, so the rollup with its many summaries stays where it is.
    return both.join(F.broadcast(chosen), ["date_sk", "is_fresh"], "left_semi").select(*fresh.columns)


def apply_detail_retention(spark: SparkSession, output: SnapshotStore, rollups: SnapshotStore,
                           as_of: str = "2026-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Drop stored reading detail older than ``days`` days before ``as_of``, keeping history in daily rollups.

    The daily rollup of the full detail is stored first; only then is the
    shortened detail written as a newer version of the reading fact.  Older
    versions stay readable.  Returns the retained rows.
    """
    from .analytics import daily_sensor_rollup, value_summary

    detail = output.read("fact_sensor_readings")
    rollup = _with_history(daily_sensor_rollup(detail, value_summary()), rollups, "daily_sensor_rollup")
    rollups.write("daily_sensor_rollup", rollup, rollups.next_version(["daily_sensor_rollup"]))
    version = output.next_version(["fact_sensor_readings"])
    oldest = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    output.write("fact_sensor_readings", detail.where(F.col("timestamp") >= oldest).hint("rebalance", F.col("date_sk")), version, by="date_sk")
    return output.read("fact_sensor_readings", version)


def validate_and_quarantine(spark: SparkSession, raw_tables: dict[str, DataFrame], quarantine: SnapshotStore,
                            version: str) -> DataFrame:
    """Count rule breaks per raw table and store every breaking row once in a ``quarantine`` table.

    Returns the counts (table_name, column_name, rule, bad_rows).
    """
    from .reports import quarantine_rows, validate_raw_tables

    rows = _union([quarantine_rows(t, df) for t, df in raw_tables.items() if t in TABLE_IDS])
    quarantine.write("quarantine", rows, version)
    return validate_raw_tables(raw_tables)
