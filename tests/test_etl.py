"""End-to-end runs from landed files to CSV exports in fresh folders."""

import os
import re
import shutil

import pytest

from compare import compare, duckdb_connection, rows_of
from plantmart import jobs
from plantmart.plans import etl
from plantmart.schemas import RAW_SCHEMAS
from plantmart.session import work_dir
from plantmart.sources.csv import read_csv
from plantmart.sources.daily import read_days, replace_days, store_days
from plantmart.sources.raw import read_table


def test_daily_run_exports_and_restart(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    manifest = etl.daily_etl_run(spark, src, lake, "2025-03-01")
    expected = rows_of(duckdb_connection(src).execute(etl.EXPORT_TABLES_SQL).fetchall())
    assert compare(rows_of(manifest.collect()), expected) is None

    snap = lake.output.read("fact_alerts")
    back = read_csv(spark, os.path.join(lake.exports, "fact_alerts.csv"), snap.schema)
    assert back.exceptAll(snap).count() == 0 and snap.exceptAll(back).count() == 0

    # The same day again: finished stages are skipped and the exports are the same.
    versions = lake.output.versions("fact_alerts")
    again = etl.daily_etl_run(spark, src, lake, "2025-03-01")
    assert compare(rows_of(again.collect()), expected) is None
    assert lake.output.versions("fact_alerts") == versions

    # A new day writes new versions and keeps the old ones.
    etl.daily_etl_run(spark, src, lake, "2025-03-02")
    assert len(lake.output.versions("fact_alerts")) == 2 and len(lake.raw.versions("machines")) == 2


def test_partial_input_skips_what_cannot_be_built(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name in ["factories", "production_lines", "machines", "operators", "maintenance_logs", "alerts", "payloads"]:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    version = lake.next_version()
    etl.land_tables(spark, landing, lake, version)
    etl.extract_payloads(spark, read_table(spark, landing, "payloads"), lake.raw, version)
    built = {(r.layer, r.table_name) for r in etl.build_warehouse(spark, lake, version).collect()}
    assert ("output", "fact_maintenance") in built and ("output", "dim_alert_type") in built
    assert ("output", "fact_alerts") not in built and ("output", "dim_sensor") not in built
    assert ("output", "fact_sensor_readings") not in built and ("processed", "sensors") not in built
    assert spark.sql("SELECT count(*) AS n FROM fact_maintenance").first().n > 0


def test_export_fails_on_table_without_snapshot(spark, scratch):
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    lake.output.write("dim_x", df, lake.next_version())
    os.makedirs(os.path.join(scratch, "lake", "output", "dim_empty"))
    with pytest.raises(ValueError, match="dim_empty"):
        etl.export_tables(spark, lake.output, lake.exports)


def test_extract_payloads_manifest(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01")
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    version = lake.next_version()
    manifest = etl.extract_payloads(spark, read_table(spark, src, "payloads"), lake.raw, version)
    expected = rows_of(duckdb_connection(src).execute(etl.EXTRACT_PAYLOADS_SQL).fetchall())
    assert compare(rows_of(manifest.collect()), expected) is None
    assert lake.raw.read("shifts").schema == RAW_SCHEMAS["shifts"]


def test_no_records_is_an_error(spark, scratch):
    import datetime as dt

    # Made-up documents whose lists are empty or null.
    docs = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), '{"tables": {"defects": [], "shifts": null}}')],
                                 "payload_id bigint, received_at timestamp, body string")
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    with pytest.raises(ValueError, match="no payload document"):
        etl.extract_payloads(spark, docs, lake.raw, lake.next_version())


def test_rollups_and_retention(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from plantmart.plans import analytics

    src = os.path.join(data_root, "sf0.001")
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    version = lake.next_version()
    etl.land_tables(spark, src, lake, version)
    etl.extract_payloads(spark, read_table(spark, src, "payloads"), lake.raw, version)
    etl.build_warehouse(spark, lake, version)
    full = lake.output.read("fact_sensor_readings")
    names = {r.table_name for r in etl.build_rollups(spark, lake.output, lake.rollups, version).collect()}
    assert names == {"daily_sensor_rollup", "weekly_production_rollup"}
    kept = etl.apply_detail_retention(spark, lake.output, lake.rollups)
    expected = full.where("timestamp >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAYS")
    assert kept.exceptAll(expected).count() == 0 and expected.exceptAll(kept).count() == 0
    assert lake.output.read("fact_sensor_readings").count() == kept.count() < full.count()
    assert len(lake.output.versions("fact_sensor_readings")) == 2
    etl.apply_detail_retention(spark, lake.output, lake.rollups, days=30)
    etl.build_rollups(spark, lake.output, lake.rollups, lake.next_version())
    rollup, history = lake.rollups.read("daily_sensor_rollup"), analytics.daily_sensor_rollup(full)
    assert rollup.select("date_sk", "sensor_sk", "reading_count").exceptAll(history.select("date_sk", "sensor_sk", "reading_count")).count() == 0
    assert rollup.count() == history.count()


@pytest.mark.parametrize("stage", ["extract_payloads", "build_dimensions", "export_tables"])
def test_restart_after_a_stop_gives_the_same_exports(spark, data_root, scratch, monkeypatch, stage):
    src = os.path.join(data_root, "sf0.001")
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    done = getattr(etl, stage)

    def stopped(*args, **kwargs):
        done(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(etl, stage, stopped)
        etl.daily_etl_run(spark, src, lake, "2025-03-01")
    found = {tuple(r) for r in etl.daily_etl_run(spark, src, lake, "2025-03-01").collect()}
    expected = duckdb_connection(src).execute(etl.EXPORT_TABLES_SQL).fetchall()
    assert found == set(expected)


def test_days_with_json_files_and_without_payloads(spark, data_root, scratch):
    src, landing = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "payloads"))
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    bodies = [r.body for r in read_table(spark, src, "payloads").collect()]
    for i, body in enumerate(bodies):
        with open(os.path.join(landing, "payloads", f"{i}.json"), "w", encoding="utf-8") as out:
            out.write(body)
    first = {tuple(r) for r in etl.daily_etl_run(spark, landing, lake, "2025-03-01").collect()}
    assert ("dim_shift", 3) in first
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert {tuple(r) for r in etl.daily_etl_run(spark, empty, lake, "2025-03-02").collect()} == first


def test_quarantine_holds_each_breaking_row_once(spark, scratch):
    # Made-up raw rows: one without an id, one with unreadable time text, one with both.
    logs = spark.createDataFrame(
        [(1, 1, "corrective", "2024-01-01", None, None, None, None), (None, 1, "corrective", "2024-01-01", None, None, None, None),
         (3, 1, "corrective", "01/02/2024", None, None, None, None), (None, 1, "x", "soon", None, None, None, None)],
        RAW_SCHEMAS["maintenance_logs"])
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    counts = {(r.column_name, r.rule): r.bad_rows for r in
              etl.validate_and_quarantine(spark, {"maintenance_logs": logs}, lake.raw, lake.next_version()).collect()}
    assert counts == {("log_id", "null_id"): 2, ("performed_date", "bad_time"): 2}
    q = lake.raw.read("quarantine").collect()
    assert len(q) == 3 and sorted(len(r.broken_rules) for r in q) == [1, 1, 2]


def test_reports_read_only_the_latest_finished_run(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    first = lake.next_version()
    etl.land_tables(spark, src, lake, first)
    etl.extract_payloads(spark, read_table(spark, src, "payloads"), lake.raw, first)
    etl.build_warehouse(spark, lake, first)
    # A later run that stopped after its first fact.
    lake.output.write("fact_production", lake.output.read("fact_production").limit(0), lake.next_version())
    stored, raw = jobs.production_kpis(spark, lake.root), jobs.production_kpis(spark, src)
    assert stored.count() > 0 and compare(rows_of(stored.collect()), rows_of(raw.collect())) is None
    assert all("/output/" in f for f in stored.inputFiles())


def test_replaced_days_never_mix_versions(spark, scratch):
    path = os.path.join(scratch, "fact")

    def rows(v, *days):
        return spark.createDataFrame([(v, d, None) for d in days], "v int, date_sk int, note string")

    store_days(rows(1, 20250101, 20250102, 20250103, None), path)
    for version in (2, 3):
        assert replace_days(spark, rows(2, 20250101, 20250102, 20250102, None), path, 20250102, 20250103) == version
    found = read_days(spark, path)
    assert {tuple(r) for r in found.select("date_sk", "v", "version").collect()} == {(20250101, 1, 1), (None, 1, 1), (20250102, 2, 3)}
    assert found.where("date_sk = 20250102").count() == 2
    assert replace_days(spark, rows(3, 20250103), path, 20250103, 20250104) == 4 and read_days(spark, path).where("date_sk = 20250103").first().v == 3


def test_facts_are_read_by_day_and_keep_their_columns(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    etl.daily_etl_run(spark, src, lake, "2025-03-01")
    for name in ("fact_production", "fact_sensor_readings"):
        stored, plan = lake.output.read(name), getattr(jobs, name)(spark, src)
        assert stored.dtypes == plan.dtypes
        days = stored.where("date_sk BETWEEN 20250301 AND 20250303")
        scan = days._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^\]]*date_sk", scan) and days.count() > 0
        assert days.count() == plan.where("date_sk BETWEEN 20250301 AND 20250303").count()


def test_known_members_keep_their_keys(spark, scratch):
    store = etl.Lake(spark, os.path.join(scratch, "lake"))
    deliveries = [["b", "d"], ["a", "b", None, "d"], ["a", "c"]]
    for number, codes in enumerate(deliveries + deliveries[-1:]):
        version = store.next_version()
        # Made-up orders with only their product codes.
        orders = spark.createDataFrame([(i, code, None, None, None, None, None) for i, code in enumerate(codes)], RAW_SCHEMAS["production_orders"])
        store.processed.write("production_orders", orders, version)
        etl.build_dimensions(spark, store.processed, store.output, version)
        keys = {r.product_code: r.product_sk for r in store.output.read("dim_product", version).collect()}
        assert keys == dict(list({"b": 1, "d": 2, None: 3, "a": 4, "c": 5}.items())[:[2, 4, 5, 5][number]])


def test_members_keep_their_keys_after_a_stopped_run(spark, scratch):
    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    sources = {"production_orders": "order_id bigint, product_code string", "alerts": "alert_id bigint, alert_type string, severity string",
               "maintenance_logs": "log_id bigint, maintenance_type string"}

    def deliver(codes):
        version = lake.next_version()
        for table, schema in sources.items():
            rows = [(i, code, "low") if table == "alerts" else (i, code) for i, code in enumerate(codes)]
            lake.processed.write(table, spark.createDataFrame(rows, schema), version)
        return version

    def build(version):
        etl.build_dimensions(spark, lake.processed, lake.output, version)

    with pytest.raises(ValueError, match="no finished run"):
        etl.member_keys(lake.output)
    first = deliver(["m", "x", "m"])
    build(first)
    lake.output.finish_run(first)
    build(deliver(["x", None, "b"]))  # stopped before its facts
    last = lake.next_version()
    build(last)
    for fact, reference in etl.DERIVED_FACTS.values():
        lake.output.write(fact, spark.createDataFrame([(1,), (4,), (4,), (None,)], f"{reference} int"), last)
    lake.output.finish_run(last)
    found = etl.member_keys(lake.output).collect()
    for name in etl.DERIVED_FACTS:
        assert sorted((r.member_key, r.member_name, r.first_run, r.fact_rows) for r in found if r.dimension == name) == [
            (1, "m", 1, 1), (2, "x", 1, 0), (3, None, 2, 0), (4, "b", 2, 2)]


def test_records_of_documents_take_less_room_than_their_text(spark, scratch):
    records = ", ".join(f'{{"defect_id": {i}, "description": "scratch on the left side of the housing"}}' for i in range(20000))
    documents = spark.createDataFrame([(1, f'{{"tables": {{"defects": [{records}]}}}}')], "payload_id bigint, body string")

    def size():
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(work_dir(spark).removeprefix("file:")) for name in names)

    before = size()
    raw = etl.Lake(spark, os.path.join(scratch, "lake")).raw
    assert [tuple(row) for row in etl.extract_payloads(spark, documents, raw, "20250101T000000").collect()] == [("defects", 20000)]
    assert size() - before < len(records) / 4


def test_exports_are_compressed_text(spark, scratch):
    import glob
    import gzip

    lake = etl.Lake(spark, os.path.join(scratch, "lake"))
    rows = spark.range(5000).selectExpr("id", "if(id % 2 = 0, 'stopped, \"cleaned\"', null) AS note")
    lake.output.write("fact_stop", rows, lake.next_version())
    assert etl.export_tables(spark, lake.output, lake.exports).first().row_count == 5000
    files = glob.glob(os.path.join(lake.exports, "fact_stop.csv", "part-*"))
    assert files
    for name in files:
        with gzip.open(name, "rt", encoding="utf-8") as text:
            assert text.readline() == "id,note\n"
    back = read_csv(spark, os.path.join(lake.exports, "fact_stop.csv"), rows.schema)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
