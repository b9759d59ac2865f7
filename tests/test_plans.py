"""Physical plan checks: no Python in the row path, no cartesian products, filters reach the scans."""

import os
import re

import pytest

from plantmart import jobs
from plantmart.operators import cleaning
from plantmart.plans import analytics
from plantmart.plans.etl import Lake, _with_history, build_warehouse, extract_payloads, land_tables
from plantmart.plans.operations import alert_reading_context
from plantmart.plans.warehouse import Warehouse
from plantmart.sources.raw import read_table
from plantmart.sources.snapshots import SnapshotStore

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = ["production_kpis", "telemetry_vs_defects", "alert_sla", "maintenance_cost", "quality_by_order",
           "top_anomalous_sensors", "fact_to_fact_join", "factory_daily_scorecard", "machine_health_summary",
           "alerts_before_corrective_maintenance", "anomaly_threshold_check", "orphan_key_report",
           "sensor_zscore_anomalies", "rolling_defect_rate", "approx_distinct_sensors"]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in BANNED:
        assert op not in plan, f"{name} plan contains {op}"


def test_readings_meet_small_dimensions_without_a_shuffle(spark, data_root):
    plan = _plan(jobs.fact_sensor_readings(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_readings_with_an_id_of_their_own_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "IDS_PER_TASK", 50)
    readings = spark.range(200).selectExpr("id AS reading_id", "id / 2 AS value")
    plan = _plan(Warehouse(spark, {"sensor_readings": readings}).cleaned("sensor_readings"))
    alone = plan[:plan.index("HashAggregate (")]  # the rows that are not compared come first
    assert "Union (" in alone and "Range (" in alone and not re.search(r"\bExchange \(", alone)


def test_alert_context_brings_each_sensor_day_together_once(spark):
    alerts = spark.createDataFrame([(1, 7, "2025-03-02 06:00:00")], "alert_id bigint, sensor_id bigint, triggered_at string")
    readings = spark.createDataFrame([(7, "2025-03-01 07:00:00", 2.0, True), (7, "2025-03-01 07:00:00", 4.0, False), (7, "2025-03-01 05:00:00", 9.0, True)],
                                     "sensor_id bigint, timestamp string, value double, is_anomaly boolean")
    context = alert_reading_context(alerts, readings)
    assert not re.search(r"hashpartitioning\(sensor_id#\d+L, at#", _plan(context))
    assert [(r.last_value, r.readings_24h, r.mean_24h, r.anomalies_24h) for r in context.collect()] == [(3.0, 2, 3.0, 1)]


def test_stored_rollup_is_not_shuffled_to_choose_its_days(spark, scratch):
    rollups = SnapshotStore(spark, f"{scratch}/rollups")
    rollup = spark.createDataFrame([(20250301, 7, 5), (20250302, 7, 2)], "date_sk int, sensor_sk bigint, reading_count bigint")
    rollups.write("daily_sensor_rollup", rollup, "20250303T000000")
    fresh = spark.createDataFrame([(20250301, 7, 1), (20250302, 7, 3)], rollup.schema)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rollup were large
    try:
        chosen = _with_history(fresh, rollups, "daily_sensor_rollup")
        assert "SortMergeJoin" not in _plan(chosen)
        assert sorted(map(tuple, chosen.collect())) == [(20250301, 7, 5), (20250302, 7, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_filters_and_columns_reach_stored_fact(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    lake = Lake(spark, os.path.join(scratch, "lake"))
    version = lake.next_version()
    land_tables(spark, src, lake, version)
    extract_payloads(spark, read_table(spark, src, "payloads"), lake.raw, version)
    build_warehouse(spark, lake, version)
    fact = lake.output.read("fact_production")
    q = analytics.production_kpis(fact, lake.output.read("dim_date"), lake.output.read("dim_factory"), 2025)
    plan = _plan(q)
    pushed = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters:") and "date_sk" in line]
    assert any("GreaterThanOrEqual(date_sk,20250101)" in p and "LessThanOrEqual(date_sk,20251231)" in p for p in pushed)
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema:") and "units_produced" in line]
    assert schemas and all("cycle_time_avg" not in s and "target_units" not in s for s in schemas)
