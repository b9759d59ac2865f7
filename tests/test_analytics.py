"""Analytic queries on small built inputs, and equivalence of the pre-aggregated plans with brute force."""

from pyspark.sql import functions as F

from plantmart.plans import analytics as A


def test_quality_by_order_threshold_is_strict(spark):
    fact = spark.createDataFrame([(20250101, 1, 1, 5.0, 1, True), (20250101, 1, 1, 5.0, 1, False),
                                  (20250101, 2, 1, 20.0, 3, False), (20240101, 2, 1, 90.0, 9, False)],
                                 "date_sk int, order_sk bigint, product_sk int, defect_rate_pct double, "
                                 "defects_found bigint, check_passed boolean")
    orders = spark.createDataFrame([(1, 1), (2, 2)], "order_sk bigint, order_id bigint")
    products = spark.createDataFrame([(1, "A")], "product_sk int, product_code string")
    out = A.quality_by_order(fact, orders, products).collect()
    assert [tuple(r) for r in out] == [(2, "A", 3, 20.0, 1)]


def test_top_k_ties_break_on_keys(spark):
    fact = spark.createDataFrame([(20250101, s, m, True, 80) for s, m in [(2, 1), (1, 1), (3, 1), (3, 1)]],
                                 "date_sk int, sensor_sk bigint, machine_sk bigint, is_anomaly boolean, quality_score int")
    sensors = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "sensor_sk bigint, sensor_id bigint")
    machines = spark.createDataFrame([(1, None, "M")], "machine_sk bigint, line_id bigint, machine_name string")
    out = A.top_anomalous_sensors(fact, sensors, machines, k=2).collect()
    assert [(r.sensor_id, r.anomaly_count) for r in out] == [(3, 2), (1, 1)]


def test_alerts_before_corrective_maintenance(spark):
    from plantmart.plans.operations import alerts_before_corrective_maintenance

    alerts = spark.createDataFrame([(1, 9, "2024-01-01 23:00:00"), (2, 9, "2024-01-10 01:00:00"), (3, None, "2024-01-01")],
                                   "alert_id bigint, machine_id bigint, triggered_at string")
    logs = spark.createDataFrame([(20, 9, "corrective", "2024-01-08"), (21, 9, "corrective", "2024-01-05T10:00:00"),
                                  (19, 9, "corrective", "2024-01-05"), (22, 9, "preventive", "2024-01-02"),
                                  (23, 9, "corrective", "2024-01-18")],
                                 "log_id bigint, machine_id bigint, maintenance_type string, performed_date string")
    out = alerts_before_corrective_maintenance(alerts, logs).collect()
    assert [(r.alert_id, r.log_id, r.days_to_maintenance) for r in out] == [(1, 19, 4)]


def test_zscore_against_brute_force(spark, data_root):
    import os

    from plantmart.plans.statistics import sensor_zscore_anomalies
    from plantmart.plans.warehouse import Warehouse

    wh = Warehouse.from_folder(spark, os.path.join(data_root, "sf0.001"), tables=["sensor_readings"])
    readings = wh.cleaned("sensor_readings")
    pdf = readings.where(F.col("sensor_id").isNotNull() & F.col("value").isNotNull()).toPandas()
    g = pdf.groupby("sensor_id")["value"]
    pdf["m"], pdf["s"] = g.transform("mean"), g.transform(lambda v: v.std(ddof=0))
    expect = set(pdf[(pdf.s > 0) & ((pdf.value - pdf.m).abs() > 3 * pdf.s)].reading_id)
    got = {r.reading_id for r in sensor_zscore_anomalies(readings).collect()}
    assert got == expect


def test_approx_percentiles_within_rank_error(spark, data_root):
    import math
    import os

    from plantmart.plans.statistics import approx_sensor_percentiles
    from plantmart.plans.warehouse import Warehouse

    wh = Warehouse.from_folder(spark, os.path.join(data_root, "sf0.01"), tables=["sensor_readings"])
    readings = wh.cleaned("sensor_readings")
    values = {}
    for r in readings.where("sensor_id IS NOT NULL AND value IS NOT NULL").select("sensor_id", "value").collect():
        values.setdefault(r.sensor_id, []).append(r.value)
    for row in approx_sensor_percentiles(readings).collect():
        vals = sorted(values[row.sensor_id])
        n = len(vals)
        assert row.readings == n
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_approx_distinct_sensors_close_to_exact(spark, data_root):
    import os

    from plantmart.plans.warehouse import Warehouse

    wh = Warehouse.from_folder(spark, os.path.join(data_root, "sf0.01"))
    fact = wh.fact("fact_sensor_readings")
    approx = {(r.line_sk, r.date_sk): (r.readings, r.sensors) for r in A.approx_distinct_sensors(fact).collect()}
    exact = (fact.where("date_sk IS NOT NULL AND line_sk IS NOT NULL").groupBy("line_sk", "date_sk")
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("sensor_sk").alias("d")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        n, est = approx[(r.line_sk, r.date_sk)]
        assert n == r.n and (est == r.d if r.d < 100 else abs(est - r.d) <= 0.05 * r.d)


def test_alerts_made_equal_by_fills_stay_apart(spark):
    from plantmart.plans.operations import alerts_before_corrective_maintenance

    # Two made-up alert rows that differ in nothing any more.
    alerts = spark.createDataFrame([(1, 5, "2024-01-03 10:00:00")] * 2 + [(2, 5, "2024-01-20 00:00:00"), (3, None, "2024-01-03 10:00:00")],
                                   "alert_id bigint, machine_id bigint, triggered_at string")
    logs = spark.createDataFrame([(9, 5, "2024-01-10", "corrective"), (8, 5, "2024-01-10", "corrective"), (7, 5, "2024-01-11", "corrective")],
                                 "log_id bigint, machine_id bigint, performed_date string, maintenance_type string")
    found = alerts_before_corrective_maintenance(alerts, logs).collect()
    assert [(r.alert_id, r.log_id, r.days_to_maintenance) for r in found] == [(1, 8, 7)] * 2
