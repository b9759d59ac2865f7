"""Percentiles from stored summaries against the ranks of all values, and bounded summaries."""

import math
import os

from plantmart import jobs
from plantmart.plans import analytics


def rank_error(values, value, q):
    """How far the nearest rank of ``value`` is from that of the q-quantile."""
    wanted, first = math.ceil(q * len(values)), values.index(value) + 1
    return max(first - wanted, wanted - (first + values.count(value) - 1), 0)


def test_percentiles_outlive_the_detail(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fact = jobs.fact_sensor_readings(spark, folder).where("date_sk IS NOT NULL AND value IS NOT NULL")
    groups = {}
    for date_sk, sensor, value in fact.select("date_sk", "sensor_sk", "value").collect():
        groups.setdefault((date_sk // 10000, (date_sk // 100 % 100 - 1) // 3, sensor), []).append(value)
    found = jobs.sensor_percentiles_after_retention(spark, folder).collect()
    assert len(found) == len(groups)
    for row in found:
        values = sorted(groups[row.quarter_start.year, (row.quarter_start.month - 1) // 3, row.sensor_sk])
        assert row.readings == len(values)
        assert all(rank_error(values, row[f"p{q}"], q / 100) <= math.ceil(0.02 * len(values)) for q in (50, 95, 99))


def test_summaries_stay_small(spark):
    readings = spark.range(2_000_000).selectExpr("20250101 + CAST(id % 2 AS INT) AS date_sk", "1L AS sensor_sk", "CAST(id AS DOUBLE) AS value", "false AS is_anomaly")
    rollup = analytics.daily_sensor_rollup(readings.repartition(7), analytics.value_summary())
    assert rollup.selectExpr("max(length(value_summary))").first()[0] < 40_000
    row = analytics.quarterly_percentiles(rollup).first()
    assert row.readings == 2_000_000
    assert all(abs(row[f"p{q}"] - q * 20_000) < 20_000 for q in (50, 95, 99))


def test_sensors_without_values_have_no_percentiles(spark):
    readings = spark.createDataFrame([(20250101, 1, None, True), (20250101, None, 5.0, False), (None, 2, 1.0, False)],
                                     "date_sk int, sensor_sk bigint, value double, is_anomaly boolean")
    rows = analytics.quarterly_percentiles(analytics.daily_sensor_rollup(readings, analytics.value_summary())).collect()
    assert [(r.sensor_sk, r.readings, r.p50, r.p99) for r in rows] == [(None, 1, 5.0, 5.0)]
