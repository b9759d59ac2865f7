"""Properties of the plans: row counts with unique keys, partition independence, Q2 against its pairs."""

import os

from pyspark.sql import functions as F

from compare import compare, rows_of
from plantmart.plans import analytics
from plantmart.plans.warehouse import Warehouse


def test_results_do_not_depend_on_partitioning(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    results = []
    for parts in (1, 3, 16):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            raw = Warehouse.from_folder(spark, src).raw
            spread = {t: raw[t].repartition(parts) for t in raw}
            wh = Warehouse(spark, spread)
            kpis = analytics.production_kpis(wh.fact("fact_production"), wh.dimension("dim_date"),
                                             wh.dimension("dim_factory"))
            sla = analytics.alert_sla(wh.fact("fact_alerts"), wh.dimension("dim_alert_type"), wh.dimension("dim_date"))
            results.append((rows_of(kpis.collect()), rows_of(sla.collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    for kpis, sla in results[1:]:
        assert compare(kpis, results[0][0]) is None
        assert compare(sla, results[0][1], ordered=True) is None


def test_telemetry_equals_its_pairs(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    wh = Warehouse.from_folder(spark, src)
    readings, production = wh.fact("fact_sensor_readings"), wh.fact("fact_production")
    dim_time, dim_date, dim_machine = wh.dimension("dim_time"), wh.dimension("dim_date"), wh.dimension("dim_machine")
    fast = analytics.telemetry_vs_defects(readings, production, dim_time, dim_date, dim_machine)
    r = (readings.join(dim_time.select("time_sk", "hour_of_day"), "time_sk")
         .join(dim_date.where(F.col("date_actual").between("2025-01-01", "2025-01-07"))
               .select("date_sk", "date_actual"), "date_sk")
         .join(dim_machine.select("machine_sk", "machine_name"), "machine_sk"))
    p = production.select(F.col("date_sk").alias("p_date"), F.col("line_sk").alias("p_line"), "units_defective")
    pairs = r.join(p, (r["date_sk"] == p["p_date"]) & (r["line_sk"] == p["p_line"]), "left")
    slow = (pairs.groupBy("date_actual", "hour_of_day", "machine_name")
            .agg(F.avg("value").alias("avg_sensor"), F.sum("units_defective").alias("defects")))
    assert compare(rows_of(fast.collect()), rows_of(slow.collect())) is None
