"""Analytic queries over the star schema.

Joins to dimensions are inner: NULL keys drop out and repeated dimension keys
multiply rows.  Wherever the grouping allows, the fact is aggregated on its own
keys first and only those partial sums meet the dimensions, so the join works
on one row per key combination instead of one per event; repeated dimension
rows still multiply the partial sums exactly as they would multiply the rows.
Date ranges are also applied to the fact's own ``date_sk`` so that they reach
the fact scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .warehouse_sql import with_warehouse


#: Values that a summary holds at its finest level; the error of ranks falls as it grows.
SUMMARY_SIZE = 800


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den != 0, num / den)


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def year_range(year: int) -> tuple[int, int]:
    return year * 10000 + 101, year * 10000 + 1231


def _to_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


# -- production -------------------------------------------------------------------------------------------------

def production_kpis(fact_production: DataFrame, dim_date: DataFrame, dim_factory: DataFrame,
                    year: int = 2025) -> DataFrame:
    """Per (year, factory_name, line_sk): produced and defective units and mean efficiency."""
    lo, hi = year_range(year)
    part = (fact_production.where(F.col("date_sk").between(lo, hi))
            .groupBy("date_sk", "factory_sk", "line_sk")
            .agg(F.sum("units_produced").alias("su"), F.sum("units_defective").alias("sd"),
                 F.sum("efficiency_percentage").alias("se"), F.count("efficiency_percentage").alias("ce")))
    days = dim_date.where((F.col("year") == year) & F.col("date_sk").between(lo, hi)).select("date_sk", "year")
    factories = dim_factory.select("factory_sk", "factory_name")
    joined = part.join(days, "date_sk").join(factories, "factory_sk")
    return (joined.groupBy("year", "factory_name", "line_sk")
            .agg(F.sum("su").cast("long").alias("total_units"), F.sum("sd").cast("long").alias("total_defects"),
                 ratio(F.sum("se"), F.sum("ce")).alias("avg_eff")))


def weekly_production_rollup(fact_production: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per (year, ISO week, line_sk): records, units, defective units and downtime."""
    part = (fact_production.groupBy("date_sk", "line_sk")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("units_produced").alias("su"),
                 F.sum("units_defective").alias("sd"), F.sum("downtime_minutes").alias("sm")))
    joined = part.join(dim_date.select("date_sk", "year", "week_of_year"), "date_sk")
    return (joined.groupBy("year", "week_of_year", "line_sk")
            .agg(F.sum("n").cast("long").alias("records"), F.sum("su").cast("long").alias("units_produced"),
                 F.sum("sd").cast("long").alias("units_defective"),
                 F.sum("sm").cast("long").alias("downtime_minutes")))


def production_by_shift(fact_production: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Per (date_sk, shift_name): records, units, defective units, downtime, mean efficiency."""
    part = (fact_production.where(F.col("date_sk").isNotNull())
            .groupBy("date_sk", "shift_sk")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("units_produced").alias("su"),
                 F.sum("units_defective").alias("sd"), F.sum("downtime_minutes").alias("sm"),
                 F.sum("efficiency_percentage").alias("se"), F.count("efficiency_percentage").alias("ce")))
    joined = part.join(dim_shift.select("shift_sk", "shift_name"), "shift_sk")
    return (joined.groupBy("date_sk", "shift_name")
            .agg(F.sum("n").cast("long").alias("records"), F.sum("su").cast("long").alias("units_produced"),
                 F.sum("sd").cast("long").alias("units_defective"),
                 F.sum("sm").cast("long").alias("downtime_minutes"),
                 ratio(F.sum("se"), F.sum("ce")).alias("avg_efficiency")))


def product_yield(fact_production: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product code: units produced, defective units and the good share."""
    both = F.col("units_produced").isNotNull() & F.col("units_defective").isNotNull()
    part = (fact_production.groupBy("product_sk")
            .agg(F.sum("units_produced").alias("su"), F.sum("units_defective").alias("sd"),
                 F.sum(F.when(both, F.col("units_produced"))).alias("bu"),
                 F.sum(F.when(both, F.col("units_defective"))).alias("bd")))
    joined = part.join(dim_product.select("product_sk", "product_code"), "product_sk")
    agg = joined.groupBy("product_code").agg(
        F.sum("su").cast("long").alias("units_produced"), F.sum("sd").cast("long").alias("units_defective"),
        F.sum("bu").alias("bu"), F.sum("bd").alias("bd"))
    return agg.select("product_code", "units_produced", "units_defective",
                      ratio((F.col("bu") - F.col("bd")) * 100.0, F.col("bu").cast("double")).alias("yield_pct"))


def line_downtime_monthly(fact_production: DataFrame, fact_maintenance: DataFrame,
                          dim_date: DataFrame) -> DataFrame:
    """Per (year, month, line_sk): production downtime minutes next to maintenance downtime hours."""
    cal = dim_date.select("date_sk", "year", "month_number")
    prod = (fact_production.where(F.col("line_sk").isNotNull())
            .groupBy("date_sk", "line_sk").agg(F.sum("downtime_minutes").alias("pm"))
            .join(cal, "date_sk")
            .groupBy("year", "month_number", "line_sk").agg(F.sum("pm").cast("long").alias("production_downtime_min")))
    maint = (fact_maintenance.where(F.col("line_sk").isNotNull())
             .groupBy("date_sk", "line_sk").agg(F.sum("downtime_hours").alias("mh"), F.count(F.lit(1)).alias("me"))
             .join(cal, "date_sk")
             .groupBy("year", "month_number", "line_sk")
             .agg(F.sum("mh").alias("maintenance_downtime_hours"), F.sum("me").cast("long").alias("maintenance_events")))
    both = prod.join(maint, ["year", "month_number", "line_sk"], "full_outer")
    return both.select("year", "month_number", "line_sk", "production_downtime_min", "maintenance_downtime_hours",
                       F.coalesce("maintenance_events", F.lit(0).cast("long")).alias("maintenance_events"))


def rolling_defect_rate(fact_production: DataFrame, dim_date: DataFrame, days: int = 7) -> DataFrame:
    """Per line and production day: units and defective units of the trailing ``days`` calendar days.

    Rows are first summed per line and day; the trailing window then runs over
    those daily sums (at most one row per calendar day and line), ordered by a
    day number so gaps between production days are respected.
    """
    from pyspark.sql import Window

    daily = (fact_production.where(F.col("line_sk").isNotNull())
             .groupBy("line_sk", "date_sk")
             .agg(F.sum("units_produced").alias("u"), F.sum("units_defective").alias("d"))
             .join(dim_date.select("date_sk", "date_actual"), "date_sk")
             .groupBy("line_sk", "date_actual").agg(F.sum("u").alias("u"), F.sum("d").alias("d")))
    day_no = F.datediff(F.col("date_actual"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("line_sk").orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolled = daily.select("line_sk", "date_actual",
                          F.sum("u").over(w).cast("long").alias("units_7d"),
                          F.sum("d").over(w).cast("long").alias("defective_7d"))
    return rolled.withColumn("rate_7d_pct", ratio(F.col("defective_7d") * 100.0, F.col("units_7d").cast("double")))


def order_fulfillment(orders: DataFrame, output: DataFrame, strict: bool = True) -> DataFrame:
    """Per order: good units against the quantity ordered, and whether production ran late."""
    from ..functions.times import parse_time

    o = (orders.where(F.col("order_id").isNotNull())
         .groupBy("order_id")
         .agg(F.max("quantity_ordered").alias("quantity_ordered"),
              F.max(F.to_date(parse_time("target_end_date", strict))).alias("target_end_date")))
    day = F.to_date(parse_time("production_date", strict))
    in_calendar = day.between(F.lit(dt.date(2020, 1, 1)), F.lit(dt.date(2030, 12, 31)))
    p = (output.where(F.col("order_id").isNotNull())
         .groupBy("order_id")
         .agg(F.sum("units_produced").alias("up"), F.sum(F.coalesce("units_defective", F.lit(0))).alias("ud"),
              F.max(F.when(in_calendar, day)).alias("last_production_date")))
    j = o.join(p, "order_id", "left")
    up = F.coalesce("up", F.lit(0)).cast("long")
    ud = F.coalesce("ud", F.lit(0)).cast("long")
    qty = F.col("quantity_ordered")
    return j.select(
        "order_id", "quantity_ordered", "target_end_date",
        up.alias("units_produced"), ud.alias("units_defective"),
        F.when(qty.isNotNull() & (qty != 0), (up - ud) * 100.0 / qty).alias("fulfillment_pct"),
        "last_production_date",
        (F.col("last_production_date") > F.col("target_end_date")).alias("is_late"),
    )


# -- telemetry --------------------------------------------------------------------------------------------------

def telemetry_vs_defects(fact_sensor_readings: DataFrame, fact_production: DataFrame, dim_time: DataFrame,
                         dim_date: DataFrame, dim_machine: DataFrame,
                         date_from: str | dt.date = "2025-01-01", date_to: str | dt.date = "2025-01-07") -> DataFrame:
    """Hourly mean sensor value per machine name next to the defects of the same line and day.

    Each reading is paired with every production row of its (date_sk, line_sk),
    or forms one pair on its own when there is none.  Rather than materialising
    those pairs, production is reduced to a row count ``n`` and a defect sum
    ``d`` per line and day; a reading then weighs ``max(n, 1)`` in the mean and
    contributes ``d`` once to the defects, which is exactly what the pairs give.
    """
    lo, hi = _to_date(date_from), _to_date(date_to)
    lo_sk, hi_sk = lo.year * 10000 + lo.month * 100 + lo.day, hi.year * 10000 + hi.month * 100 + hi.day
    # The day range is stated on the reading time as well, so that it reaches the reading scan.
    in_days = F.col("date_sk").between(lo_sk, hi_sk) & F.to_date("timestamp").between(F.lit(lo), F.lit(hi))
    readings = (fact_sensor_readings.where(in_days)
                .groupBy("date_sk", "time_sk", "machine_sk", "line_sk")
                .agg(F.sum("value").alias("sv"), F.count("value").alias("cv"), F.count(F.lit(1)).alias("nr")))
    prod = (fact_production.where(F.col("date_sk").between(lo_sk, hi_sk) & F.col("line_sk").isNotNull())
            .groupBy("date_sk", "line_sk")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("units_defective").alias("d")))
    paired = readings.join(prod, ["date_sk", "line_sk"], "left")
    w = F.coalesce(F.col("n"), F.lit(1))
    contrib = paired.select("date_sk", "time_sk", "machine_sk",
                            (F.col("sv") * w).alias("wsv"), (F.col("cv") * w).alias("wcv"),
                            (F.col("d") * F.col("nr")).alias("dd"))
    days = dim_date.where(F.col("date_actual").between(F.lit(lo), F.lit(hi))).select("date_sk", "date_actual")
    joined = (contrib.join(dim_time.select("time_sk", "hour_of_day"), "time_sk")
              .join(days, "date_sk")
              .join(dim_machine.select("machine_sk", "machine_name"), "machine_sk"))
    return (joined.groupBy("date_actual", "hour_of_day", "machine_name")
            .agg(ratio(F.sum("wsv"), F.sum("wcv").cast("double")).alias("avg_sensor"),
                 F.sum("dd").cast("long").alias("defects")))


def top_anomalous_sensors(fact_sensor_readings: DataFrame, dim_sensor: DataFrame, dim_machine: DataFrame,
                          date_from: int = 20250101, date_to: int = 20251231, k: int = 50) -> DataFrame:
    """The ``k`` (sensor, line, machine name) groups with the most device-flagged anomalies."""
    known = F.col("sensor_sk").isNotNull() & F.col("machine_sk").isNotNull()
    part = (fact_sensor_readings.where(F.col("is_anomaly") & F.col("date_sk").between(date_from, date_to) & known)
            .groupBy("sensor_sk", "machine_sk")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("quality_score").alias("sq"), F.count("quality_score").alias("cq")))
    joined = (part.join(dim_sensor.select("sensor_sk", "sensor_id"), "sensor_sk")
              .join(dim_machine.select("machine_sk", "line_id", "machine_name"), "machine_sk"))
    agg = (joined.groupBy("sensor_id", "line_id", "machine_name")
           .agg(F.sum("n").cast("long").alias("anomaly_count"),
                ratio(F.sum("sq").cast("double"), F.sum("cq").cast("double")).alias("avg_quality")))
    return agg.orderBy(F.col("anomaly_count").desc(), F.col("sensor_id").asc_nulls_first(),
                       F.col("line_id").asc_nulls_first(), F.col("machine_name").asc_nulls_first()).limit(k)


def star_join(fact_sensor_readings: DataFrame, dim_machine: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every reading with its machine name and calendar date."""
    return (fact_sensor_readings.select("sensor_reading_sk", "machine_sk", "date_sk")
            .where(F.col("machine_sk").isNotNull() & F.col("date_sk").isNotNull())
            .join(dim_machine.select("machine_sk", "machine_name"), "machine_sk")
            .join(F.broadcast(dim_date.select("date_sk", "date_actual")), "date_sk")
            .select("sensor_reading_sk", "machine_name", "date_actual"))


def fact_to_fact_join(fact_sensor_readings: DataFrame, fact_production: DataFrame,
                      date_from: int = 20250101, date_to: int = 20250107) -> DataFrame:
    """Each reading of the range paired with every production row of its line and day."""
    lo = dt.date(date_from // 10000, date_from // 100 % 100, date_from % 100)
    hi = dt.date(date_to // 10000, date_to // 100 % 100, date_to % 100)
    in_days = F.col("date_sk").between(date_from, date_to) & F.to_date("timestamp").between(F.lit(lo), F.lit(hi))
    r = fact_sensor_readings.where(in_days).select("sensor_reading_sk", "date_sk", "line_sk")
    p = (fact_production.where(F.col("date_sk").between(date_from, date_to) & F.col("line_sk").isNotNull())
         .select(F.col("date_sk").alias("p_date"), F.col("line_sk").alias("p_line"), "units_produced",
                 "units_defective"))
    j = r.join(p, (r["date_sk"] == p["p_date"]) & (r["line_sk"] == p["p_line"]), "left")
    return j.select("sensor_reading_sk", "date_sk", "line_sk", "units_produced", "units_defective")


def daily_sensor_rollup(fact_sensor_readings: DataFrame, *more: Column) -> DataFrame:
    """Per (date_sk, sensor_sk): readings, min, max and mean value, anomalies, and any ``more`` measures."""
    return (fact_sensor_readings.where(F.col("date_sk").isNotNull())
            .groupBy("date_sk", "sensor_sk")
            .agg(F.count(F.lit(1)).alias("reading_count"), F.min("value").alias("value_min"),
                 F.max("value").alias("value_max"), F.avg("value").alias("value_avg"),
                 count_if(F.col("is_anomaly")).alias("anomaly_count"), *more))


def value_summary() -> Column:
    """A summary of any number of values in bounded space, from which percentiles of all of them can be told later."""
    return F.kll_sketch_agg_double("value", SUMMARY_SIZE).alias("value_summary")


def quarterly_percentiles(rollup: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile of each sensor's values per quarter, from the stored daily summaries alone.

    The rank of a returned value is off by about half a percent of the values at most; up to a few hundred values, it is exact.
    """
    quarter = F.trunc(F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd"), "quarter")
    merged = (rollup.where("value_max IS NOT NULL AND value_summary IS NOT NULL").groupBy(quarter.alias("quarter_start"), "sensor_sk")
              .agg(F.kll_merge_agg_double("value_summary", SUMMARY_SIZE).alias("summary")))
    percentiles = [F.kll_sketch_get_quantile_double("summary", F.lit(q / 100).cast("double")).alias(f"p{q}") for q in (50, 95, 99)]
    return merged.select("quarter_start", "sensor_sk", F.kll_sketch_get_n_double("summary").alias("readings"), *percentiles)


def sensor_detail_retention(fact_sensor_readings: DataFrame, as_of: str | dt.datetime = "2026-01-01 00:00:00",
                            days: int = 90) -> DataFrame:
    """Reading detail of the last ``days`` days before ``as_of``; older rows live on in daily rollups."""
    end = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(as_of)
    start = end - dt.timedelta(days=days)
    ts = F.col("timestamp")
    return fact_sensor_readings.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def rollup_with_detail(rollup: DataFrame, fact_sensor_readings: DataFrame) -> DataFrame:
    """The daily sensor rollup with the number of readings of each group still held as detail."""
    held = fact_sensor_readings.groupBy("date_sk", F.col("sensor_sk").alias("held_sk")).agg(F.count("*").alias("detail_rows"))
    same = (rollup["date_sk"] == held["date_sk"]) & rollup["sensor_sk"].eqNullSafe(held["held_sk"])
    return rollup.join(held, same, "left").select(*[rollup[c] for c in rollup.columns], F.coalesce("detail_rows", F.lit(0)).alias("detail_rows"))


def production_by_day(stored: DataFrame) -> DataFrame:
    """Records and units of each stored production day, with the version its rows come from."""
    return stored.groupBy("date_sk").agg(F.max("version").alias("version"), F.count("*").alias("record_count"),
                                         F.sum("units_produced").alias("units_produced"), F.sum("units_defective").alias("units_defective"))


def approx_distinct_sensors(fact_sensor_readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (line_sk, date_sk): exact readings and an approximate count of distinct sensors.

    The distinct count is a mergeable HyperLogLog sketch: exact while a group
    holds a few hundred sensors or fewer, within about 1% (lg_config_k 14) beyond.
    """
    return (fact_sensor_readings.where(F.col("date_sk").isNotNull() & F.col("line_sk").isNotNull())
            .groupBy("line_sk", "date_sk")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("sensor_sk", lg_config_k)).alias("sensors")))


# -- alerts -----------------------------------------------------------------------------------------------------

def _alerts_in_year(fact_alerts: DataFrame, dim_alert_type: DataFrame, dim_date: DataFrame, year: int,
                    extra_keys: list[str]) -> DataFrame:
    lo, hi = year_range(year)
    keys = ["date_sk", "alert_type_sk"] + extra_keys
    part = (fact_alerts.where(F.col("date_sk").between(lo, hi))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("resolution_time_min").alias("sr"),
                 F.count("resolution_time_min").alias("cr")))
    return (part.join(dim_alert_type.select("alert_type_sk", "alert_type_name", "severity_level"), "alert_type_sk")
            .join(dim_date.where(F.col("year") == year).select("date_sk"), "date_sk"))


def alert_sla(fact_alerts: DataFrame, dim_alert_type: DataFrame, dim_date: DataFrame, year: int = 2025) -> DataFrame:
    """Per alert type and severity: alert volume and mean resolution minutes, slowest first."""
    joined = _alerts_in_year(fact_alerts, dim_alert_type, dim_date, year, [])
    agg = (joined.groupBy("alert_type_name", "severity_level")
           .agg(F.sum("n").cast("long").alias("alert_count"), ratio(F.sum("sr"), F.sum("cr")).alias("mean_resolution_min")))
    return agg.orderBy(F.col("mean_resolution_min").desc_nulls_last(), F.col("alert_type_name").asc_nulls_first(),
                       F.col("severity_level").asc_nulls_first())


def alert_sla_by_ack(fact_alerts: DataFrame, dim_alert_type: DataFrame, dim_date: DataFrame,
                     year: int = 2025) -> DataFrame:
    """Alert SLA split by whether alerts were acknowledged."""
    joined = _alerts_in_year(fact_alerts, dim_alert_type, dim_date, year, ["acknowledged_flag"])
    agg = (joined.groupBy("alert_type_name", "severity_level", "acknowledged_flag")
           .agg(F.sum("n").cast("long").alias("alert_count"), ratio(F.sum("sr"), F.sum("cr")).alias("mean_resolution_min")))
    return agg.orderBy(F.col("mean_resolution_min").desc_nulls_last(), F.col("alert_type_name").asc_nulls_first(),
                       F.col("severity_level").asc_nulls_first(), F.col("acknowledged_flag").asc_nulls_first())


def alerts_by_time_of_day(fact_alerts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Alert volume, acknowledgement and mean resolution by part of day and peak hours."""
    part = (fact_alerts.groupBy("time_sk")
            .agg(F.count(F.lit(1)).alias("n"), count_if(F.col("acknowledged_flag")).alias("a"),
                 F.sum("resolution_time_min").alias("sr"), F.count("resolution_time_min").alias("cr")))
    joined = part.join(dim_time.select("time_sk", "time_of_day", "is_peak_hour"), "time_sk")
    return (joined.groupBy("time_of_day", "is_peak_hour")
            .agg(F.sum("n").cast("long").alias("alert_count"), F.sum("a").cast("long").alias("acknowledged_count"),
                 ratio(F.sum("sr"), F.sum("cr")).alias("mean_resolution_min")))


# -- maintenance and quality ------------------------------------------------------------------------------------

def maintenance_cost(fact_maintenance: DataFrame, dim_machine: DataFrame, dim_maintenance_type: DataFrame,
                     date_from: int = 20250101, date_to: int = 20251231) -> DataFrame:
    """Per machine name and maintenance type: events, cost and downtime, costliest first."""
    part = (fact_maintenance.where(F.col("date_sk").between(date_from, date_to))
            .groupBy("machine_sk", "maintenance_type_sk")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("cost_amount").alias("sc"), F.sum("downtime_hours").alias("sd")))
    joined = (part.join(dim_machine.select("machine_sk", "machine_name"), "machine_sk")
              .join(dim_maintenance_type.select(F.col("maint_type_sk").alias("maintenance_type_sk"), "maint_type_name"),
                    "maintenance_type_sk"))
    agg = (joined.groupBy("machine_name", "maint_type_name")
           .agg(F.sum("n").cast("long").alias("events"), F.sum("sc").alias("total_cost"),
                F.sum("sd").alias("total_downtime")))
    return agg.orderBy(F.col("total_cost").desc_nulls_last(), F.col("machine_name").asc_nulls_first(),
                       F.col("maint_type_name").asc_nulls_first())


def maintenance_cost_per_operating_hour(fact_maintenance: DataFrame, dim_machine: DataFrame) -> DataFrame:
    """Per machine: total maintenance cost over its operating hours."""
    cost = (fact_maintenance.where(F.col("machine_sk").isNotNull())
            .groupBy("machine_sk").agg(F.sum("cost_amount").alias("total_cost")))
    hours = dim_machine.groupBy("machine_sk").agg(F.max("operating_hours").alias("operating_hours"))
    j = cost.join(hours, "machine_sk", "left")
    return j.select("machine_sk", "total_cost", "operating_hours",
                    ratio(F.col("total_cost"), F.col("operating_hours")).alias("cost_per_hour"))


def technician_maintenance_summary(fact_maintenance: DataFrame) -> DataFrame:
    """Per technician: events, cost, labour hours and distinct machines."""
    return (fact_maintenance.where(F.col("operator_sk").isNotNull())
            .groupBy("operator_sk")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("cost_amount").alias("total_cost"),
                 F.sum("labor_hours").alias("total_labor_hours"), F.countDistinct("machine_sk").alias("machines")))


def quality_by_order(fact_quality: DataFrame, dim_order: DataFrame, dim_product: DataFrame,
                     date_from: int = 20250101, date_to: int = 20251231, threshold: float = 5.0) -> DataFrame:
    """Orders and products whose mean inspection defect rate is above ``threshold``, worst first."""
    known = F.col("order_sk").isNotNull() & F.col("product_sk").isNotNull()
    part = (fact_quality.where(F.col("date_sk").between(date_from, date_to) & known)
            .groupBy("order_sk", "product_sk")
            .agg(F.sum("defects_found").alias("sd"), F.sum("defect_rate_pct").alias("sr"),
                 F.count("defect_rate_pct").alias("cr"), count_if(~F.col("check_passed")).alias("nf")))
    joined = (part.join(dim_order.select("order_sk", "order_id"), "order_sk")
              .join(dim_product.select("product_sk", "product_code"), "product_sk"))
    agg = (joined.groupBy("order_id", "product_code")
           .agg(F.sum("sd").cast("long").alias("total_defects"), ratio(F.sum("sr"), F.sum("cr")).alias("avg_defect_rate"),
                F.sum("nf").cast("long").alias("failed_checks")))
    return (agg.where(F.col("avg_defect_rate") > threshold)
            .orderBy(F.col("avg_defect_rate").desc(), F.col("order_id").asc_nulls_first(),
                     F.col("product_code").asc_nulls_first()))


def units_lost_on_failing_orders(flagged: DataFrame, fact_production: DataFrame,
                                 date_from: int = 20250101, date_to: int = 20251231) -> DataFrame:
    """Units produced and lost as defective on the flagged orders."""
    prod = (fact_production.where(F.col("date_sk").between(date_from, date_to) & F.col("order_sk").isNotNull())
            .groupBy("order_sk").agg(F.sum("units_produced").alias("tu"), F.sum("units_defective").alias("td")))
    j = flagged.select("order_id", "product_code", "avg_defect_rate").join(
        prod, flagged["order_id"] == prod["order_sk"], "left")
    return j.select("order_id", "product_code", "avg_defect_rate",
                    F.coalesce("tu", F.lit(0)).cast("long").alias("total_units"),
                    F.coalesce("td", F.lit(0)).cast("long").alias("total_defective"))


def inspector_quality_summary(fact_quality: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """Per inspector and certification level: checks, failed checks, mean defect rate."""
    part = (fact_quality.groupBy("operator_sk")
            .agg(F.count(F.lit(1)).alias("n"), count_if(~F.col("check_passed")).alias("nf"),
                 F.sum("defect_rate_pct").alias("sr"), F.count("defect_rate_pct").alias("cr")))
    joined = part.join(dim_operator.select("operator_sk", "certification_level"), "operator_sk")
    return (joined.groupBy("operator_sk", "certification_level")
            .agg(F.sum("n").cast("long").alias("checks"), F.sum("nf").cast("long").alias("failed_checks"),
                 ratio(F.sum("sr"), F.sum("cr")).alias("avg_defect_rate")))


# -- cross-fact scorecards --------------------------------------------------------------------------------------

def factory_daily_scorecard(fact_production: DataFrame, fact_alerts: DataFrame, fact_maintenance: DataFrame,
                            dim_production_line: DataFrame, dim_factory: DataFrame) -> DataFrame:
    """Per factory and day: output, defects, alerts and maintenance cost."""
    known = dim_factory.select("factory_id").distinct()
    line_factory = (dim_production_line.select("line_sk", "factory_id")
                    .join(known, "factory_id", "left_semi"))
    prod = (fact_production.where(F.col("date_sk").isNotNull() & F.col("factory_sk").isNotNull())
            .groupBy(F.col("factory_sk").alias("factory_id"), "date_sk")
            .agg(F.sum("units_produced").alias("units_produced"), F.sum("units_defective").alias("units_defective")))
    alerts = (fact_alerts.where(F.col("date_sk").isNotNull() & F.col("line_sk").isNotNull())
              .groupBy("line_sk", "date_sk").agg(F.count(F.lit(1)).alias("n"))
              .join(line_factory, "line_sk")
              .groupBy("factory_id", "date_sk").agg(F.sum("n").cast("long").alias("alert_count")))
    maint = (fact_maintenance.where(F.col("date_sk").isNotNull() & F.col("line_sk").isNotNull())
             .groupBy("line_sk", "date_sk").agg(F.sum("cost_amount").alias("c"))
             .join(line_factory, "line_sk")
             .groupBy("factory_id", "date_sk").agg(F.sum("c").alias("maintenance_cost")))
    j = prod.join(alerts, ["factory_id", "date_sk"], "full_outer").join(maint, ["factory_id", "date_sk"], "full_outer")
    return j.select("factory_id", "date_sk", F.col("units_produced").cast("long"), F.col("units_defective").cast("long"),
                    F.coalesce("alert_count", F.lit(0).cast("long")).alias("alert_count"), "maintenance_cost")


def machine_health_summary(fact_sensor_readings: DataFrame, fact_alerts: DataFrame,
                           fact_maintenance: DataFrame) -> DataFrame:
    """Per machine: readings, anomalies, alerts, open alerts, maintenance events and cost."""
    r = (fact_sensor_readings.where(F.col("machine_sk").isNotNull()).groupBy("machine_sk")
         .agg(F.count(F.lit(1)).alias("readings"), count_if(F.col("is_anomaly")).alias("anomalies")))
    a = (fact_alerts.where(F.col("machine_sk").isNotNull()).groupBy("machine_sk")
         .agg(F.count(F.lit(1)).alias("alerts"), count_if(F.col("resolution_time_min").isNull()).alias("open_alerts")))
    m = (fact_maintenance.where(F.col("machine_sk").isNotNull()).groupBy("machine_sk")
         .agg(F.count(F.lit(1)).alias("maintenance_events"), F.sum("cost_amount").alias("maintenance_cost")))
    j = r.join(a, "machine_sk", "full_outer").join(m, "machine_sk", "full_outer")
    zero = F.lit(0).cast("long")
    return j.select("machine_sk", *[F.coalesce(c, zero).alias(c) for c in
                                    ("readings", "anomalies", "alerts", "open_alerts", "maintenance_events")],
                    "maintenance_cost")


# -- the same queries in plain SQL over the raw tables, for checking ---------------------------------------------

PRODUCTION_KPIS_SQL = with_warehouse("""
SELECT dd.year, fa.factory_name, f.line_sk, CAST(sum(f.units_produced) AS BIGINT) AS total_units,
       CAST(sum(f.units_defective) AS BIGINT) AS total_defects, avg(f.efficiency_percentage) AS avg_eff
FROM f_production f JOIN d_date dd ON dd.date_sk = f.date_sk JOIN d_factory fa ON fa.factory_sk = f.factory_sk
WHERE dd.year = 2025 GROUP BY ALL""")

TELEMETRY_VS_DEFECTS_SQL = with_warehouse("""
SELECT dd.date_actual, dt.hour_of_day, m.machine_name, avg(r.value) AS avg_sensor,
       CAST(sum(p.units_defective) AS BIGINT) AS defects
FROM f_sensor_readings r JOIN d_time dt ON dt.time_sk = r.time_sk JOIN d_date dd ON dd.date_sk = r.date_sk
JOIN d_machine m ON m.machine_sk = r.machine_sk
LEFT JOIN f_production p ON p.date_sk = r.date_sk AND p.line_sk = r.line_sk
WHERE dd.date_actual BETWEEN DATE '2025-01-01' AND DATE '2025-01-07' GROUP BY ALL""")

_ALERTS_2025 = """FROM f_alerts f JOIN d_alert_type aty ON aty.alert_type_sk = f.alert_type_sk
JOIN d_date dd ON dd.date_sk = f.date_sk WHERE dd.year = 2025"""

ALERT_SLA_SQL = with_warehouse(f"""
SELECT aty.alert_type_name, aty.severity_level, count(*) AS alert_count, avg(f.resolution_time_min) AS mean_resolution_min
{_ALERTS_2025} GROUP BY ALL
ORDER BY mean_resolution_min DESC NULLS LAST, alert_type_name ASC NULLS FIRST, severity_level ASC NULLS FIRST""")

ALERT_SLA_BY_ACK_SQL = with_warehouse(f"""
SELECT aty.alert_type_name, aty.severity_level, f.acknowledged_flag, count(*) AS alert_count,
       avg(f.resolution_time_min) AS mean_resolution_min
{_ALERTS_2025} GROUP BY ALL
ORDER BY mean_resolution_min DESC NULLS LAST, alert_type_name ASC NULLS FIRST, severity_level ASC NULLS FIRST,
         acknowledged_flag ASC NULLS FIRST""")

MAINTENANCE_COST_SQL = with_warehouse("""
SELECT m.machine_name, mt.maint_type_name, count(*) AS events, sum(f.cost_amount) AS total_cost,
       sum(f.downtime_hours) AS total_downtime
FROM f_maintenance f JOIN d_machine m ON m.machine_sk = f.machine_sk
JOIN d_maintenance_type mt ON mt.maint_type_sk = f.maintenance_type_sk
WHERE f.date_sk BETWEEN 20250101 AND 20251231 GROUP BY ALL
ORDER BY total_cost DESC NULLS LAST, machine_name ASC NULLS FIRST, maint_type_name ASC NULLS FIRST""")

_FLAGGED_ORDERS = """
SELECT od.order_id, p.product_code, CAST(sum(f.defects_found) AS BIGINT) AS total_defects,
       avg(f.defect_rate_pct) AS avg_defect_rate, count(*) FILTER (WHERE NOT f.check_passed) AS failed_checks
FROM f_quality f JOIN d_order od ON od.order_sk = f.order_sk JOIN d_product p ON p.product_sk = f.product_sk
WHERE f.date_sk BETWEEN 20250101 AND 20251231 GROUP BY ALL HAVING avg(f.defect_rate_pct) > 5"""

QUALITY_BY_ORDER_SQL = with_warehouse(_FLAGGED_ORDERS + """
ORDER BY avg_defect_rate DESC, order_id ASC NULLS FIRST, product_code ASC NULLS FIRST""")

UNITS_LOST_ON_FAILING_ORDERS_SQL = with_warehouse(f"""
SELECT q.order_id, q.product_code, q.avg_defect_rate, CAST(coalesce(p.tu, 0) AS BIGINT) AS total_units,
       CAST(coalesce(p.td, 0) AS BIGINT) AS total_defective
FROM ({_FLAGGED_ORDERS}) q
LEFT JOIN (SELECT order_sk, sum(units_produced) AS tu, sum(units_defective) AS td FROM f_production
           WHERE date_sk BETWEEN 20250101 AND 20251231 AND order_sk IS NOT NULL GROUP BY 1) p
  ON p.order_sk = q.order_id""")

TOP_ANOMALOUS_SENSORS_SQL = with_warehouse("""
SELECT s.sensor_id, m.line_id, m.machine_name, count(*) AS anomaly_count, avg(f.quality_score) AS avg_quality
FROM f_sensor_readings f JOIN d_sensor s ON s.sensor_sk = f.sensor_sk JOIN d_machine m ON m.machine_sk = f.machine_sk
WHERE f.is_anomaly AND f.date_sk BETWEEN 20250101 AND 20251231 GROUP BY ALL
ORDER BY anomaly_count DESC, sensor_id ASC NULLS FIRST, line_id ASC NULLS FIRST, machine_name ASC NULLS FIRST
LIMIT 50""")

STAR_JOIN_SQL = with_warehouse("""
SELECT f.sensor_reading_sk, m.machine_name, dd.date_actual
FROM f_sensor_readings f JOIN d_machine m ON m.machine_sk = f.machine_sk JOIN d_date dd ON dd.date_sk = f.date_sk""")

FACT_TO_FACT_JOIN_SQL = with_warehouse("""
SELECT r.sensor_reading_sk, r.date_sk, r.line_sk, p.units_produced, p.units_defective
FROM f_sensor_readings r LEFT JOIN f_production p ON p.date_sk = r.date_sk AND p.line_sk = r.line_sk
WHERE r.date_sk BETWEEN 20250101 AND 20250107""")

DAILY_SENSOR_ROLLUP_SQL = with_warehouse("""
SELECT date_sk, sensor_sk, count(*) AS reading_count, min(value) AS value_min, max(value) AS value_max,
       avg(value) AS value_avg, count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM f_sensor_readings WHERE date_sk IS NOT NULL GROUP BY ALL""")

DAILY_ROLLUP_RETENTION_JOB_SQL = with_warehouse("""
SELECT date_sk, sensor_sk, count(*) AS reading_count, min(value) AS value_min, max(value) AS value_max,
       avg(value) AS value_avg, count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY) AS detail_rows
FROM f_sensor_readings WHERE date_sk IS NOT NULL GROUP BY ALL""")

WEEKLY_PRODUCTION_ROLLUP_SQL = with_warehouse("""
SELECT dd.year, dd.week_of_year, f.line_sk, count(*) AS records, CAST(sum(f.units_produced) AS BIGINT) AS units_produced,
       CAST(sum(f.units_defective) AS BIGINT) AS units_defective,
       CAST(sum(f.downtime_minutes) AS BIGINT) AS downtime_minutes
FROM f_production f JOIN d_date dd ON dd.date_sk = f.date_sk GROUP BY ALL""")

SENSOR_DETAIL_RETENTION_SQL = with_warehouse("""
SELECT * FROM f_sensor_readings
WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY AND "timestamp" < TIMESTAMP '2026-01-01 00:00:00'""")

MAINTENANCE_COST_PER_OPERATING_HOUR_SQL = with_warehouse("""
SELECT c.machine_sk, c.total_cost, h.operating_hours,
       CASE WHEN h.operating_hours <> 0 THEN c.total_cost / h.operating_hours END AS cost_per_hour
FROM (SELECT machine_sk, sum(cost_amount) AS total_cost FROM f_maintenance WHERE machine_sk IS NOT NULL GROUP BY 1) c
LEFT JOIN (SELECT machine_sk, max(operating_hours) AS operating_hours FROM d_machine GROUP BY 1) h
  ON h.machine_sk = c.machine_sk""")

PRODUCTION_BY_SHIFT_SQL = with_warehouse("""
SELECT f.date_sk, sh.shift_name, count(*) AS records, CAST(sum(f.units_produced) AS BIGINT) AS units_produced,
       CAST(sum(f.units_defective) AS BIGINT) AS units_defective,
       CAST(sum(f.downtime_minutes) AS BIGINT) AS downtime_minutes, avg(f.efficiency_percentage) AS avg_efficiency
FROM f_production f JOIN d_shift sh ON sh.shift_sk = f.shift_sk WHERE f.date_sk IS NOT NULL GROUP BY ALL""")

LINE_DOWNTIME_MONTHLY_SQL = with_warehouse("""
SELECT coalesce(p.year, m.year) AS year, coalesce(p.month_number, m.month_number) AS month_number,
       coalesce(p.line_sk, m.line_sk) AS line_sk, p.production_downtime_min, m.maintenance_downtime_hours,
       coalesce(m.maintenance_events, 0) AS maintenance_events
FROM (SELECT dd.year, dd.month_number, f.line_sk, CAST(sum(f.downtime_minutes) AS BIGINT) AS production_downtime_min
      FROM f_production f JOIN d_date dd ON dd.date_sk = f.date_sk WHERE f.line_sk IS NOT NULL GROUP BY ALL) p
FULL OUTER JOIN
     (SELECT dd.year, dd.month_number, f.line_sk, sum(f.downtime_hours) AS maintenance_downtime_hours,
             count(*) AS maintenance_events
      FROM f_maintenance f JOIN d_date dd ON dd.date_sk = f.date_sk WHERE f.line_sk IS NOT NULL GROUP BY ALL) m
  ON p.year = m.year AND p.month_number = m.month_number AND p.line_sk = m.line_sk""")

INSPECTOR_QUALITY_SUMMARY_SQL = with_warehouse("""
SELECT f.operator_sk, op.certification_level, count(*) AS checks, count(*) FILTER (WHERE NOT f.check_passed) AS failed_checks,
       avg(f.defect_rate_pct) AS avg_defect_rate
FROM f_quality f JOIN d_operator op ON op.operator_sk = f.operator_sk GROUP BY ALL""")

TECHNICIAN_MAINTENANCE_SUMMARY_SQL = with_warehouse("""
SELECT operator_sk, count(*) AS events, sum(cost_amount) AS total_cost, sum(labor_hours) AS total_labor_hours,
       count(DISTINCT machine_sk) AS machines
FROM f_maintenance WHERE operator_sk IS NOT NULL GROUP BY ALL""")

ALERTS_BY_TIME_OF_DAY_SQL = with_warehouse("""
SELECT dt.time_of_day, dt.is_peak_hour, count(*) AS alert_count,
       count(*) FILTER (WHERE f.acknowledged_flag) AS acknowledged_count, avg(f.resolution_time_min) AS mean_resolution_min
FROM f_alerts f JOIN d_time dt ON dt.time_sk = f.time_sk GROUP BY ALL""")

FACTORY_DAILY_SCORECARD_SQL = with_warehouse("""
SELECT coalesce(p.factory_id, a.factory_id, m.factory_id) AS factory_id,
       coalesce(p.date_sk, a.date_sk, m.date_sk) AS date_sk,
       p.units_produced, p.units_defective, coalesce(a.alert_count, 0) AS alert_count, m.maintenance_cost
FROM (SELECT factory_sk AS factory_id, date_sk, CAST(sum(units_produced) AS BIGINT) AS units_produced,
             CAST(sum(units_defective) AS BIGINT) AS units_defective
      FROM f_production WHERE date_sk IS NOT NULL AND factory_sk IS NOT NULL GROUP BY ALL) p
FULL OUTER JOIN
     (SELECT l.factory_id, f.date_sk, count(*) AS alert_count
      FROM f_alerts f JOIN d_line l ON l.line_sk = f.line_sk
      WHERE f.date_sk IS NOT NULL AND l.factory_id IN (SELECT factory_id FROM d_factory) GROUP BY ALL) a
  ON a.factory_id = p.factory_id AND a.date_sk = p.date_sk
FULL OUTER JOIN
     (SELECT l.factory_id, f.date_sk, sum(f.cost_amount) AS maintenance_cost
      FROM f_maintenance f JOIN d_line l ON l.line_sk = f.line_sk
      WHERE f.date_sk IS NOT NULL AND l.factory_id IN (SELECT factory_id FROM d_factory) GROUP BY ALL) m
  ON m.factory_id = coalesce(p.factory_id, a.factory_id) AND m.date_sk = coalesce(p.date_sk, a.date_sk)""")

MACHINE_HEALTH_SUMMARY_SQL = with_warehouse("""
SELECT k.machine_sk, coalesce(r.readings, 0) AS readings, coalesce(r.anomalies, 0) AS anomalies,
       coalesce(a.alerts, 0) AS alerts, coalesce(a.open_alerts, 0) AS open_alerts,
       coalesce(m.maintenance_events, 0) AS maintenance_events, m.maintenance_cost
FROM (SELECT machine_sk FROM f_sensor_readings UNION SELECT machine_sk FROM f_alerts
      UNION SELECT machine_sk FROM f_maintenance) k
LEFT JOIN (SELECT machine_sk, count(*) AS readings, count(*) FILTER (WHERE is_anomaly) AS anomalies
           FROM f_sensor_readings GROUP BY 1) r ON r.machine_sk = k.machine_sk
LEFT JOIN (SELECT machine_sk, count(*) AS alerts, count(*) FILTER (WHERE resolution_time_min IS NULL) AS open_alerts
           FROM f_alerts GROUP BY 1) a ON a.machine_sk = k.machine_sk
LEFT JOIN (SELECT machine_sk, count(*) AS maintenance_events, sum(cost_amount) AS maintenance_cost
           FROM f_maintenance GROUP BY 1) m ON m.machine_sk = k.machine_sk
WHERE k.machine_sk IS NOT NULL""")

PRODUCT_YIELD_SQL = with_warehouse("""
SELECT p.product_code, CAST(sum(f.units_produced) AS BIGINT) AS units_produced,
       CAST(sum(f.units_defective) AS BIGINT) AS units_defective,
       CASE WHEN sum(f.units_produced) FILTER (WHERE f.units_defective IS NOT NULL) <> 0 THEN
         (sum(f.units_produced) FILTER (WHERE f.units_defective IS NOT NULL)
          - sum(f.units_defective) FILTER (WHERE f.units_produced IS NOT NULL)) * 100.0
         / sum(f.units_produced) FILTER (WHERE f.units_defective IS NOT NULL) END AS yield_pct
FROM f_production f JOIN d_product p ON p.product_sk = f.product_sk GROUP BY ALL""")

ROLLING_DEFECT_RATE_SQL = with_warehouse("""
SELECT d.line_sk, d.date_actual, CAST(sum(x.u) AS BIGINT) AS units_7d, CAST(sum(x.dd) AS BIGINT) AS defective_7d,
       CASE WHEN sum(x.u) <> 0 THEN sum(x.dd) * 100.0 / sum(x.u) END AS rate_7d_pct
FROM daily d JOIN daily x ON x.line_sk = d.line_sk
 AND x.date_actual BETWEEN d.date_actual - INTERVAL 6 DAY AND d.date_actual
GROUP BY d.line_sk, d.date_actual""", extra_ctes="""
daily AS (SELECT f.line_sk, dd.date_actual, sum(f.units_produced) AS u, sum(f.units_defective) AS dd
          FROM f_production f JOIN d_date dd ON dd.date_sk = f.date_sk WHERE f.line_sk IS NOT NULL GROUP BY ALL)""")

ORDER_FULFILLMENT_SQL = with_warehouse("""
SELECT o.order_id, o.quantity_ordered, o.target_end_date, CAST(coalesce(p.up, 0) AS BIGINT) AS units_produced,
       CAST(coalesce(p.ud, 0) AS BIGINT) AS units_defective,
       CASE WHEN o.quantity_ordered <> 0 THEN (coalesce(p.up, 0) - coalesce(p.ud, 0)) * 100.0 / o.quantity_ordered END
         AS fulfillment_pct,
       p.last_production_date, p.last_production_date > o.target_end_date AS is_late
FROM (SELECT order_id, max(quantity_ordered) AS quantity_ordered,
             max(CAST(try_strptime(target_end_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS DATE))
               AS target_end_date
      FROM c_production_orders GROUP BY 1) o
LEFT JOIN (SELECT order_id, sum(units_produced) AS up, sum(coalesce(units_defective, 0)) AS ud,
                  max(CASE WHEN d BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN d END) AS last_production_date
           FROM (SELECT *, CAST(try_strptime(production_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])
                                AS DATE) AS d FROM c_production_output)
           WHERE order_id IS NOT NULL GROUP BY 1) p ON p.order_id = o.order_id""")


#: The keys of the members that each level of the production totals has.
TOTAL_LEVELS = {"all": [], "factory": ["factory_sk"], "line": ["factory_sk", "line_sk"], "product": ["product_sk"], "shift": ["shift_sk"]}


def production_totals(production: DataFrame) -> DataFrame:
    """Production of all plants, each factory, line, product and shift in one pass; ``level`` tells a total from a member without a key."""
    keys = ["factory_sk", "line_sk", "product_sk", "shift_sk"]
    sums = ["units_produced", "units_defective", "downtime_minutes"]
    totals = production.groupingSets([[F.col(k) for k in level] for level in TOTAL_LEVELS.values()], *keys).agg(
        F.grouping_id(*keys).alias("left_out"), F.count("*").alias("record_count"), *(F.sum(c).alias(c) for c in sums))
    # Bit by bit from the first key on, grouping_id is 1 for the keys that a level leaves out.
    level = F.coalesce(*(F.when(F.col("left_out") == int("".join(str(int(k not in held)) for k in keys), 2), name) for name, held in TOTAL_LEVELS.items()))
    return totals.select(level.alias("level"), *keys, "record_count", *sums)


PRODUCTION_TOTALS_SQL = with_warehouse("\nUNION ALL\n".join(
    f"SELECT '{level}' AS level, {', '.join(k if k in held else f'NULL AS {k}' for k in ('factory_sk', 'line_sk', 'product_sk', 'shift_sk'))}, count(*) AS record_count, "
    "CAST(sum(units_produced) AS BIGINT) AS units_produced, CAST(sum(units_defective) AS BIGINT) AS units_defective, CAST(sum(downtime_minutes) AS BIGINT) AS downtime_minutes "
    f"FROM f_production GROUP BY {', '.join(held) or '()'}" for level, held in TOTAL_LEVELS.items()))
