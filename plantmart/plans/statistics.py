"""Statistical process control and sensor statistics.

Per-sensor and per-line statistics are computed with aggregations (partial on
the map side, so a sensor sending a tenth of all readings never lands in one
task as raw rows) and joined back to the rows only where row-level output is
required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_time
from .warehouse_sql import with_warehouse


def quality_control_limits(fact_quality: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Daily defect proportion per line against its p-chart control limits."""
    ok = (F.col("sample_size") > 0) & F.col("defects_found").isNotNull() & F.col("date_sk").isNotNull() \
        & F.col("line_sk").isNotNull()
    daily = (fact_quality.where(ok).groupBy("line_sk", "date_sk")
             .agg(F.sum("sample_size").cast("long").alias("n"), F.sum("defects_found").cast("long").alias("d")))
    center = (daily.groupBy("line_sk")
              .agg((F.sum("d").cast("double") / F.sum("n").cast("double")).alias("center")))
    j = daily.join(center, "line_sk")
    spread = F.lit(sigmas) * F.sqrt(F.col("center") * (1 - F.col("center")) / F.col("n"))
    out = j.select("line_sk", "date_sk", "n", (F.col("d").cast("double") / F.col("n")).alias("p"), "center",
                   (F.col("center") + spread).alias("ucl"),
                   F.greatest(F.lit(0.0), F.col("center") - spread).alias("lcl"))
    return out.withColumn("out_of_control", (F.col("p") > F.col("ucl")) | (F.col("p") < F.col("lcl")))


def sensor_zscore_anomalies(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their sensor's mean."""
    valued = readings.where(F.col("sensor_id").isNotNull() & F.col("value").isNotNull())
    stats = (valued.groupBy("sensor_id")
             .agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
             .where(F.col("s") > 0))
    j = valued.select("reading_id", "sensor_id", "value").join(stats, "sensor_id")
    z = (F.col("value") - F.col("m")) / F.col("s")
    return (j.where(F.abs(F.col("value") - F.col("m")) > F.lit(threshold) * F.col("s"))
            .select("reading_id", "sensor_id", "value", z.alias("zscore")))


def approx_sensor_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact reading counts and approximate median, 95th and 99th percentile per sensor.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / ``accuracy``; every returned value is one of the
    sensor's own values.
    """
    valued = readings.where(F.col("sensor_id").isNotNull() & F.col("value").isNotNull())
    agg = valued.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return agg.select("sensor_id", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def machine_mtbf(logs: DataFrame, failure_types: tuple[str, ...] = ("corrective", "emergency"),
                 strict: bool = True) -> DataFrame:
    """Mean days between failures per machine, from corrective and emergency maintenance dates."""
    day = F.to_date(parse_time("performed_date", strict))
    failures = (logs.where(F.col("maintenance_type").isin(*failure_types) & F.col("machine_id").isNotNull()
                           & F.col("performed_date").isNotNull())
                .select("machine_id", day.alias("d")))
    agg = failures.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("failure_events"), F.countDistinct("d").alias("failure_days"),
        F.min("d").alias("first_failure"), F.max("d").alias("last_failure"))
    span = F.datediff("last_failure", "first_failure").cast("double")
    return agg.withColumn("mtbf_days", F.when(F.col("failure_days") >= 2, span / (F.col("failure_days") - 1)))




# -- the same statistics in plain SQL over the raw tables, for checking ------------------------------------------

QUALITY_CONTROL_LIMITS_SQL = with_warehouse("""
SELECT line_sk, date_sk, n, p, center, center + 3 * sqrt(center * (1 - center) / n) AS ucl,
       greatest(0.0, center - 3 * sqrt(center * (1 - center) / n)) AS lcl,
       p > center + 3 * sqrt(center * (1 - center) / n) OR p < greatest(0.0, center - 3 * sqrt(center * (1 - center) / n))
         AS out_of_control
FROM (SELECT line_sk, date_sk, n, d / n AS p, sum(d) OVER (PARTITION BY line_sk) / sum(n) OVER (PARTITION BY line_sk)
               AS center
      FROM (SELECT line_sk, date_sk, CAST(sum(sample_size) AS BIGINT) AS n, CAST(sum(defects_found) AS BIGINT) AS d
            FROM f_quality WHERE sample_size > 0 AND defects_found IS NOT NULL AND date_sk IS NOT NULL
              AND line_sk IS NOT NULL GROUP BY ALL))""")

SENSOR_ZSCORE_ANOMALIES_SQL = with_warehouse("""
SELECT reading_id, sensor_id, value, (value - m) / s AS zscore
FROM (SELECT reading_id, sensor_id, value, avg(value) OVER (PARTITION BY sensor_id) AS m,
             stddev_pop(value) OVER (PARTITION BY sensor_id) AS s
      FROM c_sensor_readings WHERE sensor_id IS NOT NULL AND value IS NOT NULL)
WHERE s > 0 AND abs(value - m) > 3 * s""")

MACHINE_MTBF_SQL = with_warehouse("""
SELECT machine_id, count(*) AS failure_events, count(DISTINCT d) AS failure_days, min(d) AS first_failure,
       max(d) AS last_failure,
       CASE WHEN count(DISTINCT d) >= 2 THEN CAST(max(d) - min(d) AS DOUBLE) / (count(DISTINCT d) - 1) END AS mtbf_days
FROM (SELECT machine_id, CAST(try_strptime(performed_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS DATE) AS d FROM c_maintenance_logs
      WHERE maintenance_type IN ('corrective', 'emergency') AND machine_id IS NOT NULL AND performed_date IS NOT NULL)
GROUP BY machine_id""")


def time_to_failure(machines: DataFrame, logs: DataFrame, start: str = "2024-01-01", end: str = "2026-01-01") -> DataFrame:
    """How many machines of each type run on without failure after so many days, counting also spans that haven't ended yet.

    Failures cut a machine's watched time into spans.  At each length at which a span of the type ended, the share that survives falls by
    the failures among the spans that lasted that long.
    """
    day = F.to_date(parse_time("performed_date"))
    failures = logs.where("maintenance_type IN ('corrective', 'emergency')").select("machine_id", day.alias("day")).where(
        (F.col("day") > F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date"))).withColumn("failed", F.lit(1))
    types = machines.select("machine_id", "machine_type").distinct()
    last = machines.select("machine_id", F.lit(end).cast("date").alias("day"), F.lit(0).alias("failed"))
    before = F.lag("day", 1).over(Window.partitionBy("machine_id").orderBy("day"))
    spans = failures.union(last).distinct().select("machine_id", F.date_diff("day", F.coalesce(before, F.lit(start).cast("date"))).alias("days"), "failed")
    counts = spans.join(types, "machine_id").groupBy("machine_type", "days").agg(F.count("*").alias("spans"), F.sum("failed").alias("failures"))
    by_length = Window.partitionBy("machine_type").orderBy("days")
    risk = counts.withColumn("at_risk", F.sum("spans").over(by_length.rowsBetween(0, Window.unboundedFollowing))).where("failures > 0")
    return risk.select("machine_type", "days", "at_risk", "failures", F.product(1 - F.col("failures") / F.col("at_risk")).over(by_length).alias("survival"))


TIME_TO_FAILURE_SQL = """
WITH f AS (SELECT DISTINCT machine_id, CAST(left(performed_date, 10) AS DATE) AS d FROM maintenance_logs
      WHERE log_id IS NOT NULL AND maintenance_type IN ('corrective', 'emergency') AND left(performed_date, 10) > '2024-01-01' AND left(performed_date, 10) < '2026-01-01'),
m AS (SELECT DISTINCT machine_id, machine_type FROM machines WHERE machine_id IS NOT NULL),
e AS (SELECT machine_id, d, true AS failed FROM f WHERE machine_id IN (SELECT machine_id FROM m)
      UNION ALL SELECT DISTINCT machine_id, DATE '2026-01-01', false FROM m),
s AS (SELECT machine_type, CAST(d - coalesce(lag_d, DATE '2024-01-01') AS INTEGER) AS days, failed
      FROM (SELECT *, lag(d) OVER (PARTITION BY machine_id ORDER BY d) AS lag_d FROM e) JOIN m USING (machine_id))
SELECT machine_type, days, at_risk, failures, product(1 - failures / at_risk) OVER (PARTITION BY machine_type ORDER BY days) AS survival
FROM (SELECT e.machine_type, e.days, (SELECT count(*) FROM s WHERE s.machine_type IS NOT DISTINCT FROM e.machine_type AND s.days >= e.days) AS at_risk, count(*) AS failures
      FROM s e WHERE e.failed GROUP BY ALL)"""
