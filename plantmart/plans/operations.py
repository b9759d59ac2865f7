"""Operational views over cleaned tables: thresholds, alert follow-up and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_time
from .analytics import count_if, ratio
from .warehouse_sql import with_warehouse


def anomaly_threshold_check(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Device anomaly flags against each sensor's thresholds: false alarms and missed breaches.

    Readings meet the (small) threshold table in an inner join, so the largest
    table is never the side that must be preserved; sensors without readings
    are added back with zeros from the aggregated side.
    """
    limits = sensors.select("sensor_id", "min_threshold", "max_threshold").where(F.col("sensor_id").isNotNull()).distinct()
    v = F.col("value")
    lo, hi = F.col("min_threshold"), F.col("max_threshold")
    outside = F.coalesce((lo.isNotNull() & (v < lo)) | (hi.isNotNull() & (v > hi)), F.lit(False))
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    joined = readings.select("sensor_id", "value", "is_anomaly").join(limits, "sensor_id")
    agg = (joined.groupBy("sensor_id", "min_threshold", "max_threshold")
           .agg(F.count(F.lit(1)).alias("readings"), count_if(flagged).alias("flagged"),
                count_if(outside).alias("outside_count"), count_if(flagged & ~outside).alias("false_alarms"),
                count_if(outside & ~flagged).alias("missed")))
    keys = ["sensor_id", "min_threshold", "max_threshold"]
    measures = ("readings", "flagged", "outside_count", "false_alarms", "missed")
    agg = agg.select(*[F.col(k).alias(f"a_{k}") for k in keys], *measures)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"a_{k}"))
        cond = c if cond is None else cond & c
    full = limits.join(agg, cond, "left")
    zero = F.lit(0).cast("long")
    return full.select(*keys, *[F.coalesce(F.col(c), zero).alias(c) for c in measures])


def alerts_before_corrective_maintenance(alerts: DataFrame, logs: DataFrame, days: int = 7,
                                         maintenance_type: str = "corrective", strict: bool = True) -> DataFrame:
    """Each alert with the first corrective maintenance of its machine within ``days`` days.

    Logs are reduced to the smallest log id per (machine, day), and each of these
    is spread over the days before it.  Every (machine, day) then knows its
    first maintenance ahead, and alerts meet it in one equi-join, one row per alert row.
    """
    log_day = F.to_date(parse_time("performed_date", strict))
    ahead = (logs.where((F.col("maintenance_type") == maintenance_type) & F.col("machine_id").isNotNull())
             .select("machine_id", log_day.alias("log_day"), "log_id").where(F.col("log_day").isNotNull())
             .groupBy("machine_id", "log_day").agg(F.min("log_id").alias("log_id"))
             .withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(days))))
             .groupBy("machine_id", F.date_sub("log_day", F.col("days")).alias("alert_day"))
             .agg(F.min(F.struct("days", "log_id")).alias("first")))
    triggered = (alerts.where(F.col("machine_id").isNotNull())
                 .select("alert_id", "machine_id", parse_time("triggered_at", strict).alias("triggered_at"))
                 .withColumn("alert_day", F.to_date("triggered_at")))
    return triggered.join(ahead, ["machine_id", "alert_day"]).select(
        "alert_id", "machine_id", "triggered_at", "first.log_id", F.col("first.days").cast("int").alias("days_to_maintenance"))


def open_alerts_by_machine(alerts: DataFrame, strict: bool = True) -> DataFrame:
    """Unresolved alerts per machine and severity, with the oldest open alert."""
    open_rows = alerts.where(F.col("status") != "resolved")
    return open_rows.groupBy("machine_id", "severity").agg(
        F.count(F.lit(1)).alias("open_count"),
        count_if(F.col("status") == "acknowledged").alias("acknowledged_count"),
        F.min(parse_time("triggered_at", strict)).alias("oldest_triggered_at"))


def alert_storms(alerts: DataFrame, gap: str = "10 minutes", min_alerts: int = 5, strict: bool = True) -> DataFrame:
    """Bursts of alerts (alert_id, machine_id, triggered_at) per machine, each at most ``gap`` after the one before.

    Bursts are found within each day first and then joined across days, so a busy
    machine's alerts are never sorted in one task.
    """
    once = (alerts.where("alert_id IS NOT NULL AND machine_id IS NOT NULL AND triggered_at IS NOT NULL")
            .select("machine_id", "alert_id", parse_time("triggered_at", strict).alias("at"))
            .groupBy("machine_id", "alert_id").agg(F.min("at").alias("started_at")))
    single = once.select("machine_id", "started_at", F.col("started_at").alias("ended_at"), F.lit(1).cast("bigint").alias("alert_count"),
                         F.to_date("started_at").alias("day"))
    bursts = _join_bursts(_join_bursts(single, ["machine_id", "day"], gap), ["machine_id"], gap)
    return bursts.withColumn("is_storm", F.col("alert_count") >= min_alerts)


def _join_bursts(bursts: DataFrame, keys: list[str], gap: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("started_at")
    starts = F.coalesce(F.col("started_at") > F.lag("ended_at").over(order) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    return (bursts.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "number").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                          F.sum("alert_count").alias("alert_count"))
            .select("machine_id", "started_at", "ended_at", "alert_count"))


def defect_pareto(defects: DataFrame, output: DataFrame) -> DataFrame:
    """Defect types of each line by frequency, with their share and cumulative share in percent.

    A defect counts for every distinct line of its output record, or for the NULL line without one.
    """
    lines = output.select("output_id", "line_id").distinct()
    counts = defects.join(lines, "output_id", "left").groupBy("line_id", "defect_type").agg(
        F.count("*").alias("defect_count"), count_if(F.col("severity") == "critical").alias("critical_count"))
    line = Window.partitionBy("line_id")
    ranked = line.orderBy(F.desc("defect_count"), F.asc_nulls_first("defect_type"))
    total = F.sum("defect_count").over(line)
    return counts.select("line_id", "defect_type", "defect_count", "critical_count", (F.col("defect_count") * 100 / total).alias("share_pct"),
                         F.row_number().over(ranked).alias("defect_rank"),
                         (F.sum("defect_count").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) * 100 / total).alias("cumulative_pct"))


def line_oee_daily(output: DataFrame, calendar: DataFrame, strict: bool = True) -> DataFrame:
    """Overall equipment effectiveness per line and day: availability x performance x quality.

    Each record spans its whole shift, so downtime is averaged within a shift and summed over the day's shifts.
    """
    def per_day(table: DataFrame, day: str) -> DataFrame:
        days = table.withColumn("production_date", F.to_date(parse_time(day, strict)))
        return days.where(F.col("line_id").isNotNull() & F.year("production_date").between(2020, 2030))

    line_day = ["line_id", "production_date"]
    planned = per_day(calendar, "calendar_date").groupBy(*line_day).agg((F.max("planned_hours") * 60).alias("planned_minutes"))
    whole = F.col("units_produced").isNotNull() & F.col("units_defective").isNotNull()
    shifts = per_day(output, "production_date").groupBy(*line_day, "shift_id").agg(
        F.avg("downtime_minutes").alias("downtime"), F.sum("efficiency_percentage").alias("efficiency"),
        F.count("efficiency_percentage").alias("rated"), F.sum(F.when(whole, F.col("units_produced"))).alias("produced"),
        F.sum(F.when(whole, F.col("units_defective"))).alias("defective"))
    made = shifts.groupBy(*line_day).agg(*[F.sum(c).alias(c) for c in ("downtime", "efficiency", "rated", "produced", "defective")],
                                         F.lit(True).alias("ran"))
    p, down = F.col("planned_minutes"), F.coalesce("downtime", F.lit(0.0))
    factors = made.join(planned, line_day, "full_outer").where(F.col("ran") | (p > 0)).select(
        *line_day, "planned_minutes", down.alias("downtime_minutes"),
        F.when(p > 0, F.when(F.col("ran"), F.greatest((p - down) / p, F.lit(0.0))).otherwise(0.0)).alias("availability"),
        (ratio(F.col("efficiency"), F.col("rated")) / 100).alias("performance"),
        ratio((F.col("produced") - F.col("defective")).cast("double"), F.col("produced")).alias("quality"))
    oee = F.when(F.col("availability") == 0, F.lit(0.0)).otherwise(F.col("availability") * F.col("performance") * F.col("quality"))
    return factors.withColumn("oee", oee)


def maintenance_schedule_compliance(schedules: DataFrame, logs: DataFrame, as_of: str = "2026-01-01", strict: bool = True) -> DataFrame:
    """When each scheduled maintenance was last done before ``as_of``, when it is due, and by how many days it is late."""
    today, work = F.lit(as_of).cast("date"), ["machine_id", "maintenance_type"]
    done = (logs.withColumn("day", F.to_date(parse_time("performed_date", strict))).where(F.col("day") < today)
            .groupBy(*work).agg(F.max("day").alias("last_performed")))
    due = F.greatest(F.to_date(parse_time("next_due_date", strict)), F.date_add("last_performed", F.col("frequency_days").cast("int")))
    return (schedules.join(done, work, "left").select("schedule_id", *work, "last_performed", due.alias("due_date"))
            .withColumn("days_overdue", F.when(F.col("due_date").isNotNull(), F.greatest(F.date_diff(today, "due_date"), F.lit(0)))))


def alert_reading_context(alerts: DataFrame, readings: DataFrame, strict: bool = True) -> DataFrame:
    """Each alert with its sensor's last reading and the readings of the 24 hours before it.

    An alert is looked up at two points: its own time, for the readings of that
    day up to it, and 24 hours earlier, for those later that day.  Running totals
    within each sensor's day answer both, so no alert is paired with readings and
    the largest sort is one sensor's day.
    """
    raised = (alerts.select("alert_id", "sensor_id", parse_time("triggered_at", strict).alias("triggered_at"))
              .where(F.col("sensor_id").isNotNull() & F.col("triggered_at").isNotNull()))
    dated = (readings.select("sensor_id", parse_time("timestamp", strict).alias("at"), "value", "is_anomaly")
             .where(F.col("sensor_id").isNotNull() & F.year("at").between(2020, 2030)))
    totals = ["n", "total", "valued", "anomalies"]
    points = F.array(F.struct(F.col("triggered_at").alias("at"), F.lit(True).alias("before")),
                     F.struct((F.col("triggered_at") - F.expr("INTERVAL 24 HOURS")).alias("at"), F.lit(False).alias("before")))
    looked_up = raised.select("sensor_id", "triggered_at").distinct().select("sensor_id", "triggered_at", F.inline(points))
    # Each sensor's day comes together once, for the sums per moment as well as for the running totals.
    events = (dated.unionByName(looked_up, allowMissingColumns=True).withColumn("day", F.to_date("at")).repartition("sensor_id", "day")
              .groupBy("sensor_id", "day", "at", "triggered_at", "before")
              .agg(F.count_if(F.col("before").isNull()).alias("n"), F.sum("value").alias("total"), F.count("value").alias("valued"),
                   count_if(F.col("is_anomaly")).alias("anomalies"))
              .withColumn("is_point", F.col("before").isNotNull())
              .withColumn("last", F.when(~F.col("is_point"), F.struct("at", ratio(F.col("total"), F.col("valued")).alias("value")))))
    # Readings at exactly a point's time sort before it: they count up to the alert, but not after the start of its 24 hours.
    day = Window.partitionBy("sensor_id", "day")
    so_far = day.orderBy("at", "is_point").rowsBetween(Window.unboundedPreceding, 0)
    still_to_come = day.orderBy(F.desc("at"), F.desc("is_point")).rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.when(F.col("before"), F.sum(c).over(so_far)).otherwise(F.sum(c).over(still_to_come)).alias(c) for c in totals]
    found = (events.select("sensor_id", "triggered_at", "is_point", *sums, F.when(F.col("before"), F.max("last").over(so_far)).alias("last"))
             .where("is_point").groupBy("sensor_id", "triggered_at").agg(*[F.sum(c).alias(c) for c in totals], F.max("last").alias("last"))
             .withColumn("day", F.to_date("triggered_at")))
    # The last reading of an earlier day, for alerts before the first reading of theirs: one row per sensor and day.
    days = (events.groupBy("sensor_id", "day").agg(F.max("last").alias("last"))
            .unionByName(found.select("sensor_id", "day").distinct(), allowMissingColumns=True)
            .repartition("sensor_id").groupBy("sensor_id", "day").agg(F.max("last").alias("last")))
    earlier = F.max("last").over(Window.partitionBy("sensor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    context = found.join(days.select("sensor_id", "day", earlier.alias("earlier")), ["sensor_id", "day"])
    last = F.coalesce("last", "earlier")
    return raised.join(context, ["sensor_id", "triggered_at"]).select(
        "alert_id", "sensor_id", "triggered_at", last["at"].alias("last_reading_at"), last["value"].alias("last_value"),
        F.coalesce("n", F.lit(0)).alias("readings_24h"), ratio(F.col("total"), F.col("valued")).alias("mean_24h"),
        F.coalesce("anomalies", F.lit(0)).alias("anomalies_24h"))


# -- the same views in plain SQL over the raw tables, for checking -----------------------------------------------

ANOMALY_THRESHOLD_CHECK_SQL = with_warehouse("""
SELECT t.sensor_id, t.min_threshold, t.max_threshold, count(r.sensor_id) AS readings,
       count(*) FILTER (WHERE r.is_anomaly) AS flagged,
       count(*) FILTER (WHERE r.outside) AS outside_count,
       count(*) FILTER (WHERE r.is_anomaly AND NOT r.outside) AS false_alarms,
       count(*) FILTER (WHERE r.outside AND NOT coalesce(r.is_anomaly, false)) AS missed
FROM (SELECT DISTINCT sensor_id, min_threshold, max_threshold FROM c_sensors) t
LEFT JOIN LATERAL (
  SELECT x.sensor_id, x.is_anomaly,
         coalesce((t.min_threshold IS NOT NULL AND x.value < t.min_threshold)
                  OR (t.max_threshold IS NOT NULL AND x.value > t.max_threshold), false) AS outside
  FROM c_sensor_readings x WHERE x.sensor_id = t.sensor_id) r ON true
GROUP BY t.sensor_id, t.min_threshold, t.max_threshold""")

ALERTS_BEFORE_CORRECTIVE_MAINTENANCE_SQL = with_warehouse("""
SELECT alert_id, machine_id, trig AS triggered_at, log_id, CAST(days AS INTEGER) AS days_to_maintenance
FROM (SELECT a.*, g.log_id, g.d - CAST(a.trig AS DATE) AS days,
             row_number() OVER (PARTITION BY a.alert_row ORDER BY g.d, g.log_id) AS rn
      FROM (SELECT *, row_number() OVER () AS alert_row, try_strptime(triggered_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS trig FROM c_alerts WHERE machine_id IS NOT NULL) a
      JOIN (SELECT machine_id, log_id, CAST(try_strptime(performed_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS DATE) AS d FROM c_maintenance_logs
            WHERE maintenance_type = 'corrective') g
        ON g.machine_id = a.machine_id AND g.d BETWEEN CAST(a.trig AS DATE) AND CAST(a.trig AS DATE) + 7)
WHERE rn = 1""")

OPEN_ALERTS_BY_MACHINE_SQL = with_warehouse("""
SELECT machine_id, severity, count(*) AS open_count, count(*) FILTER (WHERE status = 'acknowledged') AS acknowledged_count,
       min(try_strptime(triggered_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])) AS oldest_triggered_at
FROM c_alerts WHERE status <> 'resolved' GROUP BY ALL""")

_TIMES = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']"
ALERT_STORMS_SQL = f"""
WITH once AS (SELECT machine_id, alert_id, min(try_strptime(triggered_at, {_TIMES})) AS t
              FROM (SELECT machine_id, alert_id, triggered_at FROM alerts UNION ALL
                    SELECT machine_id, alert_id, triggered_at FROM controller_alerts)
              WHERE machine_id IS NOT NULL AND alert_id IS NOT NULL AND triggered_at IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, coalesce(t > lag(t) OVER (PARTITION BY machine_id ORDER BY t, alert_id) + INTERVAL 10 MINUTE, true) AS starts FROM once),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY machine_id ORDER BY t, alert_id ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT machine_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS alert_count, count(*) >= 5 AS is_storm
FROM numbered GROUP BY machine_id, n"""

DEFECT_PARETO_SQL = with_warehouse("""
SELECT *, row_number() OVER w AS defect_rank, sum(share_pct) OVER w AS cumulative_pct
FROM (SELECT line_id, defect_type, count(*) AS defect_count, count(*) FILTER (WHERE severity = 'critical') AS critical_count,
             count(*) * 100 / sum(count(*)) OVER (PARTITION BY line_id) AS share_pct
      FROM c_defects d LEFT JOIN (SELECT DISTINCT output_id, line_id FROM c_production_output) o USING (output_id)
      GROUP BY line_id, defect_type)
WINDOW w AS (PARTITION BY line_id ORDER BY defect_count DESC, defect_type ASC NULLS FIRST)""")

LINE_OEE_DAILY_SQL = with_warehouse(f"""
SELECT line_id, production_date, planned_minutes, downtime_minutes, availability, performance, quality,
       CASE WHEN availability = 0 THEN 0 ELSE availability * performance * quality END AS oee
FROM (SELECT line_id, production_date, planned_minutes, coalesce(downtime, 0) AS downtime_minutes,
             CASE WHEN planned_minutes > 0 THEN
               CASE WHEN records > 0 THEN greatest((planned_minutes - coalesce(downtime, 0)) / planned_minutes, 0) ELSE 0 END
             END AS availability, efficiency / 100 AS performance, good / nullif(produced, 0) AS quality
      FROM (SELECT line_id, d AS production_date, count(*) AS records, avg(efficiency_percentage) AS efficiency,
                   sum(units_produced) FILTER (WHERE units_defective IS NOT NULL) AS produced,
                   sum(units_produced - units_defective) AS good
            FROM (SELECT *, CAST(try_strptime(production_date, {_TIMES}) AS DATE) AS d FROM c_production_output)
            WHERE line_id IS NOT NULL AND year(d) BETWEEN 2020 AND 2030 GROUP BY ALL)
      LEFT JOIN (SELECT line_id, d AS production_date, sum(m) AS downtime
                 FROM (SELECT line_id, shift_id, CAST(try_strptime(production_date, {_TIMES}) AS DATE) AS d, avg(downtime_minutes) AS m
                       FROM c_production_output GROUP BY ALL) GROUP BY ALL) USING (line_id, production_date)
      FULL JOIN (SELECT line_id, CAST(try_strptime(calendar_date, {_TIMES}) AS DATE) AS production_date, 60 * max(planned_hours) AS planned_minutes
                 FROM line_calendar WHERE calendar_id IS NOT NULL AND line_id IS NOT NULL AND calendar_date IS NOT NULL GROUP BY ALL)
        USING (line_id, production_date)
      WHERE records > 0 OR planned_minutes > 0)""")

MAINTENANCE_SCHEDULE_COMPLIANCE_SQL = with_warehouse(f"""
SELECT schedule_id, machine_id, maintenance_type, last_performed, due_date,
       CAST(CASE WHEN due_date < DATE '2026-01-01' THEN DATE '2026-01-01' - due_date WHEN due_date IS NOT NULL THEN 0 END AS INTEGER) AS days_overdue
FROM (SELECT *, greatest(CAST(try_strptime(next_due_date, {_TIMES}) AS DATE), last_performed + CAST(frequency_days AS INTEGER)) AS due_date
      FROM (SELECT s.*, (SELECT max(CAST(try_strptime(performed_date, {_TIMES}) AS DATE)) FROM c_maintenance_logs l
                         WHERE l.machine_id = s.machine_id AND l.maintenance_type = s.maintenance_type
                           AND try_strptime(performed_date, {_TIMES}) < DATE '2026-01-01') AS last_performed
            FROM c_maintenance_schedules s))""")

ALERT_READING_CONTEXT_SQL = with_warehouse(f"""
, r AS (SELECT sensor_id, try_strptime("timestamp", {_TIMES}) AS t, value, is_anomaly FROM c_sensor_readings WHERE sensor_id IS NOT NULL),
a AS (SELECT row_number() OVER () AS i, alert_id, sensor_id, try_strptime(triggered_at, {_TIMES}) AS raised
      FROM c_alerts WHERE sensor_id IS NOT NULL AND triggered_at IS NOT NULL)
SELECT alert_id, sensor_id, raised AS triggered_at, last_at AS last_reading_at,
       (SELECT avg(value) FROM r WHERE r.sensor_id = x.sensor_id AND t = last_at) AS last_value, readings_24h, mean_24h, anomalies_24h
FROM (SELECT i, alert_id, a.sensor_id, raised, max(t) AS last_at, count(t) FILTER (WHERE t > raised - INTERVAL 24 HOUR) AS readings_24h,
             avg(value) FILTER (WHERE t > raised - INTERVAL 24 HOUR) AS mean_24h,
             count(*) FILTER (WHERE is_anomaly AND t > raised - INTERVAL 24 HOUR) AS anomalies_24h
      FROM a LEFT JOIN r ON r.sensor_id = a.sensor_id AND t <= raised AND year(t) BETWEEN 2020 AND 2030 GROUP BY ALL) x""")
