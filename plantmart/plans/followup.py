"""What followed: whether output could be shipped, whether maintenance helped, and how many alerts waited at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import check_passed
from ..functions.times import parse_time
from .analytics import count_if, ratio
from .warehouse_sql import with_warehouse

DAY_SECONDS = 86400


def output_release_decisions(output: DataFrame, checks: DataFrame) -> DataFrame:
    """Each production record with the verdict of its order's next inspection day: released, held or still waiting.

    The next inspection is looked up once for each order and day, so an order with very many records or checks is never
    sorted as a whole, and later inspections never change a decision.
    """
    records = output.select("output_id", "order_id", F.to_date(parse_time("production_date")).alias("production_date"),
                            (F.col("units_produced") - F.col("units_defective")).alias("good_units"))
    checked = checks.select("order_id", F.to_date(parse_time("check_date")).alias("day"), (~check_passed()).alias("fails"))
    produced = records.select("order_id", F.col("production_date").alias("day")).distinct()
    days = (checked.unionByName(produced, allowMissingColumns=True).where("order_id IS NOT NULL AND day IS NOT NULL")
            .groupBy("order_id", "day").agg(F.max("fails").alias("fails")))
    from_day_on = Window.partitionBy("order_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    inspection = F.when(F.col("fails").isNotNull(), F.struct("day", "fails"))
    following = days.select("order_id", F.col("day").alias("production_date"), F.last(inspection, ignorenulls=True).over(from_day_on).alias("next"))
    decision = F.when(F.col("next.fails"), "held").when(~F.col("next.fails"), "released").otherwise("waiting")
    return records.join(following, ["order_id", "production_date"], "left").select(
        "output_id", "order_id", "production_date", F.col("next.day").alias("decided_on"), decision.alias("decision"), "good_units")


def maintenance_effectiveness(logs: DataFrame, readings: DataFrame, days: int = 14) -> DataFrame:
    """Anomalous readings in the ``days`` days before and after each intervention, added up per maintenance type.

    Readings are counted per machine and day first; only these counts meet the interventions near them.
    """
    done = (logs.select("machine_id", "maintenance_type", F.to_date(parse_time("performed_date")).alias("done_on"))
            .where("machine_id IS NOT NULL AND done_on IS NOT NULL").distinct())
    near = (done.withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days))))
            .select("machine_id", "maintenance_type", "offset", F.date_add("done_on", F.col("offset")).alias("day")))
    daily = (readings.groupBy("machine_id", F.to_date(parse_time("timestamp")).alias("day"))
             .agg(F.count("*").alias("readings"), count_if(F.col("is_anomaly")).alias("anomalies")))

    def total(measure: str, side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col(measure))), F.lit(0))

    sides = {"before": F.col("offset") < 0, "after": F.col("offset") > 0}
    sums = [total(measure, side).alias(f"{measure}_{name}") for name, side in sides.items() for measure in ("readings", "anomalies")]
    rates = {name: ratio(F.col(f"anomalies_{name}"), F.col(f"readings_{name}")) for name in sides}
    return (near.join(daily, ["machine_id", "day"], "left").groupBy("maintenance_type")
            .agg(count_if(F.col("offset") == 0).alias("interventions"), *sums).withColumn("rate_change", rates["after"] - rates["before"]))


def open_alert_load(alerts: DataFrame, end: str = "2026-01-01") -> DataFrame:
    """Alerts open at the same time per severity and day before ``end``: the most at any moment, and the mean over the day.

    Openings and closings are added up within each day, and days carry over what is still open, so that no task sorts
    more than the seconds of one day, however many alerts a severity has.
    """
    last = F.lit(end).cast("timestamp")
    spans = (alerts.where("triggered_at IS NOT NULL").groupBy("alert_id", "severity")
             .agg(F.min(parse_time("triggered_at")).alias("opened"), F.least(F.min(parse_time("resolved_at")), last).alias("closed"))
             .where("opened < closed"))
    turns = F.array(F.struct(F.col("opened").alias("at"), F.lit(1).alias("change")), F.struct(F.col("closed").alias("at"), F.lit(-1).alias("change")))
    # Every day begins with a moment of its own, also when nothing opens or closes on it.
    midnights = (spans.groupBy("severity").agg(F.date_trunc("day", F.min("opened")).alias("first"))
                 .select("severity", F.explode(F.sequence("first", last - F.expr("INTERVAL 1 SECOND"), F.expr("INTERVAL 1 DAY"))).alias("at"), F.lit(0).alias("change")))
    moments = (spans.select("severity", F.inline(turns)).unionByName(midnights).where(F.col("at") < last)
               .groupBy("severity", "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at")))
    order = Window.partitionBy("severity", "day").orderBy("at")
    until = F.coalesce(F.lead("at").over(order), F.date_add("day", 1).cast("timestamp"))
    days = (moments.withColumn("open", F.sum("change").over(order)).withColumn("seconds", F.unix_timestamp(until) - F.unix_timestamp("at"))
            .groupBy("severity", "day").agg(F.max("open").alias("most"), F.sum(F.col("open") * F.col("seconds")).alias("open_seconds"),
                                            F.sum("change").alias("change")))
    earlier = Window.partitionBy("severity").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (days.select("severity", "day", (carried + F.col("most")).alias("peak_open"), (carried + F.col("open_seconds") / DAY_SECONDS).alias("mean_open"))
            .where("peak_open > 0"))


# -- the same reports in plain SQL over the raw tables, for checking ---------------------------------------------

def _time(column: str) -> str:
    return f"try_strptime({column}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])"


OUTPUT_RELEASE_DECISIONS_SQL = with_warehouse(f"""
SELECT output_id, order_id, produced AS production_date, decided_on,
       CASE WHEN decided_on IS NULL THEN 'waiting' WHEN (SELECT bool_and(passed) FROM checked c WHERE c.order_id = r.order_id AND c.day = decided_on)
            THEN 'released' ELSE 'held' END AS decision, units_produced - units_defective AS good_units
FROM (SELECT *, (SELECT min(day) FROM checked c WHERE c.order_id = o.order_id AND c.day >= o.produced) AS decided_on
      FROM (SELECT *, CAST({_time('production_date')} AS DATE) AS produced FROM c_production_output) o) r""", f"""
checked AS (SELECT order_id, CAST({_time('check_date')} AS DATE) AS day, coalesce(lower(result) = 'pass', false) AS passed FROM c_quality_checks)""")

MAINTENANCE_EFFECTIVENESS_SQL = with_warehouse(f"""
SELECT maintenance_type, count(DISTINCT (machine_id, done_on)) AS interventions,
       count(*) FILTER (WHERE day < done_on) AS readings_before, count(*) FILTER (WHERE day < done_on AND is_anomaly) AS anomalies_before,
       count(*) FILTER (WHERE day > done_on) AS readings_after, count(*) FILTER (WHERE day > done_on AND is_anomaly) AS anomalies_after,
       anomalies_after / nullif(readings_after, 0) - anomalies_before / nullif(readings_before, 0) AS rate_change
FROM (SELECT DISTINCT machine_id, maintenance_type, CAST({_time('performed_date')} AS DATE) AS done_on FROM c_maintenance_logs
      WHERE machine_id IS NOT NULL AND performed_date IS NOT NULL)
LEFT JOIN (SELECT machine_id AS reading_machine, is_anomaly, CAST({_time('"timestamp"')} AS DATE) AS day FROM c_sensor_readings)
  ON reading_machine = machine_id AND day BETWEEN done_on - 14 AND done_on + 14
GROUP BY maintenance_type""")

# The number of open alerts can only peak when one opens or a day begins.
OPEN_ALERT_LOAD_SQL = with_warehouse("""
SELECT severity, day, max(at_once) AS peak_open, any_value(mean_open) AS mean_open
FROM (SELECT p.severity, p.day, p.at, count(*) AS at_once FROM points p JOIN spans s
        ON s.severity IS NOT DISTINCT FROM p.severity AND s.opened <= p.at AND p.at < s.closed GROUP BY ALL)
JOIN (SELECT severity AS mean_severity, day AS mean_day,
             sum(epoch(least(closed, CAST(day + 1 AS TIMESTAMP)) - greatest(opened, CAST(day AS TIMESTAMP)))) / 86400 AS mean_open
      FROM open_days GROUP BY ALL) ON mean_severity IS NOT DISTINCT FROM severity AND mean_day = day
GROUP BY severity, day""", f"""
spans AS (SELECT alert_id, severity, min({_time('triggered_at')}) AS opened,
                 least(coalesce(min({_time('resolved_at')}), TIMESTAMP '2026-01-01'), TIMESTAMP '2026-01-01') AS closed
          FROM c_alerts WHERE triggered_at IS NOT NULL GROUP BY ALL HAVING opened < closed),
open_days AS (SELECT *, CAST(unnest(generate_series(date_trunc('day', opened), closed - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
points AS (SELECT severity, day, CAST(day AS TIMESTAMP) AS at FROM open_days UNION SELECT severity, CAST(opened AS DATE), opened FROM spans)""")
