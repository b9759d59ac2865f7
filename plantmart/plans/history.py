"""How the machine register changed from snapshot to snapshot, and what that means for the readings of the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_time

SNAPSHOT_COLUMNS = ["line_id", "status"]


def machine_history(snapshots: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The dimension of machine versions: which line and status each machine had, from when to when.

    ``history`` is an earlier result, on top of which only later ``snapshots`` (snapshot_date, machine_id, line_id, status) are taken in, so a
    snapshot that comes twice changes nothing.  A version lasts while successive snapshots hold the machine with the same
    line and status.  ``seen_on`` is the last snapshot that showed it.
    """
    states = (snapshots.select(F.to_date(parse_time("snapshot_date")).alias("day"), "machine_id", *SNAPSHOT_COLUMNS)
              .where("day IS NOT NULL AND machine_id IS NOT NULL").groupBy("day", "machine_id").agg(*(F.max(c).alias(c) for c in SNAPSHOT_COLUMNS))
              .withColumn("since", F.col("day")))
    closed = None
    if history is not None and (last := history.agg(F.max(F.greatest("seen_on", "valid_to"))).first()[0]):
        still_open = history.where("valid_to IS NULL").select(F.lit(last).alias("day"), "machine_id", *SNAPSHOT_COLUMNS, F.col("valid_from").alias("since"))
        states, closed = states.where(F.col("day") > F.lit(last)).unionByName(still_open), history.where("valid_to IS NOT NULL")

    by_day = Window.orderBy("day")  # over one row a snapshot
    days = states.select("day").distinct().select("day", F.row_number().over(by_day).alias("number"), F.lead("day").over(by_day).alias("next_day"))
    order = Window.partitionBy("machine_id").orderBy("number")
    goes_on = F.col("number") == F.lag("number").over(order) + 1
    for column in SNAPSHOT_COLUMNS:
        goes_on &= F.col(column).eqNullSafe(F.lag(column).over(order))
    runs = states.join(F.broadcast(days), "day").withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    versions = runs.withColumn("run", F.sum("starts").over(order)).groupBy("machine_id", "run").agg(
        *(F.first(c).alias(c) for c in SNAPSHOT_COLUMNS), F.min("since").alias("valid_from"), F.max(F.struct("day", "next_day")).alias("end"))
    versions = versions.select("machine_id", *SNAPSHOT_COLUMNS, "valid_from", F.col("end.next_day").alias("valid_to"), F.col("end.day").alias("seen_on"))
    if closed is not None:
        versions = versions.unionByName(closed.select(versions.columns))
    number = F.row_number().over(Window.partitionBy("machine_id").orderBy("valid_from"))
    return versions.select("machine_id", number.alias("version_no"), *SNAPSHOT_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "seen_on")


def line_anomalies(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Readings and anomalies by month and by the line where their machine stood at the time.

    Readings are summed by machine and day first, so that one busy machine is a few hundred rows when it meets its history.
    """
    daily = (readings.select("machine_id", F.to_date(parse_time("timestamp")).alias("day"), "is_anomaly").where(F.year("day").between(2020, 2030))
             .groupBy("machine_id", "day").agg(F.count("*").alias("readings"), F.count_if("is_anomaly").alias("anomalies")))
    now = history.where("is_current").select("machine_id", F.col("line_id").alias("line_now"), F.lit(True).alias("is_known"))
    versions = history.join(now, "machine_id", "left").select(F.col("machine_id").alias("of"), "line_id", "valid_from", "valid_to", "line_now", "is_known")
    fits = (F.col("machine_id") == F.col("of")) & (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    moved = F.coalesce("is_known", F.lit(False)) & ~F.col("line_id").eqNullSafe(F.col("line_now"))
    return daily.join(versions, fits, "left").groupBy(F.trunc("day", "month").alias("month"), "line_id").agg(
        F.sum("readings").alias("readings"), F.sum("anomalies").alias("anomalies"), F.sum(F.when(moved, F.col("readings")).otherwise(0)).alias("moved_readings"))


def snapshot_steps(snapshots: DataFrame) -> DataFrame:
    """What turns each snapshot into the next: (snapshot_date, machine_id, line_id, status, old_rows, new_rows) for all rows of either.

    Where old_rows is greater, the difference is how often the row is removed; where new_rows is, how often it is added.
    """
    rows = snapshots.select(F.to_date(parse_time("snapshot_date")).alias("snapshot_date"), "machine_id", *SNAPSHOT_COLUMNS).where("snapshot_date IS NOT NULL")
    counts = rows.groupBy(*rows.columns).count()
    by_day = Window.orderBy("snapshot_date")  # over one row a snapshot
    days = rows.select("snapshot_date").distinct().select(
        "snapshot_date", F.lead("snapshot_date").over(by_day).alias("next_date"), (F.row_number().over(by_day) == 1).alias("is_first"))

    def side(day: str | Column, old: str | Column, new: str | Column) -> Column:
        return F.struct(F.col(day).alias("snapshot_date"), old.cast("bigint").alias("old_rows"), new.cast("bigint").alias("new_rows"))

    zero, count = F.lit(0), F.col("count")
    both = F.array(F.when(~F.col("is_first"), side("snapshot_date", zero, count)), F.when(F.col("next_date").isNotNull(), side("next_date", count, zero)))
    steps = counts.join(F.broadcast(days), "snapshot_date").select("machine_id", *SNAPSHOT_COLUMNS, F.explode(F.array_compact(both)).alias("side"))
    return steps.groupBy(F.col("side.snapshot_date").alias("snapshot_date"), "machine_id", *SNAPSHOT_COLUMNS).agg(
        F.sum("side.old_rows").alias("old_rows"), F.sum("side.new_rows").alias("new_rows"))


def snapshot_changes(steps: DataFrame) -> DataFrame:
    """One row for each machine whose rows differ from the snapshot before, with the columns that changed."""
    values = F.array(*(F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(SNAPSHOT_COLUMNS)))
    keys, more = ["snapshot_date", "machine_id"], F.sum(F.col("new_rows") - F.col("old_rows"))
    columns = (steps.select(*keys, "old_rows", "new_rows", F.inline(values)).groupBy(*keys, "place", "value").agg(more.alias("more"))
               .where("more != 0").groupBy(*keys).agg(F.sort_array(F.collect_set("place")).alias("places")))
    rows = steps.groupBy(*keys).agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"),
                                    F.bool_or(F.col("old_rows") != F.col("new_rows")).alias("differs")).where("differs")
    columns = columns.select(F.col("snapshot_date").alias("day"), F.col("machine_id").alias("id"), "places")
    change = F.when(F.col("old_rows") == 0, "inserted").when(F.col("new_rows") == 0, "deleted").otherwise("changed")
    names = F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda i: F.get(F.array(*map(F.lit, SNAPSHOT_COLUMNS)), i))
    return rows.join(columns, (F.col("day") == F.col("snapshot_date")) & F.col("id").eqNullSafe(F.col("machine_id")), "left").select(
        *keys, change.alias("change"), "old_rows", "new_rows", F.when(change == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


_VERSIONS = """
WITH s AS (SELECT CAST(snapshot_date AS DATE) AS d, machine_id, max(line_id) AS line_id, max(status) AS status
           FROM (SELECT DISTINCT * FROM machine_snapshots WHERE record_id IS NOT NULL)
           WHERE machine_id IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY ALL),
days AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM s)),
runs AS (SELECT s.*, n, n - row_number() OVER (PARTITION BY machine_id, line_id, status ORDER BY n) AS run FROM s JOIN days USING (d)),
versions AS (SELECT machine_id, line_id, status, min(r.d) AS valid_from, max(r.n) AS last_n FROM runs r GROUP BY machine_id, line_id, status, run),
history AS (SELECT machine_id, CAST(row_number() OVER (PARTITION BY machine_id ORDER BY valid_from) AS INTEGER) AS version_no, line_id, status,
                   valid_from, d AS valid_to, d IS NULL AS is_current FROM versions LEFT JOIN days ON n = last_n + 1)"""
DIM_MACHINE_HISTORY_SQL = _VERSIONS + " SELECT * FROM history"
LINE_ANOMALIES_SQL = _VERSIONS + """,
r AS (SELECT reading_id, machine_id, is_anomaly, CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) AS ts
      FROM (SELECT DISTINCT * FROM sensor_readings WHERE reading_id IS NOT NULL))
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, h.line_id, count(*) AS readings, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE h.machine_id IS NOT NULL AND c.machine_id IS NOT NULL AND c.line_id IS DISTINCT FROM h.line_id) AS moved_readings
FROM r LEFT JOIN history h ON h.machine_id = r.machine_id AND ts >= h.valid_from AND (h.valid_to IS NULL OR ts < h.valid_to)
LEFT JOIN history c ON c.machine_id = r.machine_id AND c.is_current
WHERE year(ts) BETWEEN 2020 AND 2030 GROUP BY ALL"""
SNAPSHOT_CHANGES_SQL = """
WITH s AS (SELECT CAST(snapshot_date AS DATE) AS d, coalesce(machine_id, -1) AS m, line_id, status FROM machine_snapshots WHERE snapshot_date IS NOT NULL),
days AS (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT d FROM s)),
lists AS (SELECT d, m, count(*) AS n, list_sort(list(coalesce(CAST(line_id AS VARCHAR), '~'))) AS lines, list_sort(list(coalesce(status, '~'))) AS states,
                 list_sort(list(concat(coalesce(CAST(line_id AS VARCHAR), '~'), '/', coalesce(status, '~')))) AS pairs FROM s GROUP BY ALL),
old AS (SELECT next_d AS d, m, n, lines, states, pairs FROM lists JOIN days USING (d) WHERE next_d IS NOT NULL),
new AS (SELECT * FROM lists WHERE d > (SELECT min(d) FROM days))
SELECT d AS snapshot_date, CASE WHEN m != -1 THEN m END AS machine_id,
       CASE WHEN old.n IS NULL THEN 'inserted' WHEN new.n IS NULL THEN 'deleted' ELSE 'changed' END AS change, coalesce(old.n, 0) AS old_rows, coalesce(new.n, 0) AS new_rows,
       CASE WHEN old.n IS NULL OR new.n IS NULL THEN CAST([] AS VARCHAR[]) ELSE
            list_concat(CASE WHEN old.lines != new.lines THEN ['line_id'] ELSE [] END, CASE WHEN old.states != new.states THEN ['status'] ELSE [] END) END AS changed_columns
FROM old FULL JOIN new USING (d, m) WHERE old.pairs IS DISTINCT FROM new.pairs"""
