"""Data-quality reports: schema and time checks on raw tables, orphan and duplicate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import is_bad_time
from ..schemas import TABLE_IDS, TIME_COLUMNS
from .analytics import count_if
from .warehouse_sql import (RAW_DEFECTS_SQL, RAW_MAINTENANCE_SCHEDULES_SQL, RAW_SHIFTS_SQL,
                            with_warehouse)

# Foreign keys of the raw model: (child table, child column, parent table).
RELATIONS = (
    ("production_output", "order_id", "production_orders"),
    ("quality_checks", "order_id", "production_orders"),
    ("production_output", "line_id", "production_lines"),
    ("quality_checks", "line_id", "production_lines"),
    ("machines", "line_id", "production_lines"),
    ("production_output", "shift_id", "shifts"),
    ("quality_checks", "inspector_id", "operators"),
    ("sensor_readings", "sensor_id", "sensors"),
    ("alerts", "sensor_id", "sensors"),
    ("sensor_readings", "machine_id", "machines"),
    ("alerts", "machine_id", "machines"),
    ("maintenance_logs", "machine_id", "machines"),
    ("production_lines", "factory_id", "factories"),
    ("defects", "output_id", "production_output"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_rules(table: str) -> list[tuple[str, str]]:
    """(column, rule) pairs checked on a raw table."""
    rules = [(TABLE_IDS[table], "null_id")]
    rules += [(c, "bad_time") for c in TIME_COLUMNS.get(table, [])]
    return rules


def _rule_test(column: str, rule: str):
    return F.col(column).isNull() if rule == "null_id" else is_bad_time(column)


def validate_table(table: str, df: DataFrame) -> DataFrame:
    """One row per (column, rule) of a raw table with the number of rows breaking it (one scan)."""
    rules = table_rules(table)
    counts = df.agg(*[count_if(_rule_test(c, r)).alias(f"r{i}") for i, (c, r) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"r{i}").alias("bad_rows"))
        for i, (c, r) in enumerate(rules)]))
    return counts.select(stacked.alias("x")).select(F.lit(table).alias("table_name"), "x.column_name", "x.rule",
                                                     "x.bad_rows")


def validate_raw_tables(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing ids and unreadable times of every raw table, before cleaning."""
    return _union([validate_table(t, df) for t, df in raw.items() if t in TABLE_IDS])


def quarantine_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows breaking any rule, once each: table name, broken rules and the row as JSON text."""
    rules = table_rules(table)
    broken = F.filter(F.array(*[F.when(_rule_test(c, r), F.lit(f"{r}:{c}")) for c, r in rules]),
                      lambda x: x.isNotNull())
    flagged = df.select(F.lit(table).alias("table_name"), broken.alias("broken_rules"),
                        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"))
    return flagged.where(F.size("broken_rules") > 0)


def orphan_key_report(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows, NULL references, orphan references and distinct orphan values.

    Each child table is read once and reduced to one row per column and
    referenced value with its row count, so a frequent value meets its parent once.
    """
    relations = [r for r in RELATIONS if r[0] in cleaned and r[2] in cleaned]
    names = ["child_table", "child_column", "parent_table"]
    references = []
    for child in dict.fromkeys(r[0] for r in relations):
        values = F.inline(F.array(*(
            F.struct(F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), F.col(column).alias("ref"))
            for table, column, parent in relations if table == child)))
        references.append(cleaned[child].select(F.lit(child).alias("child_table"), values)
                          .groupBy(*names, "ref").agg(F.count(F.lit(1)).alias("n")))
    ids = _union([cleaned[parent].select(F.lit(parent).alias("parent_table"), F.col(TABLE_IDS[parent]).alias("ref")).distinct()
                  for parent in dict.fromkeys(r[2] for r in relations)])
    orphan = F.col("ref").isNotNull() & F.col("known").isNull()
    counts = _union(references).join(ids.withColumn("known", F.lit(True)), ["parent_table", "ref"], "left").groupBy(*names).agg(
        F.sum("n").alias("child_rows"), F.sum(F.when(F.col("ref").isNull(), F.col("n"))).alias("null_refs"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_refs"), count_if(orphan).alias("orphan_values"))
    # Relations of empty child tables are reported too.
    every = ids.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(value).alias(name) for name, value in zip(names, relation))) for relation in relations))))
    return every.join(counts, names, "left").select(
        *names, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("child_rows", "null_refs", "orphan_refs", "orphan_values")))


def duplicate_key_report(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows after cleaning, ids held by several rows, and the rows holding them."""
    frames = []
    for table, df in cleaned.items():
        per_id = df.groupBy(F.col(TABLE_IDS[table]).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            count_if(F.col("n") > 1).alias("repeated_ids"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("rows_with_repeated_ids"),
        ).select(F.lit(table).alias("table_name"), "rows", "repeated_ids", "rows_with_repeated_ids"))
    return _union(frames)


# -- the same reports in plain SQL over the raw tables, for checking ---------------------------------------------

_RAW_SOURCES = {"shifts": RAW_SHIFTS_SQL, "defects": RAW_DEFECTS_SQL,
                "maintenance_schedules": RAW_MAINTENANCE_SCHEDULES_SQL}


def _validate_sql(table: str) -> str:
    source = _RAW_SOURCES.get(table, table)
    parts = []
    for column, rule in table_rules(table):
        test = (f"{column} IS NULL" if rule == "null_id" else
                f"{column} IS NOT NULL AND try_strptime({column}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', "
                f"'%Y-%m-%d']) IS NULL")
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
                     f"count(*) FILTER (WHERE {test}) AS bad_rows FROM {source}")
    return "\nUNION ALL\n".join(parts)


VALIDATE_RAW_TABLES_SQL = "\nUNION ALL\n".join(_validate_sql(t) for t in TABLE_IDS)

DUPLICATE_KEY_REPORT_SQL = with_warehouse("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, "
    f"count(*) FILTER (WHERE n > 1) AS repeated_ids, "
    f"CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_with_repeated_ids "
    f"FROM (SELECT {i}, count(*) AS n FROM c_{t} GROUP BY 1)" for t, i in TABLE_IDS.items()))

ORPHAN_KEY_REPORT_SQL = with_warehouse("\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE x.{col} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE x.{col} IS NOT NULL AND y.pid IS NULL) AS orphan_refs, "
    f"count(DISTINCT x.{col}) FILTER (WHERE x.{col} IS NOT NULL AND y.pid IS NULL) AS orphan_values "
    f"FROM c_{c} x LEFT JOIN (SELECT DISTINCT {TABLE_IDS[p]} AS pid FROM c_{p}) y ON y.pid = x.{col}"
    for c, col, p in RELATIONS))
