"""Declarative cleaning of raw tables.

Every table is cleaned the same way first: exact repeated rows are removed
(NULLs compare equal) and rows without an id are dropped.  Four tables then get
fills.  Deduplication comes before the fills, so a NULL and its default never
merge into one row.  ``dropDuplicates`` runs as a partial (map-side) then final
aggregation, so even a row repeated many times is collapsed before the shuffle.
Of the largest tables only the ids are shuffled, to find the few rows that need comparing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import TABLE_IDS
from ..session import scratch_dir

# Labels filled into missing values.
UNKNOWN_RESOLVER = "unknown"
NO_CORRECTIVE_ACTION = "Corrective action not taken"
NO_PARTS_REPLACED = "No parts replaced"
NO_NOTES = "No notes provided"

#: Tables with so many rows that shuffling them whole would cost more than all other work on them.
LARGE_TABLES = {"sensor_readings"}

#: Ids that one task searches for repeats; a table with no more rows is compared whole.
IDS_PER_TASK = 1_000_000

#: Repeated ids are marked in so many bits, by their hash: 8 MB for every task, whatever the number of ids.
MARKS = 2 ** 26


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column, keeping one."""
    return df.dropDuplicates()


def distinct_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """The distinct rows that have an id, for a large stored table that is going to be read whole.

    Equal rows share their id, so repeated ids are found first, and only rows whose id occurs again are compared, with the
    few others that share its mark.  The search runs at once, its result is kept in the work folder, and the table must
    not change before the rows are read.
    """
    rows = drop_null_ids(df, id_column)
    tasks = df.count() // IDS_PER_TASK
    if not tasks:
        return dedup_rows(rows)
    mark = F.pmod(F.xxhash64(id_column), F.lit(MARKS))
    word, bit = F.shiftright(mark, 6).alias("__word"), F.pmod(mark, F.lit(64)).cast("int")
    stored = scratch_dir(df.sparkSession, "repeated-ids")
    (repeated_ids(rows.select(id_column), id_column, tasks + 1)
     .groupBy(word).agg(F.bit_or(_one_bit(bit)).alias("__bits")).write.parquet(stored))
    marks = F.broadcast(df.sparkSession.read.schema("__word long, __bits long").parquet(stored))
    marked = rows.withColumn("__word", word).join(marks, "__word", "left")
    again = F.coalesce(F.getbit("__bits", bit), F.lit(0)) == 1
    return marked.where(~again).select(*df.columns).unionByName(dedup_rows(marked.where(again).select(*df.columns)))


def repeated_ids(ids: DataFrame, id_column: str, tasks: int) -> DataFrame:
    """The whole-number ids that occur again, each once, and with an id that occurs three times or more also its neighbours.

    Sixty-four neighbouring ids are one group, with a bit for each, so ids given out in sequence need far fewer groups than ids.
    """
    group, bit = F.shiftright(id_column, 6), F.pmod(id_column, F.lit(64)).cast("int")
    found = (ids.repartition(tasks, group).groupBy(group.alias("__group"))
             .agg(F.count(F.lit(1)).alias("__n"), F.bit_or(_one_bit(bit)).alias("__seen"), F.bit_xor(_one_bit(bit)).alias("__odd")))
    # With the fewest rows that these bits allow, an odd one stands for one row and any other for two.
    even = F.col("__seen").bitwiseXOR(F.col("__odd"))
    again = F.when(F.col("__n") == F.bit_count("__odd") + 2 * F.bit_count(even), even).otherwise(F.col("__seen"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("__again", i) == 1)
    return (found.select("__group", again.alias("__again")).where("__again != 0")
            .select(F.explode(F.transform(bits, lambda i: F.shiftleft("__group", 6) + i)).alias(id_column)))


def _one_bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def drop_null_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Remove rows whose id is NULL."""
    return df.where(F.col(id_column).isNotNull())


def fill_from_column(target: str, source: str) -> Column:
    """A NULL in ``target`` takes the value of ``source``."""
    return F.coalesce(F.col(target), F.col(source))


def fill_constant(target: str, value: str) -> Column:
    """A NULL in ``target`` takes a fixed label; an empty string is kept."""
    return F.coalesce(F.col(target), F.lit(value))


def alert_status(resolved_at: str = "resolved_at", acknowledged_at: str = "acknowledged_at") -> Column:
    """``resolved`` if resolved, else ``acknowledged`` if acknowledged, else ``pending``."""
    return (F.when(F.col(resolved_at).isNotNull(), F.lit("resolved"))
            .when(F.col(acknowledged_at).isNotNull(), F.lit("acknowledged"))
            .otherwise(F.lit("pending")))


def clean_table(df: DataFrame, id_column: str,
                rules: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Generic cleaning: exact repeats out, NULL ids out, then the table's own rules."""
    out = drop_null_ids(dedup_rows(df), id_column)
    return rules(out) if rules is not None else out


def alerts_rules(df: DataFrame) -> DataFrame:
    """Back-fill acknowledgement from resolution, default the resolver, derive status."""
    df = df.withColumn("acknowledged_at", fill_from_column("acknowledged_at", "resolved_at"))
    df = df.withColumn("resolved_by", fill_constant("resolved_by", UNKNOWN_RESOLVER))
    return df.withColumn("status", alert_status())


def defects_rules(df: DataFrame) -> DataFrame:
    return df.withColumn("corrective_action", fill_constant("corrective_action", NO_CORRECTIVE_ACTION))


def maintenance_logs_rules(df: DataFrame) -> DataFrame:
    return df.withColumn("parts_replaced", fill_constant("parts_replaced", NO_PARTS_REPLACED))


def quality_checks_rules(df: DataFrame) -> DataFrame:
    return df.withColumn("notes", fill_constant("notes", NO_NOTES))


# Table-specific rules applied after the generic cleaning.
TABLE_RULES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "alerts": alerts_rules,
    "defects": defects_rules,
    "maintenance_logs": maintenance_logs_rules,
    "quality_checks": quality_checks_rules,
}


def clean(table: str, df: DataFrame) -> DataFrame:
    """Clean a raw table by its name: generic rules, then its own."""
    return clean_table(df, TABLE_IDS[table], TABLE_RULES.get(table))


def clean_whole(table: str, df: DataFrame) -> DataFrame:
    """``clean`` for a stored table that is going to be read whole: the same rows, with less to shuffle if it is large."""
    if table not in LARGE_TABLES:
        return clean(table, df)
    rules, out = TABLE_RULES.get(table), distinct_by_id(df, TABLE_IDS[table])
    return rules(out) if rules is not None else out


def clean_alerts(df: DataFrame) -> DataFrame:
    return clean("alerts", df)


def clean_defects(df: DataFrame) -> DataFrame:
    return clean("defects", df)


def clean_maintenance_logs(df: DataFrame) -> DataFrame:
    return clean("maintenance_logs", df)


def clean_quality_checks(df: DataFrame) -> DataFrame:
    return clean("quality_checks", df)
