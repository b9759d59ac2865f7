"""Surrogate keys.

``dense_key`` numbers the distinct members of an attribute (product codes, alert
type and severity pairs, maintenance types) 1..n in ascending order, NULL first,
strings by code point.  The distinct step is a distributed aggregation; many
members are range-partitioned, ranked within each partition, and shifted by the
number of members in all earlier partitions, so no task holds more than one range.
Members that already have a key keep it, and new ones are numbered above.

``row_key`` gives fact rows a unique 64-bit key without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Members that one task ranks.
RANGE = 100_000


def dense_key(df: DataFrame, columns: list[str], key_name: str, known: DataFrame | None = None) -> DataFrame:
    """Distinct values of ``columns`` numbered 1..n ascending, NULL first.

    Values in ``known`` (key_name, columns) keep their key, also those that ``df`` no longer has; new ones are numbered in the same order from
    the greatest key on.
    """
    if known is not None:
        known = known.select(key_name, *columns)
        held = known.select(*(F.col(c).alias(f"__{c}") for c in columns))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns))
        new = _numbered(df.select(*columns).distinct().join(held, same, "left_anti"), columns, key_name)
        return known.union(new.withColumn(key_name, (F.col(key_name) + F.lit(known.agg(F.max(key_name)).first()[0] or 0)).cast("int")))
    return _numbered(df.select(*columns).distinct(), columns, key_name)


def _numbered(members: DataFrame, columns: list[str], key_name: str) -> DataFrame:
    from ..session import work_dir

    order = [F.col(c).asc_nulls_first() for c in columns]
    work_dir(members.sparkSession)
    members = members.checkpoint()
    parts = members.count() // RANGE + 1
    if parts == 1:
        return members.select(F.row_number().over(Window.orderBy(*order)).alias(key_name), *columns)
    # Checkpointed so that the range boundaries are fixed for both uses below.
    ranged = members.repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("__pos", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), "__part")
            .select((F.col("__off") + F.col("__pos")).cast("int").alias(key_name), *columns))


def row_key() -> Column:
    """A unique 64-bit key per row, computed within each partition (no shuffle)."""
    return F.monotonically_increasing_id()
