"""A fact stored in one folder per day, whose days can be replaced after a corrected delivery.

Every row carries the version of its day.  Spark swaps each day's folder as a whole when it commits a write, so a
day never shows rows of two versions, and a replacement that was stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import storage

DAY = "date_sk"


def store_days(fact: DataFrame, path: str) -> None:
    """Store all rows of ``fact``, which has a ``date_sk`` (yyyyMMdd), as version 1; rows without a day have a folder of their own."""
    _write(fact.withColumn("version", F.lit(1)), path, "errorifexists")


def replace_days(spark: SparkSession, fact: DataFrame, path: str, first: int, last: int) -> int:
    """Give the days ``first`` to ``last``, both included, the rows that ``fact`` has for them; returns their new version.

    Days of the range without new rows become empty, other days are not touched, and ``fact`` must not read from ``path``.
    """
    version = (spark.read.parquet(path).agg(F.max(F.abs("version"))).first()[0] or 0) + 1
    rows = fact.where(F.col(DAY).between(first, last)).withColumn("version", F.lit(version))
    # Spark replaces the days that it writes, so each stored day of the range gets one row that says it was written; reading leaves it out.
    stored = [int(day) for name in storage.names(spark, path) if (day := name.removeprefix(f"{DAY}=")).isdigit() and first <= int(day) <= last]
    written = spark.createDataFrame([(day, -version) for day in stored], T.StructType.fromDDL(f"{DAY} int, version int"))
    _write(rows.unionByName(written, allowMissingColumns=True), path, "overwrite")
    return version


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """All current rows with the version of their day; a filter on ``date_sk`` lists only its days."""
    return spark.read.parquet(path).where("version > 0")


def _write(rows: DataFrame, path: str, mode: str) -> None:
    rows.hint("rebalance", F.col(DAY)).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)
