"""Reading raw plant tables from a folder of Parquet files or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import FILE_TABLES, RAW_SCHEMAS

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table (``<folder>/<name>.parquet``) with its declared schema."""
    schema = PAYLOAD_SCHEMA if name == "payloads" else RAW_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read the eleven file tables (or ``names``) of a raw folder."""
    return {n: read_table(spark, folder, n) for n in (names or FILE_TABLES)}
