"""Payload documents: JSON bodies whose ``tables`` entry maps table names to records.

Splitting runs on executors: each body is parsed once with ``from_json`` into a
map of record lists (each record kept as its JSON text), exploded to one row per
record, and typed with a declared schema.  Scale comes from many documents, so
no document ever passes through the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW_SCHEMAS

# A body in square brackets: exactly one element means one whole JSON document.
BODY_SCHEMA = "array<struct<tables: map<string, string>>>"


def read_payload_files(spark, path: str, one_per_line: bool = False) -> DataFrame:
    """Landed payload documents as a table (payload_id, received_at, body).

    Each file holds one JSON document, or with ``one_per_line`` one document
    per line (JSON Lines), so that large deliveries split across tasks.  The
    id is a 64-bit hash of the file path (and line position), the receipt time
    the file's modification time.
    """
    if one_per_line:
        lines = spark.read.text(path)
        ident = F.xxhash64(F.col("_metadata.file_path"), F.monotonically_increasing_id())
        return (lines.where(F.trim("value") != "")
                .select(ident.alias("payload_id"), F.col("_metadata.file_modification_time").alias("received_at"),
                        F.col("value").alias("body")))
    docs = spark.read.text(path, wholetext=True)
    return docs.select(F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
                       F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("body"))


def payload_split(payloads: DataFrame, strict: bool = True) -> DataFrame:
    """One row per delivered record: payload_id, table_name, record_index, record (JSON text).

    Empty and JSON-null record lists give no rows, nor do entries that are not lists; keys other than ``tables`` are
    ignored.  A body that is not valid JSON fails the job, naming the document,
    unless ``strict`` is off, in which case it gives no rows.
    """
    found = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), BODY_SCHEMA)
    documents = payloads.select("payload_id", found.alias("found"))
    valid = F.coalesce(F.size("found") == 1, F.lit(False))
    if strict:
        message = F.concat(F.lit("payload "), F.col("payload_id").cast("string"), F.lit(" is not valid JSON"))
        document = F.when(valid, F.col("found")[0]).otherwise(F.raise_error(message))
    else:
        document = F.when(valid, F.col("found")[0])
    entries = documents.select("payload_id", F.explode(document["tables"]).alias("table_name", "entry"))
    return entries.select("payload_id", "table_name", F.posexplode(F.from_json("entry", "array<string>")).alias("record_index", "record"))


def records_to_table(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Type JSON record text by a declared schema.

    Absent keys and JSON null give NULL, keys outside the schema are dropped,
    whole numbers read as double where double is declared, text is unchanged.
    """
    typed = records.select(F.from_json(F.col("record"), schema).alias("r"))
    return typed.select(*[F.col("r").getField(f.name).alias(f.name) for f in schema.fields])


# In a type string: a key with its colon (kept as it is), a number type, or the start of an object.
_TYPE_PARTS = re.compile(r"(?P<key>(?:`(?:[^`]|``)*`|[^<>,:`]+):)|(?P<number>\b(?:BIGINT|INT|SMALLINT|TINYINT|FLOAT|DOUBLE)\b"
                         r"|\bDECIMAL\(\d+,\s*\d+\))|(?P<object>\bOBJECT<)")


def infer_record_schema(records: DataFrame) -> str:
    """DDL schema of records of an unknown table: every key kept, numbers as double.

    The schema is merged over all records by a distributed aggregate; only the
    resulting type string reaches the driver.
    """
    merged = records.select(F.schema_of_variant_agg(F.parse_json("record")).alias("s")).first()["s"]
    if not merged or not merged.startswith("OBJECT<"):
        return "struct<>"
    return _TYPE_PARTS.sub(lambda m: m["key"] or ("DOUBLE" if m["number"] else "STRUCT<"), merged)


def type_records(records: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table's records: declared schema if known, inferred otherwise."""
    rows = records.where(F.col("table_name") == table)
    schema = RAW_SCHEMAS.get(table)
    if schema is not None:
        return records_to_table(rows, schema)
    ddl = infer_record_schema(rows)
    parsed = rows.select(F.from_json(F.col("record"), ddl).alias("r"))
    return parsed.select("r.*")


def payload_table(payloads: DataFrame, table: str) -> DataFrame:
    """The typed rows of one table delivered in payload documents, repeats kept."""
    return type_records(payload_split(payloads), table)


def table_names(records: DataFrame) -> list[str]:
    """Names that hold at least one record (a small distinct result)."""
    return sorted(r["table_name"] for r in records.select("table_name").distinct().collect())


# The records of every payload document in plain SQL (DuckDB), for checking the split.
PAYLOAD_RECORDS_SQL = """
WITH kv AS (SELECT payload_id, body, unnest(json_keys(body, '$.tables')) AS k FROM payloads),
arr AS (SELECT payload_id, k, CAST(json_extract(body, '$.tables."' || k || '"') AS JSON[]) AS recs FROM kv)
SELECT payload_id, k AS table_name, CAST(i - 1 AS INTEGER) AS record_index, CAST(recs[i] AS VARCHAR) AS record
FROM (SELECT payload_id, k, recs, generate_subscripts(recs, 1) AS i FROM arr WHERE recs IS NOT NULL)"""
