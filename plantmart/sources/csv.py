"""CSV export and read-back.

Comma separator, one header row, quotes doubled inside quoted fields, NULL as an
empty unquoted field and the empty string as ``""``.  Outer spaces are kept, and
fields with separators, quotes, line breaks or outer spaces are quoted.  The
export is a folder of part files written in parallel; one file only on request.
Nested values are exported as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "sep": ",",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "lineSep": "\n",
}

# On read, an unquoted empty field must stay distinct from a quoted empty one:
# the parser reports the former as this marker, which then reads as NULL.
_READ_NULL_MARKER = "\u0000null\u0000"

READ_OPTIONS = {
    "sep": ",",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _READ_NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _flatten_nested(df: DataFrame) -> DataFrame:
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, single_file: bool = False,
              compression: str = "none") -> str:
    """Write ``df`` as CSV at ``path``, replacing an earlier export there; ``compression`` is that of each file (``gzip``, for example)."""
    out = _flatten_nested(df)
    if single_file:
        out = out.coalesce(1)
    opts = dict(CSV_OPTIONS, sep=sep, header=str(header).lower(), compression=compression)
    out.write.mode("overwrite").options(**opts).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read an export back with the table's own types."""
    return spark.read.schema(schema).options(**dict(READ_OPTIONS, sep=sep)).csv(path)
