"""Versioned snapshots: each write of a table is a new, immutable Parquet folder.

Layout: ``<root>/<table>/<version>/`` where the version is a UTC stamp
``yyyyMMddTHHmmss``.  A version counts only once its write finished, which the
job commit marks with ``_SUCCESS``; the current version of a table is the
greatest finished one.  Writes never replace a version.  A version can be laid out in one folder for
each value of a column; its schema then stands in ``<table>/_schemas/``, as such a column would otherwise come back last.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import storage

STAMP_FORMAT = "%Y%m%dT%H%M%S"
STAMP_RE = re.compile(r"^\d{8}T\d{6}$")
SUCCESS_MARKER = "_SUCCESS"


def utc_stamp(when: dt.datetime | None = None) -> str:
    when = when or dt.datetime.now(dt.timezone.utc)
    return when.strftime(STAMP_FORMAT)


class SnapshotStore:
    """A layer of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, version: str | None = None) -> str:
        return f"{self.root}/{table}" + (f"/{version}" if version else "")

    def tables(self) -> list[str]:
        """Every first-level table folder, finished versions or not."""
        return [d for d in storage.names(self.spark, self.root) if not d.startswith(("_", "."))]

    def versions(self, table: str) -> list[str]:
        """Finished versions of a table, oldest first (all of them; no paging limit)."""
        return [name for name in storage.names(self.spark, self.path(table)) if self.has_version(table, name)]

    def latest_version(self, table: str) -> str:
        for name in reversed(storage.names(self.spark, self.path(table))):
            if self.has_version(table, name):
                return name
        raise KeyError(f"table {table!r} has no finished snapshot under {self.root}")

    def next_version(self, tables: list[str] | None = None) -> str:
        """A UTC stamp for a new run, later than every existing version of ``tables``."""
        stamp = utc_stamp()
        existing = []
        for t in tables if tables is not None else self.tables():
            existing.extend(storage.names(self.spark, self.path(t)))
        existing = [v for v in existing if STAMP_RE.match(v)]
        if existing and max(existing) >= stamp:
            last = dt.datetime.strptime(max(existing), STAMP_FORMAT)
            stamp = utc_stamp(last + dt.timedelta(seconds=1))
        return stamp

    def write(self, table: str, df: DataFrame, version: str, by: str | None = None) -> str:
        """Write ``df`` as a new version, in one folder for each value of ``by``; fails if that version already exists."""
        if not STAMP_RE.match(version):
            raise ValueError(f"version {version!r} is not a yyyyMMddTHHmmss stamp")
        target = self.path(table, version)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if by:
            storage.mark(self.spark, self._schema_path(table, version), df.schema.json())
            writer = writer.partitionBy(by)
        writer.parquet(target)
        return target

    def _schema_path(self, table: str, version: str) -> str:
        return f"{self.path(table, '_schemas')}/{version}"

    def read(self, table: str, version: str | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Read a version of a table; the latest finished one by default.

        With a known ``schema`` no footer has to be read to infer it.
        """
        version = version or self.latest_version(table)
        if storage.exists(self.spark, self._schema_path(table, version)):
            schema = T.StructType.fromJson(json.loads(storage.content(self.spark, self._schema_path(table, version))))
            return self.spark.read.schema(schema).parquet(self.path(table, version)).select(*schema.names)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table, version))

    def finish_run(self, version: str) -> None:
        """Record that every table of a run is stored; until then ``latest_run`` passes it over."""
        storage.mark(self.spark, self.path("_finished", version))

    def runs(self) -> list[str]:
        """The versions of all runs that stored all their tables, oldest first."""
        return sorted(filter(STAMP_RE.match, storage.names(self.spark, self.path("_finished"), folders=False)))

    def latest_run(self) -> str | None:
        """The version of the latest run that stored all its tables."""
        return max(self.runs(), default=None)

    def has_version(self, table: str, version: str) -> bool:
        """Whether this version of a table is finished."""
        return bool(STAMP_RE.match(version)) and storage.exists(self.spark, f"{self.path(table, version)}/{SUCCESS_MARKER}")
