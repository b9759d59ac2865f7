"""The star schema as a set of lazily built DataFrame plans.

``Warehouse`` holds the raw tables of one delivery and builds, on demand and
at most once per name, the cleaned tables, the dimensions and the facts.  What
it returns are plans, not data: Catalyst prunes the columns and pushes the
filters of whatever query finally runs over them down to the scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean, clean_whole
from ..schemas import FILE_TABLES, PAYLOAD_TABLES
from ..sources.payloads import payload_split, type_records
from ..sources.raw import read_table
from ..sources.snapshots import SnapshotStore
from .dimensions import (CALENDAR_END, CALENDAR_START, DIMENSION_SOURCES, build_dimension, dim_date,
                         dim_time)
from .facts import FACT_INPUTS, build_fact


class LazyTables(Mapping):
    """Named tables that are read only when first used (and then kept)."""

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        self._loaders = dict(loaders)
        self._loaded: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._loaders[name]()
        return self._loaded[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._loaders)

    def __len__(self) -> int:
        return len(self._loaders)


class StoredWarehouse:
    """Cleaned tables, dimensions and facts as the latest finished run stored them; tables of different runs never mix."""

    def __init__(self, processed: SnapshotStore, output: SnapshotStore):
        self.version = output.latest_run()
        if self.version is None:
            raise ValueError(f"no finished run under {output.root}")
        self.processed, self.output = processed, output

    def cleaned(self, table: str) -> DataFrame:
        return self.processed.read(table, self.version)

    def dimension(self, name: str) -> DataFrame:
        return self.output.read(name, self.version)

    def fact(self, name: str) -> DataFrame:
        return self.output.read(name, self.version)


class Warehouse:
    """Cleaned tables, dimensions and facts over one set of raw tables."""

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame], strict: bool = True,
                 calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                 cleaned: dict[str, DataFrame] | None = None, dimensions: dict[str, DataFrame] | None = None,
                 known: dict[str, DataFrame] | None = None, few_days: bool = False):
        self.spark = spark
        self.raw = raw
        self.strict = strict
        self.calendar = calendar
        self._cleaned: dict[str, DataFrame] = dict(cleaned or {})
        self._dims: dict[str, DataFrame] = dict(dimensions or {})
        self._facts: dict[str, DataFrame] = {}
        self._known = known or {}  # earlier versions of derived dimensions, whose keys stay
        self._clean = clean if few_days else clean_whole  # a few days are cut out before anything is compared

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, strict: bool = True,
                    tables: list[str] | None = None, few_days: bool = False) -> Warehouse:
        """Raw tables from ``<folder>/<name>.parquet``, payload tables split from ``payloads``.

        Tables are read lazily, so a query touches only the files it uses.  ``few_days`` is for queries that need
        only a few days of the readings.
        """
        loaders: dict[str, Callable[[], DataFrame]] = {}
        split: list[DataFrame] = []

        def records() -> DataFrame:
            if not split:
                split.append(payload_split(read_table(spark, folder, "payloads")))
            return split[0]

        for name in tables or FILE_TABLES:
            if name in FILE_TABLES:
                loaders[name] = lambda n=name: read_table(spark, folder, n)
        for name in [t for t in (tables or PAYLOAD_TABLES) if t in PAYLOAD_TABLES]:
            loaders[name] = lambda n=name: type_records(records(), n)
        return cls(spark, LazyTables(loaders), strict=strict, few_days=few_days)

    @classmethod
    def from_cleaned(cls, spark: SparkSession, cleaned: dict[str, DataFrame], strict: bool = True,
                     dimensions: dict[str, DataFrame] | None = None, known: dict[str, DataFrame] | None = None) -> Warehouse:
        """A warehouse over tables that are already clean (for example a processed layer)."""
        return cls(spark, dict(cleaned), strict=strict, cleaned=cleaned, dimensions=dimensions, known=known)

    def has(self, table: str) -> bool:
        return table in self.raw

    def cleaned(self, table: str) -> DataFrame:
        if table not in self._cleaned:
            if table not in self.raw:
                raise KeyError(f"raw table {table!r} is absent")
            self._cleaned[table] = self._clean(table, self.raw[table])
        return self._cleaned[table]

    def can_build_dimension(self, name: str) -> bool:
        return name in ("dim_date", "dim_time") or self.has(DIMENSION_SOURCES[name])

    def dimension(self, name: str) -> DataFrame:
        if name not in self._dims:
            if name == "dim_date":
                self._dims[name] = dim_date(self.spark, *self.calendar)
            elif name == "dim_time":
                self._dims[name] = dim_time(self.spark)
            else:
                self._dims[name] = build_dimension(name, self.cleaned(DIMENSION_SOURCES[name]), self._known.get(name))
        return self._dims[name]

    def can_build_fact(self, name: str) -> bool:
        sources, dims = FACT_INPUTS[name]
        return all(self.has(t) for t in sources) and all(self.can_build_dimension(d) for d in dims)

    def fact(self, name: str) -> DataFrame:
        if name not in self._facts:
            sources, dims = FACT_INPUTS[name]
            tables = {t: self.cleaned(t) for t in sources}
            dimensions = {d: self.dimension(d) for d in dims}
            self._facts[name] = build_fact(name, tables, dimensions, strict=self.strict)
        return self._facts[name]
