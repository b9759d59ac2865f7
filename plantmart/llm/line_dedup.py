"""Removal of lines that repeat across documents, with levelled sorted runs of line keys.

Documents are taken in batches of ascending id.  The distinct line keys of a
batch are merge-anti-joined with the runs of all earlier batches, and what is
new becomes a run of its own.  When a level holds ``fanout`` runs they are
compacted into one run of the next level, so a batch meets few runs however
many batches came before.  A key's first batch, and in it the smallest id, thus
names the one document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from .storage import stored

NULL_ID = -(1 << 63)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key1", "key2"]
BUCKET_ORDER = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 6, fanout: int = 3, buckets: int | None = None,
                others: bool = False) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs`` (doc_id, text), repeated lines dropped.

    A line's key is the line without outer ASCII white space, A-Z as a-z.  Keys
    of at least ``min_chars`` characters found in several documents keep their
    lines only in the document with the smallest id, all of them there.  A null
    or empty text is one empty line.  Rows that share an id are one document; a
    null id is one document that comes before all others.  With ``others``, the
    column ``row`` holds the whole input row.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "line-dedup")
    docs = docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                       *([F.struct("*").alias("row")] if others else []))
    docs = docs.withColumn("text_key", F.xxhash64("text"))

    shares = [i / batches for i in range(1, batches)]
    cuts = set(docs.agg(F.percentile_approx("id", shares)).first()[0] or []) if shares else set()
    batch = sum((F.when(F.col("id") > cut, 1).otherwise(0) for cut in sorted(cuts)), F.lit(0))
    lines = docs.select("id", "text_key", batch.alias("batch"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = (lines.withColumn("key", _line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
             .select("id", "text_key", "position", F.xxhash64("key").alias("key1"), F.xxhash64(F.lit(1), "key").alias("key2"), "batch"))
    lines.write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs", fanout, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    for number in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == number).groupBy(*KEY).agg(F.min("id").alias("id")))
    dropped = stored(lines.join(runs.keys(), [*KEY, "id"], "left_anti").select("id", "text_key", "position"), "dropped-lines")
    runs.forget()
    return _without(docs, dropped)


class LineRuns:
    """Line keys with the document each was first seen in, as runs sorted and bucketed by key."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int, buckets: int):
        self.spark, self.folder, self.fanout, self.buckets = spark, folder, fanout, buckets
        self.levels: list[list[str]] = []
        self.tables: list[str] = []

    def forget(self) -> None:
        """Take the runs out of the catalog; their files stay in the folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels, self.tables = [], []

    def add(self, batch: DataFrame) -> None:
        """Keep the keys (key1, key2, id) of ``batch`` that no run holds yet as a new run."""
        for run in (run for level in self.levels for run in level):
            batch = batch.join(self.spark.table(run).hint("merge"), KEY, "left_anti")
        self._place(self._write(batch), 0)

    def keys(self) -> DataFrame:
        """All keys with their documents."""
        first, *rest = (self.spark.table(run) for level in self.levels for run in level)
        for run in rest:
            first = first.union(run)
        return first

    def _place(self, run: str, level: int) -> None:
        self.levels += [[]] * (level + 1 - len(self.levels))
        self.levels[level] = [*self.levels[level], run]
        if len(self.levels[level]) == self.fanout:
            first, *rest = map(self.spark.table, self.levels[level])
            for other in rest:
                first = first.union(other)
            self.levels[level] = []
            self._place(self._write(first), level + 1)

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid4().hex}"
        bucket = F.pmod(F.hash(*KEY), F.lit(self.buckets))
        self.tables.append(name)
        with _sorted_buckets(self.spark):
            (keys.repartition(self.buckets, bucket).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
             .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name


@contextmanager
def _sorted_buckets(spark: SparkSession) -> Iterator[None]:
    """Let Spark rely on the order within buckets of one file each, so that merges of runs need no sort."""
    before = spark.conf.get(BUCKET_ORDER)
    spark.conf.set(BUCKET_ORDER, "true")
    try:
        yield
    finally:
        spark.conf.set(BUCKET_ORDER, before)


def _line_key(line: Column) -> Column:
    line = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # lower() is the quick way for ASCII lines; elsewhere it would also change letters beyond A-Z.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the lines at the ``dropped`` positions (id, text_key, position)."""
    dropped = dropped.groupBy("id", "text_key").agg(F.collect_set("position").alias("dropped"))
    positions = docs.join(dropped, ["id", "text_key"], "left")
    parts = F.struct(F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))

    def kept(part: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(part["lines"]) - 1), part["dropped"])
        return F.struct(F.array_join(F.transform(numbers, lambda i: F.get(part["lines"], i)), "\n").alias("text"),
                        F.size(part["lines"]).cast("bigint").alias("n_lines"), F.size(part["dropped"]).cast("bigint").alias("n_dropped"))

    # The one-element array binds the split lines to a name, so that they are split once for each text.
    others = [c for c in docs.columns if c == "row"]
    return (positions.select("id", F.transform(F.array(parts), kept)[0].alias("result"), *others)
            .select(F.nullif("id", F.lit(NULL_ID)).alias("doc_id"), "result.*", *others))
