"""Audit of how text filters interact when they are applied in different orders.

Filters that have already run are a subset of all filters, and every order is a
path through the lattice of these subsets.  What a filter removes depends only on
the subset before it, so each edge of the lattice is counted once for all orders
that take it.  The number of orders that reach an edge's start times the number that leave its
end weights its removals in the filter's Shapley sum over all orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import add_columns
from .storage import stored
from .words import word_blocks

#: Failure conditions by letter: few words, few distinct words, many capitals, symbols; E is a copy of an earlier document.
TEXT_FILTERS, COPY_FILTER = "ABCD", "E"
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
MOST_FILTERS = 7


def text_failures(text: str | None) -> tuple[int, bytes]:
    """(bits of the text filters that the whole text fails, lowest for A; digest of the text); null counts as empty."""
    text = text or ""
    data, count, distinct = text.encode(), 0, set()
    for words in word_blocks(data):
        count += len(words)
        distinct.update(words)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (count < 100, 100 * len(distinct) < 80 * count, 100 * capitals > 10 * len(text), len(data.translate(None, SYMBOLS)) < len(data))
    return sum(failed << i for i, failed in enumerate(fails)), hashlib.blake2b(data, digest_size=16).digest()


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic, documents): documents counted by language, bits of the failed filters, and labels.

    ``docs`` has doc_id, lang and text; a null language is the empty string.  A copy has the
    same text as a document with a smaller id in any language; rows that share an id are not copies
    of each other, and rows without an id are copies of none.  ``labels`` has doc_id, quality and toxic;
    of several labels for an id, one that says 1 counts.
    """
    found = add_columns(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text"), "text",
                        lambda: lambda texts: zip(*map(text_failures, texts)), "fails int, digest binary", keep=False)
    found = stored(found, "filter-failures")
    firsts = found.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (found.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", F.col("fails").bitwiseOR(F.when(copy, 1 << len(TEXT_FILTERS)).otherwise(0)).alias("fails"),
                     F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
            .agg(F.count("*").alias("documents")))


def audit_filters(failures: DataFrame, filters: Sequence[str] = TEXT_FILTERS + COPY_FILTER) -> DataFrame:
    """What each filter does at each step of every order, from counts (part, fails, good, toxic, documents).

    Bit i of ``fails`` stands for the i-th of the ``filters``, of which there are at most seven.  Returns for every
    part, filter_order and step (from 1): kept after the step; removed by it; redundant, failing its
    filter but removed earlier; unique_fails, failing its filter alone; good_lost and toxic_lost
    among the removed; and shapley, what its filter removes summed over all orders.  Other columns are
    ignored; without rows there are no parts.
    """
    if not filters or len(filters) > MOST_FILTERS or len(set(filters)) < len(filters):
        raise ValueError(f"between 1 and {MOST_FILTERS} different filters are needed")
    spark = failures.sparkSession
    lattice = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("before", "bit", "paths"), edge))) for edge in lattice_edges(len(filters))))
    fails, before, bit = F.col("fails"), F.col("before"), F.col("bit")
    reached, hit = fails.bitwiseAND(before) == 0, fails.bitwiseAND(bit) != 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    edges = failures.select("part", "fails", "good", "toxic", "documents", F.inline(lattice)).groupBy("part", "before", "bit", "paths").agg(
        total(reached & ~hit).alias("kept"), total(reached & hit).alias("removed"), total(~reached & hit).alias("redundant"),
        total(fails == bit).alias("unique_fails"), total(reached & hit & F.col("good")).alias("good_lost"),
        total(reached & hit & F.col("toxic")).alias("toxic_lost"))
    shapley = edges.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("paths")).alias("shapley"))
    steps = F.broadcast(spark.createDataFrame(order_steps(filters), "filter_order string, step int, before int, bit int"))
    return edges.join(shapley, ["part", "bit"]).join(steps, ["before", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(subset before, bit of the next filter, number of orders that take this edge) for all edges of the lattice."""
    states, bits = range(1 << filters), [1 << i for i in range(filters)]
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states:
        for bit in bits:
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in reversed(states):
        leaving[state] += sum(leaving[state | bit] for bit in bits if not state & bit)
    return [(state, bit, reaching[state] * leaving[state | bit]) for state in states for bit in bits if not state & bit]


def order_steps(filters: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """(order, step, subset before, bit) for every step of every order."""
    return [("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), 1 << order[step])
            for order in permutations(range(len(filters))) for step in range(len(filters))]
