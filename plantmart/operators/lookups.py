"""Dimension lookups: natural key to surrogate key by left equi-join.

A NULL or unmatched key leaves the row with a NULL surrogate key; each repeated
dimension row on a key yields its own output row.  The calendar and hour tables
are bounded by construction (one row per day of a fixed range, 24 hours), so
they are broadcast explicitly.  Every other dimension is joined without a hint:
Spark broadcasts it when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides, and
adaptive execution re-plans from runtime sizes and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import first_digits_as_long


def lookup(df: DataFrame, dim: DataFrame, left: str | Column, dim_key: str,
           take: dict[str, str], broadcast: bool = False) -> DataFrame:
    """Left-join ``dim`` on ``left == dim_key`` and add ``take`` (dim column -> new name)."""
    key_alias = "__lk_key"
    right = dim.select(F.col(dim_key).alias(key_alias), *[F.col(src).alias(dst) for src, dst in take.items()])
    if broadcast:
        right = F.broadcast(right)
    left_col = F.col(left) if isinstance(left, str) else left
    if isinstance(left, str):
        cond = df[left] == right[key_alias]
    else:
        df = df.withColumn("__lk_left", left_col)
        cond = df["__lk_left"] == right[key_alias]
    out = df.join(right, cond, "left").drop(key_alias)
    return out.drop("__lk_left") if not isinstance(left, str) else out


def lookup_date(df: DataFrame, dim_date: DataFrame, day: Column, out: str = "date_sk") -> DataFrame:
    """Date to its calendar key; a day outside the calendar gives NULL."""
    return lookup(df, dim_date, day, "date_actual", {"date_sk": out}, broadcast=True)


def lookup_hour(df: DataFrame, dim_time: DataFrame, ts: Column, out: str = "time_sk") -> DataFrame:
    """Timestamp to its hour key in the hour table."""
    return lookup(df, dim_time, F.hour(ts), "time_sk", {"time_sk": out}, broadcast=True)


def lookup_parent(df: DataFrame, child: DataFrame, child_key: str, child_sk: str, parent_ref: str,
                  parent: DataFrame, parent_key: str, parent_sk: str, left: str,
                  out_child: str, out_parent: str) -> DataFrame:
    """Two hops (machine to line, line to factory), one lookup after the other.

    Each dimension is joined on its own, so that Spark knows its size and sends a small one to the large input instead
    of shuffling that.  Of the join of both dimensions it knows no size.
    """
    df = lookup(df, child, left, child_key, {child_sk: out_child, parent_ref: "__parent"})
    return lookup(df, parent, "__parent", parent_key, {parent_sk: out_parent}).drop("__parent")


def lookup_composite(df: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]], dim_sk: str,
                     out: str) -> DataFrame:
    """Match on several columns at once; NULL in any of them never matches."""
    right = dim.select(F.col(dim_sk).alias(out), *[F.col(r).alias(f"__cmp_{i}") for i, (_, r) in enumerate(pairs)])
    cond = None
    for i, (lcol, _) in enumerate(pairs):
        c = df[lcol] == right[f"__cmp_{i}"]
        cond = c if cond is None else cond & c
    out_df = df.join(right, cond, "left")
    return out_df.drop(*[f"__cmp_{i}" for i in range(len(pairs))])


def lookup_extracted_id(df: DataFrame, dim: DataFrame, text: str, dim_key: str, dim_sk: str,
                        out: str) -> DataFrame:
    """First run of digits in free text (``Technician 5``) as the id to look up."""
    return lookup(df, dim, first_digits_as_long(text), dim_key, {dim_sk: out})
