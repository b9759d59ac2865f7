"""Parsing of plant time text.

Plant systems deliver UTC times as ``yyyy-MM-dd HH:mm:ss`` or in ISO form
``yyyy-MM-ddTHH:mm:ss``; a bare ``yyyy-MM-dd`` means midnight.  Parsing is a
shape check plus Spark's built-in cast, both inside whole-stage code
generation and several times cheaper than pattern-based parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layouts as one shape: a date, optionally followed by a space or
# ``T`` and a time of day.  Text of that shape is converted by Spark's built-in
# string-to-timestamp cast, which also rejects impossible dates and times.
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_time(c: str | Column) -> Column:
    """Parse time text in any accepted layout; NULL when none fits."""
    text = _col(c)
    return F.when(text.rlike(TIME_SHAPE), text.try_cast("timestamp"))


def parse_time(c: str | Column, strict: bool = True, name: str | None = None) -> Column:
    """Parse time text; unreadable non-NULL text fails the job unless ``strict`` is off.

    With ``strict=False`` unreadable text becomes NULL.
    """
    text = _col(c)
    parsed = try_parse_time(text)
    if not strict:
        return parsed
    label = name or (c if isinstance(c, str) else "time")
    failure = F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"unreadable time in {label}: "), text)))
    return F.coalesce(parsed, failure)


def is_bad_time(c: str | Column) -> Column:
    """True for non-NULL text that is no valid date or time in an accepted layout."""
    text = _col(c)
    return text.isNotNull() & try_parse_time(text).isNull()


def date_key(d: Column) -> Column:
    """The yyyyMMdd integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
