"""Measures and derived attributes of the warehouse, as column expressions.

Every rule is a built-in expression, so facts compute them inside generated
code with no Python in the row path.  Constants are parameters whose defaults
are the warehouse's business rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes in a shift used for the average cycle time, whatever the shift.
SHIFT_MINUTES = 480

# Alert categories: the first rule whose case-sensitive substring occurs in the
# alert type wins; anything else, NULL included, is the fallback category.
ALERT_CATEGORY_RULES = (
    ("threshold", "Quality"),
    ("quality", "Environmental"),
    ("machine", "Mechanical"),
    ("offline", "Electrical"),
)
ALERT_CATEGORY_FALLBACK = "Operational"

# Severities whose alerts must be acknowledged.
ACK_SEVERITIES = ("critical", "high")


def cycle_time_avg(downtime_minutes: str = "downtime_minutes", units_produced: str = "units_produced",
                   shift_minutes: int = SHIFT_MINUTES) -> Column:
    """(shift minutes - downtime) / units when units > 0, else NULL; may be negative."""
    units = F.col(units_produced)
    return F.when(units > 0, (F.lit(shift_minutes) - F.col(downtime_minutes)) / units)


def defect_rate_pct(defects_found: str = "defects_found", sample_size: str = "sample_size") -> Column:
    """(defects / sample) * 100 when sample > 0, else 0 (NULL sample included)."""
    sample = F.col(sample_size)
    return F.when(sample > 0, (F.col(defects_found) / sample) * 100).otherwise(F.lit(0.0))


def check_passed(result: str = "result") -> Column:
    """Lower-cased result equals ``pass`` exactly (no trimming); NULL gives false."""
    return F.lower(F.col(result)).eqNullSafe(F.lit("pass"))


def resolution_time_min(triggered: Column, resolved: Column) -> Column:
    """Whole epoch seconds resolved minus triggered, over 60; NULL while unresolved."""
    return (F.unix_seconds(resolved) - F.unix_seconds(triggered)) / 60.0


def acknowledged_flag(acknowledged_at: str = "acknowledged_at") -> Column:
    return F.col(acknowledged_at).isNotNull()


def labor_hours(downtime_hours: str = "downtime_hours") -> Column:
    """Downtime hours, 0 when NULL."""
    return F.coalesce(F.col(downtime_hours), F.lit(0.0))


def alert_category(alert_type: str = "alert_type",
                   rules=ALERT_CATEGORY_RULES, fallback: str = ALERT_CATEGORY_FALLBACK) -> Column:
    """Category of an alert type: first matching case-sensitive substring rule wins."""
    c = F.col(alert_type)
    expr = None
    for needle, label in rules:
        cond = F.coalesce(c.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)


def requires_ack(severity: str = "severity", severities=ACK_SEVERITIES) -> Column:
    """Severity is exactly one of the acknowledged severities; NULL gives false."""
    return F.coalesce(F.col(severity).isin(*severities), F.lit(False))


def quality_score_int(score: str = "quality_score") -> Column:
    """Quality score truncated toward zero to int (95.9 gives 95)."""
    return F.col(score).cast("int")


def first_digits_as_long(text: str) -> Column:
    """First run of ASCII digits in text as a 64-bit integer; NULL if none or too large."""
    digits = F.regexp_extract(F.col(text), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))
