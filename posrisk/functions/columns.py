"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``text`` read as UTC wall time, whatever the session zone."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def finite_or_null(c: Column) -> Column:
    """NaN, +Infinity and -Infinity become NULL; finite values pass through."""
    return F.when(
        ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))), c
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, or 0.0 when the denominator is zero or missing."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def round_half_even(c: Column, digits: int = 4) -> Column:
    """Scale, round half to even, scale back (presentation rounding of metrics)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def balance_month_start(month_offset: Column, year: int = 2026, month: int = 1) -> Column:
    """First instant (UTC) of the calendar month ``month_offset`` months after year-month.

    Offsets count from the reporting month, so offset 0 is that month itself.
    """
    k = F.lit(year * 12 + month - 1) + month_offset
    return F.make_timestamp(
        F.floor(k / 12).cast("int"),
        (F.pmod(k, F.lit(12)) + 1).cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )


def delivered_late(month_offset: Column, reported_at: Column, grace_days: int = 30) -> Column:
    """True when a balance row arrived ``grace_days`` or more after its month closed.

    The month closes at the first instant of the following month; a NULL month
    is never late.
    """
    closes = balance_month_start(month_offset + F.lit(1))
    due_micros = F.unix_micros(closes) + F.lit(grace_days * _MICROS_PER_DAY)
    return F.coalesce(F.unix_micros(reported_at) >= due_micros, F.lit(False))


def normalized_status(c: Column) -> Column:
    """Contract status with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
