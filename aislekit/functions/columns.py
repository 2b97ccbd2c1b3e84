"""Small column helpers with fixed, documented semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(col_or(c), scale)


def day_of(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col_or(ts))


def week_start(d: str | Column) -> Column:
    """Monday of the week holding date ``d``."""
    return F.date_trunc("week", col_or(d)).cast("date")


def iso_weekday(d: str | Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(col_or(d)) + 5) % 7) + 1


def day_number(d: str | Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(col_or(d))


def safe_div(a: Column, b: Column) -> Column:
    """a / b as a double, NULL when b is 0 or NULL."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.sum(col_or(c)), F.lit(0))
