"""Calendar periods: Sunday-based weeks, calendar months and period offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_sunday0(d: Column | str) -> Column:
    """Day of week with Sunday = 0 .. Saturday = 6 (Spark's dayofweek has Sunday = 1)."""
    return F.dayofweek(_col(d)) - 1


def week_start(d: Column | str) -> Column:
    """The Sunday on or before the date."""
    c = _col(d)
    return F.date_sub(c, F.dayofweek(c) - 1)


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def week_of_year(d: Column | str) -> Column:
    """Week of the year, weeks starting on Sunday; days before the first Sunday are week 0."""
    c = _col(d)
    return F.floor((F.dayofyear(c) + 6 - weekday_sunday0(c)) / 7).cast("int")


def period_start(d: Column | str, period: str) -> Column:
    if period == "day":
        return _col(d)
    if period == "week":
        return week_start(d)
    if period == "month":
        return month_start(d)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def period_end(start: Column | str, period: str) -> Column:
    """Last day of the period that begins on ``start``."""
    s = _col(start)
    if period == "day":
        return s
    if period == "week":
        return F.date_add(s, 6)
    if period == "month":
        return F.last_day(s)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def period_index(start: Column | str, period: str) -> Column:
    """Ordinal of a period start, so that offsets between periods are differences."""
    s = _col(start)
    if period == "day":
        return F.unix_date(s)
    if period == "week":
        # Sundays are 7 days apart; 1970-01-04 was a Sunday.
        return F.floor((F.unix_date(s) - 3) / 7).cast("int")
    if period == "month":
        return F.year(s) * 12 + F.month(s) - 1
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
