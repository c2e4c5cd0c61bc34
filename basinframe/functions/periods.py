"""Calendar period expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_valid_month(key: Column) -> Column:
    """Check whether the last two digits of a period key are a valid month. Never returns null."""
    return F.coalesce(
        F.pmod(key.try_cast("double"), F.lit(100)).between(1, 12), F.lit(False)
    )


def is_year_month(key: Column) -> Column:
    """Check for a six-digit YYYYMM key. Month 13, a provider's annual figure, is rejected."""
    return has_valid_month(key) & key.between(100001, 999912) & (key % 1 == 0)


def date_from_parts(year: Column, month: Column, *, month_end: bool = False) -> Column:
    """Return the first or last day of a month, or null if the year or month is invalid."""
    first_day = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    return F.last_day(first_day) if month_end else first_day


def year_month_to_date(key: Column, *, strict: bool = True) -> Column:
    """Convert YYYYMM to the month's first day. Invalid keys raise if ``strict``, else give null."""
    first_day = date_from_parts(F.floor(key / 100), key % 100)
    if not strict:
        return first_day
    error = F.raise_error(F.concat(F.lit("Not a YYYYMM period: "), key.cast("string")))
    return F.coalesce(first_day, F.when(key.isNotNull(), error))


def month_start(time: Column) -> Column:
    """Truncate to the first day of the month, the monthly key used across pipeline steps."""
    return F.trunc(time.cast("date"), "month")


def month_number(time: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(time) * 12 + F.month(time) - 1


_PERIOD_KEYS = {
    "day": lambda time: time.cast("date"),
    "month": month_start,
    "month_end": F.last_day,
    "month_of_year": F.month,
    "year": F.year,
}


def period_key(time: Column, grain: str) -> Column:
    """Return the key at ``day``, ``month``, ``month_end``, ``month_of_year`` or ``year`` grain."""
    if grain not in _PERIOD_KEYS:
        raise ValueError(f"grain must be one of {sorted(_PERIOD_KEYS)}, not {grain!r}")
    return _PERIOD_KEYS[grain](time)
