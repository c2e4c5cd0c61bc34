"""Operators over neighbouring rows in an ordered series, such as lags and gap filling.

Offsets are measured in rows, not calendar periods, so time gaps are ignored. To account for them,
first add the missing periods with ``complete_periods``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.conform import with_finite
from basinframe.operators.ordering import (
    POSITION,
    NearestValue,
    SeriesAggregate,
    Series,
    ScanSpec,
)


def add_lags(
    df: DataFrame,
    series: Series,
    lags: Mapping[str, str],
    *,
    row_number: str | None = None,
) -> DataFrame:
    """Add the previous row's values. ``lags`` maps each new column to its source column.

    ``row_number`` optionally names an extra column for the 1-based row position.
    """
    # A struct is never null, so this picks the previous row even when its values are null.
    previous = F.struct(
        *[fn.column(source).alias(name) for name, source in lags.items()]
    )
    scanned = ScanSpec({"_previous": NearestValue("before", previous)}).along(
        df, series
    )
    new_columns = {name: F.col("_previous")[name] for name in lags}
    if row_number:
        new_columns[row_number] = F.col(POSITION)
    return scanned.withColumns(new_columns).drop(POSITION, "_previous")


def add_diffs(df: DataFrame, series: Series, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_diff``, the change from the previous row; null if either value is missing."""
    sources = {f"{name}_diff": name for name in measures}
    diffs = {
        diff: fn.finite(fn.column(name) - fn.column(diff))
        for diff, name in sources.items()
    }
    return add_lags(df, series, sources).withColumns(diffs)


def interpolate_linear(
    df: DataFrame, series: Series, measures: Sequence[str]
) -> DataFrame:
    """Fill gaps by linear interpolation between the nearest known values.

    Leading and trailing gaps take the nearest value. An all-null series stays null.
    """
    nearest, fill_exprs = {}, {}
    for index, name in enumerate(measures):
        value = fn.column(name)
        endpoints = {
            f"_y0_{index}": NearestValue("before", value),
            f"_x0_{index}": NearestValue("before", value, position=True),
            f"_y1_{index}": NearestValue("after", value),
            f"_x1_{index}": NearestValue("after", value, position=True),
        }
        y0, x0, y1, x1 = fn.columns(endpoints)
        interpolated = y0 + (y1 - y0) * ((F.col(POSITION) - x0) / (x1 - x0))
        fill_exprs[name] = F.coalesce(value, interpolated, y0, y1)
        nearest.update(endpoints)
    return _fill_gaps(df, series, ScanSpec(nearest), fill_exprs)


def fill_forward_backward(
    df: DataFrame, series: Series, measures: Sequence[str]
) -> DataFrame:
    """Forward-fill gaps of any length, then backward-fill leading gaps from the first value."""
    latest, first, fill_exprs = {}, {}, {}
    for index, name in enumerate(measures):
        value = fn.column(name)
        latest[f"_latest{index}"] = NearestValue("before", value)
        first[f"_first{index}"] = SeriesAggregate("first", value)
        fill_exprs[name] = F.coalesce(value, f"_latest{index}", f"_first{index}")
    return _fill_gaps(df, series, ScanSpec(latest, first), fill_exprs)


def _fill_gaps(
    df: DataFrame, series: Series, scan: ScanSpec, fill_exprs: Mapping[str, Column]
) -> DataFrame:
    scanned = scan.along(with_finite(df, list(fill_exprs)), series)
    return scanned.withColumns(fill_exprs).drop(POSITION, *scan.nearest, *scan.overall)


def summarise_runs(
    df: DataFrame, series: Series, condition: Column, aggs: Mapping[str, Column]
) -> DataFrame:
    """Return the keys and ``aggs`` for each maximal run of consecutive rows matching ``condition``.

    A run is identified by the position of the last preceding row that fails the condition.
    """
    condition = F.coalesce(condition, F.lit(False))
    run_id = NearestValue("before", F.when(~condition, True), position=True)
    run_rows = ScanSpec({"_run": run_id}).along(df, series).filter(condition)
    return (
        run_rows.groupBy(*fn.columns(series.keys), "_run")
        .agg(*fn.named(aggs))
        .drop("_run")
    )


def assign_calendar(
    df: DataFrame,
    series: Series,
    start: date,
    frequencies: Mapping[str, str],
    *,
    row_number: str | None = None,
) -> DataFrame:
    """Assign dates by row position. ``frequencies`` maps each new column to ``week`` or ``month``.

    Weekly dates are Sundays on or after ``start``; monthly dates are ``start`` plus whole months.
    """
    offset = (F.col(POSITION) - 1).cast("int")
    first_sunday = start + timedelta(days=7 - start.isoweekday())
    date_exprs = {
        "week": F.date_add(F.lit(first_sunday), offset * 7),
        "month": F.add_months(F.lit(start), offset),
    }
    if unknown := set(frequencies.values()) - set(date_exprs):
        raise ValueError(f"Steps must be 'week' or 'month', not {sorted(unknown)}")
    new_columns = {row_number: F.col(POSITION)} if row_number else {}
    new_columns.update(
        {name: date_exprs[frequency] for name, frequency in frequencies.items()}
    )
    return ScanSpec().along(df, series).withColumns(new_columns).drop(POSITION)
