"""Row filters for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basinframe import functions as fn
from basinframe.operators.conform import coerce_types
from basinframe.operators.spatial import Box


def filter_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for col in fn.columns(columns):
        df = df.filter(col.isNotNull())
    return df


def filter_valid_year_month(df: DataFrame, period_col: str) -> DataFrame:
    """Keep rows whose numeric period key is a valid YYYYMM value."""
    return df.filter(fn.is_year_month(fn.column(period_col)))


def filter_bbox(df: DataFrame, bbox: Box, lat_col: str, lon_col: str) -> DataFrame:
    """Keep rows within the bounding box (inclusive), dropping rows with a null coordinate.

    String coordinates are cast to numbers. Latitude is cast only for rows that pass the longitude
    filter.
    """
    ranges = {
        lon_col: (bbox.lon_min, bbox.lon_max),
        lat_col: (bbox.lat_min, bbox.lat_max),
    }
    for name, bounds in ranges.items():
        if isinstance(df.schema[name].dataType, StringType):
            df = coerce_types(df, numbers=[name])
        df = df.filter(fn.column(name).between(*bounds))
    return df


def filter_max_threshold(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows at or below ``threshold``. Nulls are dropped and negative values are kept."""
    return df.filter(fn.column(column) <= threshold)


def filter_contains(
    df: DataFrame, column: str, keywords: Sequence[str], *, fold: bool = False
) -> DataFrame:
    """Keep rows whose upper-cased text contains any keyword; ``fold`` also removes accents."""
    text = fn.column(column)
    return df.filter(
        fn.contains_any(fn.fold_name(text) if fold else fn.upper_case(text), keywords)
    )


def filter_values(
    df: DataFrame, column: str, values: Sequence[Any], *, strip: bool = False
) -> DataFrame:
    """Keep rows that exactly match one of ``values``; ``strip`` ignores surrounding whitespace."""
    col = fn.column(column)
    return df.filter((fn.strip_space(col) if strip else col).isin(list(values)))


def filter_time_range(
    df: DataFrame, time: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows with a non-null ``time`` between the optional, inclusive ``start`` and ``end``.

    On a timestamp column, a date-only bound is treated as midnight at the start of that day.
    """
    col = fn.column(time)
    time_type = df.schema[time].dataType
    filtered_df = df.filter(col.isNotNull())
    if start is not None:
        filtered_df = filtered_df.filter(
            col >= F.lit(start.isoformat()).cast(time_type)
        )
    if end is not None:
        filtered_df = filtered_df.filter(col <= F.lit(end.isoformat()).cast(time_type))
    return filtered_df
