"""Standardize the column names and types of raw tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basinframe import functions as fn


def coerce_types(
    df: DataFrame,
    *,
    numbers: Sequence[str] = (),
    measurements: Sequence[str] = (),
    times: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Cast columns to finite doubles or ``timestamp_ntz``, keeping their names and positions.

    ``measurements`` are numbers in lab notation. Invalid values become null, or fail the job if
    ``strict`` is set. Every listed column is parsed, so list only those that are needed.
    """

    def coerce_column(
        name: str, parser: Callable[[Column], Column], target_type: str
    ) -> Column:
        raw = fn.column(name)
        if isinstance(df.schema[name].dataType, StringType):
            typed = parser(raw)
        else:
            typed = (
                fn.finite(raw.cast(target_type))
                if target_type == "double"
                else raw.cast(target_type)
            )
        if not strict:
            return typed
        message = F.concat(
            F.lit(f"Cannot read {name} as {target_type}: "), raw.cast("string")
        )
        return F.coalesce(typed, F.when(raw.isNotNull(), F.raise_error(message)))

    coerced_cols = {
        **{name: coerce_column(name, fn.parse_number, "double") for name in numbers},
        **{
            name: coerce_column(name, fn.parse_measurement, "double")
            for name in measurements
        },
        **{name: coerce_column(name, fn.parse_time, "timestamp_ntz") for name in times},
    }
    return compute_once(df, coerced_cols) if coerced_cols else df


def with_finite(
    df: DataFrame, measures: Sequence[str], default: float | None = None
) -> DataFrame:
    """Cast numeric columns to double, replacing null, NaN and infinite values with ``default``."""
    return df.withColumns(
        {
            name: fn.finite(fn.column(name).cast("double")).otherwise(default)
            for name in measures
        }
    )


def compute_once(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Spark inlines a projected expression into every predicate on it, so a parsed coordinate would
    be parsed again for each bound. A single-row generator blocks pushdown of those predicates,
    while predicates on the other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in df.columns if name not in expressions]
    computed_df = df.select(
        *fn.columns(passthrough_cols),
        F.inline(F.array(F.struct(*fn.named(expressions)))),
    )
    return computed_df.select(*fn.columns(dict.fromkeys([*df.columns, *expressions])))


def conform_columns(
    df: DataFrame,
    fields: Mapping[str, str | Sequence[str]],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select columns with inconsistent headers and rename them to canonical names.

    Each field maps to the first column whose stripped header matches its regex or contains one of
    its substrings. An unmatched field raises ``ValueError``, unless it is listed in ``optional``,
    in which case it becomes a null string column.
    """

    def resolve_column(name: str, matcher: str | Sequence[str]) -> Column:
        pattern = (
            matcher if isinstance(matcher, str) else "|".join(map(re.escape, matcher))
        )
        for header in df.columns:
            if re.search(pattern, header.strip()):
                return fn.column(header)
        if name in optional:
            return F.lit(None).cast("string")
        raise ValueError(f"No column for {name!r} among {df.columns}")

    return df.select(
        *[resolve_column(name, matcher).alias(name) for name, matcher in fields.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_series(dfs_by_name: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Union named DataFrames into long format, with the name in a leading ``key`` column."""
    return union_all(
        df.select(F.lit(name).alias(key), "*") for name, df in dfs_by_name.items()
    )
