"""Resample irregular observations to calendar periods.

Raw rows are first reduced to periods with partial aggregation, so high-volume series cause no skew
downstream. Subsequent windows hold one row per period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.conform import with_finite
from basinframe.operators.filters import filter_present
from basinframe.operators.ordering import Series
from basinframe.operators.skew import HeavyKeys, reduce_per_key, with_group_stats
from basinframe.runtime import materialize

Grain = Literal["day", "month", "year"]

# Per grain: a function that converts a period to an ordinal, and one that adds periods to it.
_CALENDARS = {
    "day": (F.unix_date, F.date_add),
    "month": (fn.month_number, F.add_months),
    "year": (lambda year: year, lambda year, offset: year + offset),
}


def period_mean(
    df: DataFrame,
    time: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    *,
    grain: str = "month",
    count: str | None = None,
) -> DataFrame:
    """Compute the mean per key and non-empty period, replacing ``time`` with the period key.

    Rows with a null time or key are dropped. ``count`` names an optional row count column.
    """
    aggregates = {count: F.count("*")} if count else {}
    aggregates.update({name: fn.mean(fn.finite(fn.column(name))) for name in measures})
    return (
        filter_present(df, [*keys, time])
        .groupBy(*fn.columns(keys), fn.period_key(fn.column(time), grain).alias(time))
        .agg(*fn.named(aggregates))
    )


def monthly_mean_of_means(
    df: DataFrame,
    time: str,
    measure: str,
    keys: Sequence[str] = (),
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Average per timestamp and then per month, so that replicates count as one sample.

    Rows with a missing time or value are dropped. Given the ``heavy`` values of the first key, the
    monthly means are partitioned by that key and materialized, saving a shuffle in later steps
    that use it.
    """
    valid_df = filter_present(with_finite(df, [measure]), [time, measure])
    mean = fn.mean(fn.column(measure)).alias(measure)
    timestamp_means = valid_df.groupBy(*fn.columns([*keys, time])).agg(mean)
    aggregate_monthly = partial(period_mean, time=time, measures=[measure], keys=keys)
    if heavy is None:
        return aggregate_monthly(timestamp_means)
    return reduce_per_key(timestamp_means, keys[:1], aggregate_monthly, heavy)


def complete_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    *,
    grain: Grain = "month",
    interpolate: Sequence[str] = (),
    carry: Sequence[str] = (),
    span: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add rows for each series' missing periods. ``df`` must have one row per key and period.

    A series runs from its first to its last row, or over the wider ``span``. In added rows,
    ``interpolate`` columns are linearly interpolated, ``carry`` columns are forward-filled, and
    other columns are null. Outside the observed range, filled columns take the nearest value. Each
    row is exploded over the gap that follows it, which avoids joining a calendar table.
    """
    to_ordinal, add_periods = _CALENDARS[grain]
    window = Series(keys, [period]).window
    ordinal = to_ordinal(fn.column(period))
    first, last = (ordinal, ordinal) if span is None else map(to_ordinal, span)
    end_cols = {f"_end{index}": name for index, name in enumerate(interpolate)}
    gaps_df = df.withColumns(
        {
            "_from": F.when(
                F.row_number().over(window) == 1, first - ordinal
            ).otherwise(0),
            "_gap": F.coalesce(F.lead(ordinal).over(window), last + 1) - ordinal,
            **{
                end_col: F.lead(fn.column(name)).over(window)
                for end_col, name in end_cols.items()
            },
        }
    )
    step, gap = F.col("_step"), F.col("_gap")
    output_cols = {name: F.when(step == 0, fn.column(name)) for name in df.columns}
    output_cols.update({name: fn.column(name) for name in (*keys, *carry)})
    output_cols[period] = add_periods(fn.column(period), step)
    for end_col, name in end_cols.items():
        start = fn.column(name)
        interpolated = start + (F.col(end_col) - start) * (step / gap)
        output_cols[name] = F.coalesce(F.when(step > 0, interpolated), start)
    steps = F.explode(F.sequence(F.col("_from"), gap - 1, F.lit(1)))
    return gaps_df.withColumn("_step", steps).select(*fn.named(output_cols))


def complete_common_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    *,
    grain: Grain = "month",
) -> DataFrame:
    """Pad every series with null rows to cover all periods from the table's first to its last."""
    bounds = {"_first": F.min(fn.column(period)), "_last": F.max(fn.column(period))}
    with_bounds = with_group_stats(materialize(df), [], bounds)
    span = (F.col("_first"), F.col("_last"))
    return complete_periods(with_bounds, keys, period, grain=grain, span=span).drop(
        *bounds
    )


def add_previous_period(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    lags: Mapping[str, str],
    *,
    grain: Grain = "month",
) -> DataFrame:
    """Add lag columns like ``add_lags``, but null unless the two periods are consecutive."""
    to_ordinal, _ = _CALENDARS[grain]
    window = Series(keys, [period]).window
    ordinal = to_ordinal(fn.column(period))
    is_adjacent = F.lag(ordinal).over(window) == ordinal - 1
    return df.withColumns(
        {
            dst: F.when(is_adjacent, F.lag(fn.column(src)).over(window))
            for dst, src in lags.items()
        }
    )


def resample_monthly(
    df: DataFrame,
    time: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    *,
    count: str | None = None,
) -> DataFrame:
    """Compute monthly means labelled by month end, with null rows for empty months in between."""
    monthly_df = complete_periods(
        period_mean(df, time, measures, keys, count=count), keys, time
    )
    output_cols = {time: F.last_day(fn.column(time))}
    if count:
        output_cols[count] = F.coalesce(fn.column(count), F.lit(0))
    return monthly_df.withColumns(output_cols)


def missing_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    *,
    grain: Grain = "year",
) -> DataFrame:
    """Return the periods missing from each series, within the overall range of all series."""
    grouped = filter_present(df, [period]).groupBy(*fn.columns([*keys, period]))
    counts = grouped.agg(F.count("*").alias("_rows"))
    calendar = complete_common_periods(counts, keys, period, grain=grain)
    return calendar.filter(F.col("_rows").isNull()).drop("_rows")
