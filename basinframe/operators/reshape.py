"""Reshape between long format, which scales, and wide format, for reporting and modelling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.filters import filter_values
from basinframe.operators.resample import complete_periods, monthly_mean_of_means

ColumnNamer = Callable[[str, str], str]


def _default_column_name(measure: str, label: str) -> str:
    return f"{measure}_{label}"


def melt(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], name: str, value: str
) -> DataFrame:
    """Unpivot ``measures`` into ``name`` and ``value`` columns, a row per input row and measure."""
    return df.unpivot(fn.columns(keys), fn.columns(measures), name, value)


def unpivot_months(
    df: DataFrame, year: str, months: Sequence[str], time: str, value: str
) -> DataFrame:
    """Unpivot one row per year into one row per month. ``months`` must be ordered from January.

    ``time`` is the first day of the month. Null values are kept, and other columns pass through.
    """
    other_cols = fn.columns(name for name in df.columns if name not in (year, *months))
    long_df = df.select(
        "*", F.posexplode(F.array(*fn.columns(months))).alias("_index", "_value")
    )
    month_start = fn.date_from_parts(fn.column(year), F.col("_index") + 1)
    return long_df.select(
        *other_cols, month_start.alias(time), F.col("_value").alias(value)
    )


def pivot_series(
    df: DataFrame,
    index: Sequence[str],
    label: str,
    labels: Sequence[str | int],
    measures: Sequence[str],
    *,
    name: ColumnNamer = _default_column_name,
    extra: Mapping[str, Column] | None = None,
    complete: bool = False,
) -> DataFrame:
    """Pivot to one row per index key and one column per measure and label, without averaging.

    A duplicate label within an index key fails the job. Missing labels produce nulls, unless
    ``complete`` is set, which drops those rows. ``extra`` adds aggregates over all rows of an index
    key, regardless of label. Labels are passed explicitly, so the output schema is known up front.
    """
    label_filters = {value: fn.column(label) == value for value in labels}
    pivot_cols = {
        name(measure, value): F.max(F.when(matches, fn.column(measure)))
        for measure in measures
        for value, matches in label_filters.items()
    }
    occurrences = F.array(
        F.lit(1), *[F.count_if(matches) for matches in label_filters.values()]
    )
    wide = df.groupBy(*fn.columns(index)).agg(
        *fn.named({**pivot_cols, **(extra or {}), "_occurrences": occurrences})
    )
    key_json = F.to_json(F.struct(*fn.columns(index)))
    dup_error = F.raise_error(
        F.concat(F.lit(f"A value of {label} occurs twice at "), key_json)
    )
    should_keep = F.array_min("_occurrences") >= int(complete)
    predicate = F.when(F.array_max("_occurrences") > 1, dup_error).otherwise(
        should_keep
    )
    return wide.filter(predicate).drop("_occurrences")


def align_series(
    df: DataFrame,
    index: Sequence[str],
    label: str,
    labels: Sequence[str],
    measures: Sequence[str],
    *,
    name: ColumnNamer = _default_column_name,
) -> DataFrame:
    """Pivot series into columns ordered by label, keeping only periods common to all of them.

    Equivalent to an inner join, but takes one shuffle regardless of the number of series.
    """
    wide = pivot_series(df, index, label, labels, measures, name=name, complete=True)
    pivot_cols = [name(measure, value) for value in labels for measure in measures]
    return wide.select(*fn.columns([*index, *pivot_cols]))


def pivot_monthly_mean(
    df: DataFrame,
    time: str,
    label: str,
    labels: Sequence[str],
    measure: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pivot the monthly mean of per-timestamp means to one column per label, keyed by month end.

    Rows with a missing time or value do not extend the date range. Months without data are null.
    """
    means = monthly_mean_of_means(
        filter_values(df, label, labels), time, measure, [*keys, label]
    )
    wide = pivot_series(
        means, [*keys, time], label, labels, [measure], name=lambda _, value: value
    )
    return complete_periods(wide, keys, time).withColumn(
        time, F.last_day(fn.column(time))
    )
