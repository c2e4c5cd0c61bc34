"""Summary statistics and exact or approximate quantiles.

Spark's exact ``percentile`` holds a group's values in one task's memory. This module instead builds
a histogram of distinct values and scans it in order, splitting large histograms into ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.ordering import POSITION, SeriesAggregate, Series, ScanSpec
from basinframe.operators.reshape import melt
from basinframe.runtime import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _ranked_histogram(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Return the count, cumulative count and group totals for each key and distinct value.

    Missing values go in a final bin with count 0, so a key with no valid values still has a row.
    """
    value, count = F.col("_value"), F.col("_count")
    histogram_df = materialize(
        df.withColumn("_value", fn.finite(fn.column(measure).cast("double")))
        .groupBy(*fn.columns(keys), value)
        .agg(F.count(value).alias("_count"))
    )
    totals = {
        "_n": SeriesAggregate("sum", count),
        "_sum": SeriesAggregate("sum", value * count),
    }
    series = Series(keys, ["_value"]).split_long(histogram_df)
    return ScanSpec(overall=totals, weight=count).along(histogram_df, series)


def _quantile(p: float) -> Column:
    """Return an aggregate that interpolates a ranked histogram's value at rank ``p(n - 1)``."""
    rank = (F.col("_n") - 1) * p
    first_rank = F.col(POSITION) - F.col("_count")
    lower = F.max(F.when(first_rank <= F.floor(rank), F.col("_value")))
    upper = F.max(F.when(first_rank <= F.ceil(rank), F.col("_value")))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def exact_quantiles(
    df: DataFrame,
    measure: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles per key, for groups of any size."""
    histogram_df = _ranked_histogram(df, measure, keys)
    return histogram_df.groupBy(*fn.columns(keys)).agg(
        *[_quantile(p).alias(name) for name, p in quantiles.items()]
    )


def discrete_percentile(
    df: DataFrame, measure: str, percent: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the smallest ``measure`` per key whose cumulative percentage reaches ``percent``."""
    reaches_percentile = 100 * F.col(POSITION) >= percent * F.col("_n")
    percentile = F.min(F.when(reaches_percentile, F.col("_value"))).alias(measure)
    return (
        _ranked_histogram(df, measure, keys).groupBy(*fn.columns(keys)).agg(percentile)
    )


def describe(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per key and ``measure_name``.

    Set ``bounded`` for small, calendar-bounded groups to use a single aggregation.
    Without keys, every measure gets a row, even if the input is empty.
    """
    if bounded:
        summaries = {
            name: _summary_stats(fn.finite(fn.column(name).cast("double")))
            for name in measures
        }
        wide_df = df.groupBy(*fn.columns(keys)).agg(*fn.named(summaries))
        long_df = melt(wide_df, keys, measures, "measure_name", "_summary")
        return long_df.select(*fn.columns(keys), "measure_name", "_summary.*")

    group_keys = [*keys, "measure_name"]
    numeric_df = df.withColumns(
        {name: fn.column(name).cast("double") for name in measures}
    )
    values_df = melt(numeric_df, keys, measures, "measure_name", "_value")
    if not keys:
        measure_names = F.explode(F.lit(list(measures))).alias("measure_name")
        placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
            measure_names
        )
        values_df = values_df.dropna().unionByName(
            placeholders_df, allowMissingColumns=True
        )

    value = F.col("_value")
    count = F.col("_count")
    n = F.max("_n")
    mean = F.try_divide(F.col("_sum"), F.col("_n"))
    sum_sq_dev = F.sum(count * F.pow(value - mean, 2))
    return (
        _ranked_histogram(values_df, "_value", group_keys)
        .groupBy(*fn.columns(group_keys))
        .agg(
            n.alias("n"),
            fn.bounded_mean(F.max(mean), F.min(value), F.max(value)).alias("mean"),
            F.when(F.count(value) > 1, F.sqrt(sum_sq_dev / (n - 1)))
            .when(n > 1, 0.0)
            .alias("std"),
            F.min(value).alias("min_value"),
            *[_quantile(p).alias(name) for name, p in QUARTILES.items()],
            F.max(value).alias("max_value"),
        )
    )


def _summary_stats(value: Column) -> Column:
    quartiles = F.percentile(value, list(QUARTILES.values()))
    return F.struct(
        F.count(value).alias("n"),
        fn.mean(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max(value).alias("max_value"),
    )


def describe_approx(
    df: DataFrame,
    measure: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    *,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count, min and max and approximate quantiles per key in a single pass.

    Keys with no finite values are omitted. Each estimate's rank is off by at most ``rank_error``
    times the count.
    """
    value = fn.column(measure)
    estimates = F.percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.filter(fn.finite(value).isNotNull())
        .groupBy(*fn.columns(keys))
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("min_value"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max(value).alias("max_value"),
        )
    )
