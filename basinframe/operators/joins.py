"""Join sources of different frequencies, aggregating each to a common grain first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from basinframe import functions as fn
from basinframe.operators.conform import union_all
from basinframe.operators.resample import period_mean
from basinframe.operators.skew import lookup
from basinframe.runtime import get_parallelism

# A monthly DataFrame and the name of its time column.
Layer = tuple[DataFrame, str]


def fuse_monthly(
    layers: Sequence[Layer],
    month: str,
    keys: Sequence[str] = (),
    *,
    extras: Sequence[Layer] = (),
) -> DataFrame:
    """Full outer join the monthly ``layers``, then left join any ``extras``.

    ``month`` holds the first day of each month present in any layer. Duplicate rows for a key and
    month within a layer fail the job. The join is implemented as a union and aggregation, which
    takes one shuffle for any number of layers and leaves the result partitioned for per-key
    windows.
    """
    join_keys, layer_dfs, measures = [*keys, month], [], []
    for i, (layer, time) in enumerate([*layers, *extras]):
        if not isinstance(
            layer.schema[time].dataType, (DateType, TimestampNTZType, TimestampType)
        ):
            raise TypeError(
                f"{time} must be a date or time; convert period keys and text first"
            )
        value_cols = [name for name in layer.columns if name not in (*keys, time)]
        if duplicate_cols := set(value_cols) & {*join_keys, *measures}:
            raise ValueError(
                f"Columns occur in more than one layer: {sorted(duplicate_cols)}"
            )
        measures += value_cols
        derived_cols = {month: fn.month_start(fn.column(time)), "_layer": F.lit(1 << i)}
        layer_dfs.append(
            layer.select(*fn.columns([*keys, *value_cols]), *fn.named(derived_cols))
        )

    union_df = union_all(layer_dfs)
    if keys:
        union_df = union_df.repartition(
            get_parallelism(union_df.sparkSession), *fn.columns(keys)
        )
    merged_df = union_df.groupBy(*fn.columns(join_keys)).agg(
        F.bit_or("_layer").alias("_layers"),
        F.sum("_layer").alias("_sum"),
        *[F.max(fn.column(name)).alias(name) for name in measures],
    )
    key_json = F.to_json(F.struct(*fn.columns(join_keys)))
    duplicate_error = F.raise_error(
        F.concat(F.lit("A layer has two rows at "), key_json)
    )
    in_base_layer = F.col("_layers") % (1 << len(layers)) > 0
    predicate = F.when(F.col("_sum") == F.col("_layers"), in_base_layer).otherwise(
        duplicate_error
    )
    return merged_df.filter(predicate).drop("_layers", "_sum")


def _join_by_period(
    df: DataFrame, period: Column, means: DataFrame, time: str
) -> DataFrame:
    """Left join ``means``, which has one row per period and so is small enough to broadcast."""
    lookup_df = F.broadcast(means.withColumnRenamed(time, "_period"))
    return df.join(lookup_df, period == F.col("_period"), "left").drop("_period")


def enrich_monthly_mean(
    df: DataFrame,
    month: str,
    source_df: DataFrame,
    time: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Left join the source's monthly means by the month of ``month``. Unmatched rows get nulls."""
    means = period_mean(source_df, time, measures, keys)
    period = fn.month_start(fn.column(month))
    if not keys:
        return _join_by_period(df, period, means, time)
    keyed_df = df.withColumn("_period", period)
    lookup_df = means.withColumnRenamed(time, "_period")
    return lookup(keyed_df, lookup_df, [*keys, "_period"]).drop("_period")


def enrich_mean_fill(
    df: DataFrame,
    month: str,
    source_df: DataFrame,
    time: str,
    measure: str,
    *,
    fit_on: Column | bool = True,
) -> DataFrame:
    """Left join a monthly index, filling missing months with its overall mean.

    The mean covers all source rows matching ``fit_on``, whether or not they join to ``df``.
    """
    value = fn.column(measure)
    overall_mean = (
        source_df.filter(F.lit(fit_on)).agg(fn.mean(fn.finite(value))).scalar()
    )
    enriched_df = enrich_monthly_mean(df, month, source_df, time, [measure])
    return enriched_df.withColumn(measure, F.coalesce(value, overall_mean))


def enrich_yearly_mean(
    df: DataFrame, year: str, source_df: DataFrame, time: str, measures: Sequence[str]
) -> DataFrame:
    """Left join the source's yearly means on ``year``. Years with no values get nulls."""
    means = period_mean(source_df, time, measures, grain="year")
    return _join_by_period(df, fn.column(year), means, time)
