"""Monthly river levels of stations and basins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.plans.hydrology.readings import (
    LEVEL,
    POSITION,
    STATION,
    TIME,
    filter_in_box,
    read_levels,
    filter_valid_readings,
)
from basinframe.sinks import Artifacts
from basinframe.sources import SheetColumn, read_table, read_workbooks

SCALED_LEVEL = "valorobservado_norm"
SHEET_SCHEMA = {TIME: SheetColumn(TIME, "time"), LEVEL: SheetColumn(LEVEL)}


def aggregate_basin_levels(
    levels: DataFrame, basins: DataFrame, max_level: float | None = None
) -> DataFrame:
    """Return the ``readings`` count and mean level per basin and observed month.

    ``fecha`` is the first day of the month. Pre-aggregating by position and month keeps high-volume
    gauges from skewing the spatial join, and parses coordinates per month rather than per reading.
    """
    month = fn.month_start(F.col(TIME)).alias("fecha")
    aggregates = {
        "n": F.count("*"),
        "sum": F.sum(LEVEL),
        "low": F.min(LEVEL),
        "high": F.max(LEVEL),
    }
    readings = filter_valid_readings(levels, max_level)
    by_position = readings.groupBy(*POSITION, month).agg(*fn.named(aggregates))
    parsed = ops.coerce_types(by_position, numbers=POSITION)
    mean = fn.bounded_mean(F.sum("sum") / F.sum("n"), F.min("low"), F.max("high"))
    return (
        ops.assign_boxes(parsed, basins, "cuenca", *POSITION)
        .groupBy("cuenca", "fecha")
        .agg(F.sum("n").alias("readings"), mean.alias(LEVEL))
    )


def aggregate_study_levels(levels: DataFrame) -> DataFrame:
    """Return the monthly mean level across the study basin's gauges, null for empty months."""
    months = ops.resample_monthly(
        filter_valid_readings(filter_in_box(levels)), TIME, [LEVEL], count="readings"
    )
    return months.withColumnRenamed(TIME, "fecha")


def fill_and_scale(months: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Interpolate missing monthly levels and add a copy min-max scaled to [0, 1]."""
    filled = ops.interpolate_linear(months, ops.Series(keys, ["fecha"]), [LEVEL])
    unscaled = filled.withColumn(SCALED_LEVEL, F.col(LEVEL))
    return ops.minmax_scale(unscaled, [SCALED_LEVEL], keys, bounded=True)


def build_basin_levels(levels: DataFrame, basins: DataFrame) -> DataFrame:
    """Return each basin's gap-filled monthly level and its scaled copy, dated at month end."""
    return interpolate_levels(aggregate_basin_levels(levels, basins))


def interpolate_levels(observed: DataFrame) -> DataFrame:
    """Gap-fill and scale the output of ``aggregate_basin_levels``, dating rows at month end."""
    months = ops.complete_periods(observed, ["cuenca"], "fecha")
    month_ends = months.withColumn("fecha", F.last_day("fecha")).fillna(0, ["readings"])
    return fill_and_scale(month_ends, ["cuenca"])


def select_published_columns(series: DataFrame) -> DataFrame:
    """Select the time, level and scaled level columns published for the study basin."""
    return series.select(F.col("fecha").alias(TIME), LEVEL, SCALED_LEVEL)


def _scaled_series_rules(series: DataFrame) -> list[ops.Rule]:
    return [ops.Rule.no_nulls(series), ops.Rule.unit_range([SCALED_LEVEL])]


def hydrology_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and validate the study basin's monthly level, before and after gap filling."""
    out = Artifacts(spark, output_dir)
    with_gaps = out.publish(
        "hydrology_monthly_with_gaps",
        aggregate_study_levels(read_levels(spark, data_dir)),
        rules=[ops.Rule.at_most("level_max", F.max(LEVEL), study.of(spark).max_level)],
    )
    series = select_published_columns(fill_and_scale(with_gaps))
    return out.publish("hydrology_monthly", series, rules=_scaled_series_rules(series))


def basin_hydrology_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign readings to basins by bounding box and publish their gap-filled monthly levels."""
    series = build_basin_levels(
        read_levels(spark, data_dir), read_table(spark, data_dir, "basins")
    )
    out = Artifacts(spark, output_dir)
    return out.publish(
        "basin_hydrology_monthly", series, rules=_scaled_series_rules(series)
    )


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's levels to monthly means, with nulls for months without readings."""
    readings = filter_valid_readings(read_levels(spark, data_dir))
    months = ops.resample_monthly(readings, TIME, [LEVEL], [STATION], count="readings")
    return months.withColumnRenamed(TIME, "fecha")


def level_workbook_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each basin's monthly level from archived workbooks, excluding out-of-range levels."""
    out = Artifacts(spark, output_dir)
    files = read_table(spark, data_dir, "workbooks").filter(F.col("tipo") == "nivel")
    sheets = read_workbooks(files.drop("tipo", "nodo"), "contenido", SHEET_SCHEMA)
    readings = out.set_aside("unreadable_level_workbooks", sheets, ["archivo"])
    valid_readings = ops.filter_max_threshold(
        readings, LEVEL, study.of(spark).max_level
    )
    months = ops.resample_monthly(valid_readings, TIME, [LEVEL], ["cuenca"])
    return out.publish("level_workbook_monthly", months)
