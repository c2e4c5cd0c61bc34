"""Jobs that process individual gauge readings, which may be heavily skewed towards one station."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe import study
from basinframe.runtime import materialize
from basinframe.sinks import Artifacts
from basinframe.sources import read_table

log = logging.getLogger("basinframe")

STATION = "codigoestacion"
TIME = "fechaobservacion"
LEVEL = "valorobservado"
POSITION = ["latitud", "longitud"]
TYPED_FIELDS = [TIME, LEVEL, *POSITION]


def read_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw gauge feed."""
    return read_table(spark, data_dir, "river_levels")


def typed_readings(levels: DataFrame, *, position: bool = False) -> DataFrame:
    """Parse the time and level columns, plus the coordinates if ``position`` is true."""
    return ops.coerce_types(
        levels, numbers=[LEVEL, *(POSITION if position else [])], times=[TIME]
    )


def filter_valid_readings(
    levels: DataFrame, max_level: float | None = None
) -> DataFrame:
    """Parse readings and keep those with a valid timestamp and a physically possible level."""
    timestamped = ops.filter_time_range(typed_readings(levels), TIME)
    threshold = study.of(levels).max_level if max_level is None else max_level
    return ops.filter_max_threshold(timestamped, LEVEL, threshold)


def filter_in_box(levels: DataFrame, box: ops.Box | None = None) -> DataFrame:
    """Filter readings to the bounding box. Apply this first to avoid parsing discarded rows."""
    return ops.filter_bbox(levels, box or study.of(levels).box, *POSITION)


def river_level_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the study basin's parsed readings sorted by time, skipping the write if empty."""
    out = Artifacts(spark, output_dir)
    levels = read_levels(spark, data_dir)
    extract = ops.sort_evenly(
        typed_readings(filter_in_box(levels)).select(STATION, *TYPED_FIELDS), [TIME]
    )
    rows_in_basin = extract.count()
    out.report(
        "river_level_counts",
        {"rows_read": levels.count(), "rows_in_basin": rows_in_basin},
    )
    if rows_in_basin == 0:
        log.warning("No reading lies in the study basin, so no extract is written")
        return extract
    return out.publish("river_level_extract", extract)


def sort_head(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return each station's earliest readings as a preview."""
    readings = typed_readings(read_levels(spark, data_dir))
    earliest = ops.sort_head(readings, [TIME, LEVEL], rows, [STATION])
    return earliest.select(STATION, F.col("row_no").cast("long"), TIME, LEVEL)


def reading_diffs_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number, lagged level and level difference to each timestamped reading."""
    levels = read_levels(spark, data_dir).select(STATION, TIME, LEVEL)
    series = ops.Series([STATION], [TIME, LEVEL]).split_long(levels)
    timestamped = ops.filter_time_range(typed_readings(levels), TIME)
    lagged = ops.add_lags(
        timestamped, series, {"level_lag1": LEVEL}, row_number="row_no"
    )
    level_diff = (F.col(LEVEL) - F.col("level_lag1")).alias("level_diff")
    return lagged.select(STATION, "row_no", TIME, LEVEL, "level_lag1", level_diff)


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing and out-of-range levels in each station's raw series."""
    levels = read_levels(spark, data_dir)
    level = F.col(LEVEL)
    points = (
        ops.filter_time_range(typed_readings(levels), TIME)
        .groupBy(STATION, TIME)
        .agg(F.avg(F.when(level <= study.of(spark).max_level, level)).alias(LEVEL))
        .withColumn("was_missing", level.isNull())
    )
    return ops.interpolate_linear(
        points, ops.Series([STATION], [TIME]).split_long(levels), [LEVEL]
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each station's levels at its own exact 99th percentile, keeping every row."""
    readings = ops.coerce_types(read_levels(spark, data_dir), numbers=[LEVEL])
    uncapped = readings.select(STATION, TIME, LEVEL, F.col(LEVEL).alias("capped_level"))
    capped = ops.cap_outliers(uncapped, "capped_level", [STATION])
    return capped.select(STATION, TIME, LEVEL, "cap_value", "capped_level")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last received reading per station and time, breaking ties by highest level."""
    latest = F.max(F.struct("recibido", LEVEL)).alias("delivery")
    return (
        readings.groupBy(STATION, TIME).agg(latest).select(STATION, TIME, "delivery.*")
    )


def high_water_episodes(
    spark: SparkSession, data_dir: str, *, percent: int = 95
) -> DataFrame:
    """Find episodes above each station's ``percent`` percentile, which monthly means hide.

    An episode is a run of consecutive readings, regardless of the time gaps between them.
    """
    deduplicated = deduplicate_readings(
        filter_valid_readings(read_levels(spark, data_dir))
    )
    readings = materialize(deduplicated.drop("recibido"))
    thresholds = ops.discrete_percentile(readings, LEVEL, percent, [STATION])
    with_threshold = ops.lookup(
        readings, thresholds.withColumnRenamed(LEVEL, "threshold"), [STATION]
    )
    aggregates = {
        "start_time": F.min(TIME),
        "end_time": F.max(TIME),
        "readings": F.count("*"),
        "threshold_level": F.max("threshold"),
        "peak_level": F.max(LEVEL),
        "peak_time": F.min(F.struct(-F.col(LEVEL), TIME))[TIME],
    }
    series = ops.Series([STATION], [TIME]).split_long(readings)
    return ops.summarise_runs(
        with_threshold, series, F.col(LEVEL) > F.col("threshold"), aggregates
    )
