"""Audits and summaries of the gauge feed."""

from __future__ import annotations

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
    TYPED_FIELDS,
    read_levels,
    typed_readings,
)


def station_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's unparseable values, duplicate readings and period of record."""
    readings = typed_readings(read_levels(spark, data_dir), position=True)
    time_range = {"first_time": F.min(TIME), "last_time": F.max(TIME)}
    audit = ops.audit_table(
        readings.select(STATION, *TYPED_FIELDS), [STATION], time_range
    )
    return audit.drop("column_count")


def completeness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric levels per station and year, with 0 for years without readings."""
    readings = typed_readings(read_levels(spark, data_dir)).withColumn(
        "a_o", F.year(TIME)
    )
    return ops.completeness_matrix(
        readings, [STATION], "a_o", LEVEL, count="level_values"
    )


def level_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact level statistics overall and for the study basin with and without outliers."""
    readings = ops.coerce_types(
        read_levels(spark, data_dir), numbers=[LEVEL, *POSITION]
    )
    config = study.of(spark)
    level = F.col(LEVEL)
    in_basin = config.box.contains(*fn.columns(POSITION))
    populations = {
        "all": level,
        "basin": F.when(in_basin, level),
        "basin_clean": F.when(in_basin & (level <= config.max_level), level),
    }
    summary = ops.describe(readings.select(*fn.named(populations)), list(populations))
    return summary.withColumnRenamed("measure_name", "population")


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's level quartiles and 99th percentile, to choose outlier thresholds."""
    readings = ops.coerce_types(read_levels(spark, data_dir), numbers=[LEVEL])
    return ops.describe_approx(
        readings, LEVEL, {**ops.QUARTILES, "q99": 0.99}, [STATION]
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active stations and distinct observations, per year and over ``all`` years."""
    readings = ops.coerce_types(read_levels(spark, data_dir), times=[TIME])
    distinct_keys = {"stations": [STATION], "observations": [STATION, TIME]}
    with_year = readings.withColumn("year", F.year(TIME))
    estimates = ops.distinct_counts_approx(with_year, "year", distinct_keys)
    period_name = F.coalesce(F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("all"))
    return estimates.select(
        period_name.alias("period_name"), "row_count", *distinct_keys
    )
