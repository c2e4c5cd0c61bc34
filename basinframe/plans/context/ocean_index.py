"""Ocean temperature indices used to distinguish El Niño from La Niña years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe import study
from basinframe.sinks import Artifacts
from basinframe.sources import read_index_text, read_table, read_wide_index_text

INDEX = "oni"


def _read_index_lines(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    lines = read_table(spark, data_dir, "index_lines")
    return lines.filter(F.col("formato") == layout).drop("formato")


def parse_index_series(lines: DataFrame) -> DataFrame:
    """Parse long-format files (one line per month) into month-end values in the study period."""
    parsed_df = read_index_text(lines, "linea", "fecha", INDEX)
    return ops.filter_time_range(
        parsed_df, "fecha", study.PERIOD_START, study.PERIOD_END
    )


def read_study_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the study's configured ocean index, shared by all basins."""
    lines = _read_index_lines(spark, data_dir, "long").filter(
        F.col("archivo") == study.of(spark).index_file
    )
    return parse_index_series(lines).select("fecha", INDEX)


def climate_index_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the long-format index files as monthly series sorted by file and date."""
    series_df = parse_index_series(_read_index_lines(spark, data_dir, "long")).orderBy(
        "archivo", "fecha", "linea_no"
    )
    metrics = {
        "null_values": ops.null_cells(series_df),
        "first_month": F.min("fecha"),
        "last_month": F.max("fecha"),
    }
    return Artifacts(spark, output_dir).publish(
        "climate_index_monthly", series_df, metrics=metrics
    )


def climate_index_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wide-format index files (one line per year) into monthly series."""
    return read_wide_index_text(
        _read_index_lines(spark, data_dir, "wide"), "linea", "fecha", INDEX
    )


def climate_index_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per monthly file to distinguish anomalies from raw temperatures."""
    series_df = parse_index_series(_read_index_lines(spark, data_dir, "long"))
    return ops.describe(series_df, [INDEX], ["archivo"]).drop("measure_name")
