"""Audits across the raw tables, and table export in multiple formats."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.plans.hydrology.readings import LEVEL, POSITION, TIME, read_levels
from basinframe.plans.quality.samples import read_samples
from basinframe.plans.risk.panel import read_risk, with_chemistry
from basinframe.runtime import run_concurrently
from basinframe.sinks import Artifacts
from basinframe.sources import list_sheets, read_table

RECORD_TABLES = (
    "river_levels",
    "lab_samples",
    "node_climate",
    "reservoir_volumes",
    "water_risk",
    "tap_samples",
)
EXPORT_FORMATS = ("parquet", "csv")


def _audit_tables(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = {
        name: read_table(spark, data_dir, name, as_stored=True)
        for name in RECORD_TABLES
    }
    return ops.stack_series(
        {name: audit(table) for name, table in tables.items()}, "table_name"
    )


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, missing values and duplicate rows of each raw record table."""
    return _audit_tables(spark, data_dir, ops.audit_table)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in every column of the raw record tables."""
    return _audit_tables(spark, data_dir, ops.null_profile)


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed workbook's sheets, headers and sizes, with ``sheet_no`` 0 if unreadable."""
    files = read_table(spark, data_dir, "workbooks").select("archivo", "contenido")
    return list_sheets(files, "contenido").drop("problem").fillna(0, ["sheet_no"])


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the main filters and joins drop or leave with a null value."""
    readings = ops.coerce_types(read_levels(spark, data_dir), numbers=POSITION)
    level = fn.parse_number(F.col(LEVEL))
    config = study.of(spark)
    level_stages = [
        ops.Stage("basin_box", config.box.contains(*fn.columns(POSITION)), level),
        ops.Stage("level_limit", level <= config.max_level, fn.parse_time(F.col(TIME))),
    ]
    matches_river = fn.contains_any(fn.upper_case(F.col("corriente")), [config.river])
    lab_stage = ops.Stage(
        "watercourse", matches_river, fn.parse_number(F.col("resultado"))
    )
    risk = read_risk(spark, data_dir)
    merged = with_chemistry(risk, read_table(spark, data_dir, "tap_samples"))
    return ops.union_all(
        [
            ops.reconcile_counts(readings, level_stages),
            ops.reconcile_counts(read_samples(spark, data_dir), [lab_stage]),
            ops.reconcile_merge("yearly_merge", risk, merged, "ph"),
        ]
    )


def write_artifact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish lab results as Parquet and CSV, and return round-trip counts per format and year."""
    out = Artifacts(spark, output_dir)
    samples = read_samples(spark, data_dir)
    exports = [
        partial(out.publish, f"lab_samples_{name}", samples, file_format=name)
        for name in EXPORT_FORMATS
    ]
    published = dict(zip(EXPORT_FORMATS, run_concurrently(spark, *exports)))
    combined = ops.stack_series(published, "file_format")
    string_columns = [name for name, dtype in samples.dtypes if dtype == "string"]
    char_count = sum(
        F.coalesce(F.length(name).cast("long"), F.lit(0)) for name in string_columns
    )
    year = F.coalesce(F.year(fn.parse_time(F.col("fecha"))), F.lit(0)).alias("a_o")
    return combined.groupBy("file_format", year).agg(
        F.count("*").alias("row_count"),
        ops.null_cells(samples).alias("null_values"),
        F.sum(char_count).alias("text_chars"),
    )
