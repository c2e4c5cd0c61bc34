"""Backfill the basins' monthly records from a landing folder of workbooks and CSV files.

Workbooks are matched at any depth as ``clima/cuenca=<basin>/*.xlsx`` or
``nivel/cuenca=<basin>/*.xlsx``, with special characters in the basin name percent-encoded as in
any partition directory. Every ``*.csv`` under the folder is read as a reservoir volume report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.plans.climate.ingest import SHEET_SCHEMA as CLIMATE_SHEET
from basinframe.plans.climate.panel import RAIN, clean_panel, nullify_negative_rain
from basinframe.plans.context.reservoirs import (
    basin_volumes,
    parse_published_records,
    read_volumes,
)
from basinframe.plans.forecast.history import VARIABLES, read_rain
from basinframe.plans.hydrology.monthly import SHEET_SCHEMA as LEVEL_SHEET
from basinframe.plans.hydrology.monthly import aggregate_basin_levels
from basinframe.plans.hydrology.readings import LEVEL, TIME, read_levels
from basinframe.runtime import run_concurrently
from basinframe.sinks import Artifacts
from basinframe.sources import (
    as_text_files,
    read_files_by_suffix,
    read_table,
    read_workbooks,
)

_WORKBOOK_PATH_PATTERN = "/(clima|nivel)/cuenca=([^/]*)/[^/]+$"


def _read_workbook_rows(out: Artifacts, files: DataFrame) -> DataFrame:
    """Read workbook rows with ``tipo`` and ``cuenca`` from the path, opening each file once."""
    workbook_type, basin = (
        F.regexp_extract("archivo", _WORKBOOK_PATH_PATTERN, group) for group in (1, 2)
    )
    decoded_basin = F.try_url_decode(F.replace(basin, F.lit("+"), F.lit("%2B")))
    path_columns = {
        "tipo": workbook_type,
        "cuenca": F.coalesce(decoded_basin, basin),
        "problem": F.coalesce(
            "problem", F.when(workbook_type == "", "not in a basin's folder")
        ),
    }
    rows = read_workbooks(files, "contenido", CLIMATE_SHEET | LEVEL_SHEET).withColumns(
        path_columns
    )
    return out.set_aside("unreadable_landed_workbooks", rows, ["archivo", "sheet_row"])


def landing_folder_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str,
    basins: DataFrame | None = None,
    max_level: float | None = None,
) -> DataFrame:
    """Publish each basin's monthly rain, level and storage, backfilling table gaps from files.

    ``basins`` defaults to the raw table and ``max_level`` to the study's threshold. ``origin``
    records each value's source. Unreadable files are listed, and nothing is interpolated.
    """
    out = Artifacts(spark, output_dir)
    basins = read_table(spark, data_dir, "basins") if basins is None else basins
    max_level = study.of(spark).max_level if max_level is None else max_level
    workbooks, csv_files = read_files_by_suffix(spark, landing_dir, [".xlsx", ".csv"])
    sheets, volume_reports, table_levels = run_concurrently(
        spark,
        lambda: _read_workbook_rows(out, workbooks),
        lambda: parse_published_records(
            as_text_files(csv_files), out, "rejected_landed_records"
        ),
        lambda: aggregate_basin_levels(read_levels(spark, data_dir), basins, max_level),
    )
    rain = nullify_negative_rain(clean_panel(sheets.filter(F.col("tipo") == "clima")))
    levels = ops.filter_max_threshold(
        sheets.filter(F.col("tipo") == "nivel"), LEVEL, max_level
    )
    table_volumes = basin_volumes(read_volumes(spark, data_dir), basins)
    sources = {
        "table": [read_rain(spark, data_dir), table_levels, table_volumes],
        "file": [
            ops.period_mean(rain, "fecha", [RAIN], ["cuenca"]),
            ops.period_mean(
                levels.withColumnRenamed(TIME, "fecha"), "fecha", [LEVEL], ["cuenca"]
            ),
            basin_volumes(volume_reports, basins),
        ],
    }
    values = ops.union_all(
        months.select(
            "cuenca",
            "fecha",
            *fn.named({"variable_name": F.lit(name), origin: F.col(column)}),
        )
        for origin, layers in sources.items()
        for (name, column), months in zip(VARIABLES.items(), layers)
    )
    grouped = values.groupBy("cuenca", "fecha", "variable_name")
    aggregates = {
        "valor": F.coalesce(F.max("table"), F.max("file")),
        "origin": F.when(F.count("table") > 0, "table").otherwise("file"),
    }
    merged = ops.filter_present(grouped.agg(*fn.named(aggregates)), ["valor"])
    return out.publish(
        "basin_monthly_record", merged.join(basins, "cuenca", "left_semi")
    )
