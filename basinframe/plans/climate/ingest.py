"""Load climate data from API responses and archived workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.plans.climate.panel import MEASURES, NODE_KEY, clean_panel, read_panel
from basinframe.sinks import Artifacts, Revisions, revise_table
from basinframe.sources import (
    SheetColumn,
    flatten_parameter_json,
    read_table,
    read_workbooks,
)

# Map each column to its source name in the climate API and the workbooks.
SERVICE_PARAMETERS = {
    "precipitacion_mm": "PRECTOTCORR",
    "temp_max_c": "T2M_MAX",
    "temp_min_c": "T2M_MIN",
}
SHEET_SCHEMA = {
    "ano_mes": SheetColumn("Año_Mes"),
    "precipitacion_mm": SheetColumn("Precipitacion_mm"),
    "temp_max_c": SheetColumn("Temp_Max_C"),
    "temp_min_c": SheetColumn("Temp_Min_C"),
}

_KEY = [*NODE_KEY, "ano_mes"]
_REQUEST_KEY = ["solicitud_id", *NODE_KEY]
_NODE_PARTITIONS = 64


def _decode_responses(responses: DataFrame) -> DataFrame:
    return flatten_parameter_json(responses, SERVICE_PARAMETERS)


def _filter_valid_months(periods: DataFrame) -> DataFrame:
    period = F.col("period")
    year_month = F.when(period.rlike(r"\A[0-9]{6}\z"), period.try_cast("long"))
    monthly_df = periods.select(
        *_REQUEST_KEY, year_month.alias("ano_mes"), *MEASURES, "recibido"
    )
    return monthly_df.filter(fn.has_valid_month(F.col("ano_mes")))


def climate_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly records from raw climate responses, quarantining failed requests."""
    artifacts = Artifacts(spark, output_dir)
    decoded_df = _decode_responses(read_table(spark, data_dir, "climate_payloads"))
    monthly_df = _filter_valid_months(
        artifacts.set_aside("unusable_climate_requests", decoded_df, _REQUEST_KEY)
    )
    return artifacts.publish("climate_ingest", monthly_df.drop("recibido"))


def climate_refresh_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new responses into the node table, keeping the latest request per node and month."""
    revisions = Revisions(
        read_table(spark, data_dir, "climate_payloads"),
        identifiers=_REQUEST_KEY,
        decode=_decode_responses,
        changes=_filter_valid_months,
        precedence={"recibido": "timestamp_ntz", "solicitud_id": "long"},
        rejects="unusable_climate_requests",
    )
    # Partition by node rather than time, since each request covers many years of one node.
    partition = F.pmod(F.xxhash64(*NODE_KEY), F.lit(_NODE_PARTITIONS))
    artifacts = Artifacts(spark, output_dir)
    panel = read_panel(spark, data_dir).drop("fecha")
    merged_df = revise_table(
        artifacts, "node_climate", panel, _KEY, partition, revisions
    )
    return merged_df.select(*_KEY, *MEASURES, "solicitud_id", "outcome")


def climate_workbook_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the per-node climate workbooks into one monthly panel and audit each file."""
    artifacts = Artifacts(spark, output_dir)
    files = (
        read_table(spark, data_dir, "workbooks")
        .filter(F.col("tipo") == "clima")
        .drop("tipo")
    )
    sheets = read_workbooks(files, "contenido", SHEET_SCHEMA)
    cleaned_df = clean_panel(
        artifacts.set_aside("unreadable_climate_workbooks", sheets, ["archivo"])
    )
    panel = cleaned_df.withColumn("ano_mes", F.col("ano_mes").cast("long"))
    audit_df = ops.audit_table(panel.select("archivo", *SHEET_SCHEMA), ["archivo"])
    artifacts.write("climate_workbook_audit", audit_df.drop("column_count"))
    return panel.select("archivo", "sheet_name", "sheet_row", *_KEY, "fecha", *MEASURES)
