"""Load, upsert and impute usable reservoir storage, and correlate it with the ocean index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.plans.context.ocean_index import INDEX, read_study_index
from basinframe.sinks import Artifacts, Revisions, revise_table
from basinframe.sources import read_csv_records, read_table

CODE = "codigoembalse"
VOLUME = "volumenutildiariomasa"

# Map each column to its header in the published CSV files.
CSV_HEADERS = {"fecha": "Fecha", CODE: "CodigoEmbalse", VOLUME: "VolumenUtilDiarioMasa"}

_KEY = [CODE, "fecha"]
_RECORD_KEY = ["archivo", "record_no"]
_REJECTS_TABLE = "rejected_reservoir_records"


def parse_volumes(reports: DataFrame) -> DataFrame:
    """Cast the date and volume columns of reservoir reports; unparseable values become null."""
    typed_df = ops.coerce_types(reports, numbers=[VOLUME], times=["fecha"])
    return typed_df.withColumn("fecha", F.col("fecha").cast("date"))


def read_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reservoir reports and parse their dates and volumes."""
    return parse_volumes(read_table(spark, data_dir, "reservoir_volumes"))


def monthly_volumes(volumes: DataFrame) -> DataFrame:
    """Compute the mean volume per reservoir and month, omitting months with no data."""
    return ops.period_mean(
        ops.filter_present(volumes, [VOLUME]), "fecha", [VOLUME], [CODE]
    )


def basin_volumes(volumes: DataFrame, basins: DataFrame) -> DataFrame:
    """Compute the monthly mean of each basin's total storage."""
    return monthly_volumes(volumes).join(basins.select("cuenca", CODE), CODE).drop(CODE)


def _decode_csv_files(files: DataFrame) -> DataFrame:
    return read_csv_records(files, "contenido", CSV_HEADERS)


def parse_published_records(
    files: DataFrame, artifacts: Artifacts, rejects_table: str = _REJECTS_TABLE
) -> DataFrame:
    """Parse CSV files into typed records; quarantine rejected files and records in ``artifacts``."""
    return parse_volumes(
        artifacts.set_aside(rejects_table, _decode_csv_files(files), _RECORD_KEY)
    )


def reservoir_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the published CSV files of daily volumes into one typed table."""
    files = read_table(spark, data_dir, "reservoir_files").drop("recibido")
    return parse_published_records(files, Artifacts(spark, output_dir))


def reservoir_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new files into the daily table, keeping the latest record per reservoir and day."""
    revisions = Revisions(
        read_table(spark, data_dir, "reservoir_files"),
        identifiers=_RECORD_KEY,
        decode=_decode_csv_files,
        changes=lambda records: ops.filter_present(
            parse_volumes(records), [*_KEY, VOLUME]
        ),
        precedence={
            "recibido": "timestamp_ntz",
            "archivo": "string",
            "record_no": "int",
        },
        rejects=_REJECTS_TABLE,
    )
    artifacts = Artifacts(spark, output_dir)
    month_partition = fn.month_number(F.col("fecha"))
    daily_df = ops.period_mean(
        read_volumes(spark, data_dir), "fecha", [VOLUME], [CODE], grain="day"
    )
    merged_df = revise_table(
        artifacts, "reservoir_daily", daily_df, _KEY, month_partition, revisions
    )
    return merged_df.select(*_KEY, VOLUME, "archivo", "outcome")


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and volume range of each reservoir."""
    ranges = ops.value_range(read_volumes(spark, data_dir), ["fecha", VOLUME], [CODE])
    return ranges.toDF(CODE, "first_day", "last_day", "min_volume", "max_volume")


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each reservoir's volume over a daily calendar, backfilling leading nulls."""
    daily_df = ops.period_mean(
        read_volumes(spark, data_dir), "fecha", [VOLUME], [CODE], grain="day"
    )
    flagged_df = daily_df.withColumn("was_missing", F.col(VOLUME).isNull())
    filled_df = ops.fill_forward_backward(
        flagged_df, ops.Series([CODE], ["fecha"]), [VOLUME]
    )
    calendar_df = ops.complete_periods(
        filled_df, [CODE], "fecha", grain="day", carry=[VOLUME]
    )
    return calendar_df.fillna(True, ["was_missing"])


def impute_seasonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align reservoirs to one monthly calendar; impute with their seasonal, then overall, means."""
    has_volume = F.col(VOLUME).isNotNull()
    monthly_df = monthly_volumes(read_volumes(spark, data_dir))
    observed_df = monthly_df.withColumn("origin", F.lit("observed"))
    calendar_df = ops.complete_common_periods(observed_df, [CODE], "fecha")
    seasonal_df = ops.impute_seasonal_mean(
        calendar_df, "fecha", VOLUME, [CODE], bounded=True
    )
    origin = F.coalesce("origin", F.when(has_volume, "seasonal").otherwise("overall"))
    return ops.impute_mean(
        seasonal_df.withColumn("origin", origin), VOLUME, [CODE], bounded=True
    )


def macro_context_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each reservoir's monthly volume with the ocean index."""
    monthly_df = monthly_volumes(read_volumes(spark, data_dir))
    index_df = read_study_index(spark, data_dir)
    enriched_df = ops.enrich_monthly_mean(
        monthly_df, "fecha", index_df, "fecha", [INDEX]
    )
    return ops.correlate(enriched_df, VOLUME, INDEX, [CODE])
