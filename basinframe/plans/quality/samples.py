"""Read and clean laboratory results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.runtime import run_concurrently, materialize
from basinframe.sinks import Artifacts
from basinframe.sources import read_json_records, read_table

PARAMETER = "propiedad_observada"

# Regex matching each field's JSON key, to handle schema drift in the lab service.
PAGE_FIELDS = {
    "fecha": "fecha",
    "corriente": "corriente",
    "municipio": "municipio",
    PARAMETER: "obse|para",
    "resultado": "^resultado$",
}
# The history table adds two fields that are optional in the sources.
HISTORY_FIELDS = {
    "fecha": "fecha",
    "cuenca": "cuenca",
    **PAGE_FIELDS,
    "unidad": "unidad",
}


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lab results."""
    return read_table(spark, data_dir, "lab_samples")


def filter_study_river(samples: DataFrame) -> DataFrame:
    """Keep results whose watercourse contains the study river's name.

    Matching is case-insensitive, but accented spellings do not match.
    """
    return ops.filter_contains(samples, "corriente", [study.of(samples).river])


def parse_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lab results as numbers, handling detection-limit signs and decimal commas."""
    value = fn.parse_measurement(F.col("resultado")).alias("valor")
    return read_samples(spark, data_dir).select(
        "codigo_muestra", PARAMETER, "resultado", value
    )


def keep_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw results for each basin's ten most sampled parameters."""
    basin_samples = ops.filter_present(read_samples(spark, data_dir), ["cuenca"])
    return ops.keep_top_categories(
        basin_samples, PARAMETER, study.TOP_PARAMETERS, ["cuenca"]
    )


def lab_page_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the study river's records from landed JSON pages, quarantining invalid pages."""
    out = Artifacts(spark, output_dir)
    pages = read_table(spark, data_dir, "lab_pages").drop("recibido")
    parsed = read_json_records(pages, PAGE_FIELDS)
    records = filter_study_river(
        out.set_aside("unusable_lab_pages", parsed, ["pagina_id"])
    )
    distinct_values = ops.distinct_values(records, ["municipio", PARAMETER])
    extract, _ = run_concurrently(
        spark,
        lambda: out.publish("lab_page_extract", records),
        lambda: out.write("lab_page_values", distinct_values),
    )
    return extract


def conform_lab_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the lab table and all landed pages to one schema and publish their union.

    Pages are deduplicated. Duplicate and invalid pages are quarantined with the rejection reason.
    """
    out = Artifacts(spark, output_dir)
    optional_fields = HISTORY_FIELDS.keys() - PAGE_FIELDS.keys()
    raw_samples = read_table(spark, data_dir, "lab_samples", as_stored=True)
    fields = {"codigo_muestra": "^codigo_muestra$", **HISTORY_FIELDS}
    samples = ops.conform_columns(raw_samples, fields, optional_fields)

    pages = read_table(spark, data_dir, "lab_pages").drop("recibido")
    parsed = read_json_records(
        _mark_duplicate_pages(pages), HISTORY_FIELDS, optional_fields
    )
    duplicate_reason = F.concat(
        F.lit("repeats page "), F.col("original").cast("string")
    )
    filtered = parsed.filter(
        duplicate_reason.isNull() | (F.coalesce("record_no", F.lit(1)) == 1)
    )
    flagged = filtered.withColumn("problem", F.coalesce("problem", duplicate_reason))
    records = out.set_aside("unusable_history_pages", flagged, ["pagina_id"])
    combined = ops.union_all([samples, records])
    history = combined.select(
        "codigo_muestra", "pagina_id", "record_no", *HISTORY_FIELDS
    )
    with_year = ops.coerce_types(history, times=["fecha"]).withColumn(
        "a_o", F.year("fecha")
    )
    rebalanced = with_year.hint("rebalance", "a_o")
    return out.publish("lab_history", rebalanced, partition_by=["a_o"]).drop("a_o")


def _mark_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Tag duplicate pages with the original page's ID, shuffling hashes rather than payloads."""
    digest = F.sha2("payload", 256).alias("digest")
    digests = materialize(
        pages.filter(F.col("http_code") == 200).select("pagina_id", digest)
    )
    with_original = ops.with_group_stats(
        digests, ["digest"], {"original": F.min("pagina_id")}
    )
    duplicates = with_original.filter(F.col("original") < F.col("pagina_id")).drop(
        "digest"
    )
    return ops.Lookup(duplicates).join(pages, ["pagina_id"], bounded=True)
