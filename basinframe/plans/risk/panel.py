"""Yearly drinking-water risk per municipality, enriched with tap-water chemistry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.sinks import Artifacts
from basinframe.sources import read_table

MUNICIPALITY = "municipiocodigo"
YEAR = "a_o"
RISK = "irca"
RISK_CLASS = "nivel_de_riesgo"
CHEMISTRY_COLUMNS = ["ph", "cloro_residual"]

# Sentinel municipality name that marks a regional total row.
REGIONAL_TOTAL = "#TODOS"

_RISK_INDEX_COLUMNS = [RISK, "ircaurbano", "ircarural"]
_SAMPLE_DATE = "fecha_de_toma_de_muestra"


def read_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the national risk table, replacing NaN and infinite risk indices with null."""
    finite_indices = {name: fn.finite(F.col(name)) for name in _RISK_INDEX_COLUMNS}
    return read_table(spark, data_dir, "water_risk").withColumns(finite_indices)


def municipal_rows(risk_df: DataFrame) -> DataFrame:
    """Keep rows that have a municipality code and year, excluding regional totals."""
    valid_df = ops.filter_present(risk_df, [MUNICIPALITY, YEAR])
    return valid_df.filter(~F.col("municipio").eqNullSafe(REGIONAL_TOTAL))


def yearly_risk(risk_df: DataFrame) -> DataFrame:
    """Average the risk index per municipality and year, dropping rows where it is missing."""
    valid_df = ops.filter_present(municipal_rows(risk_df), [RISK])
    return valid_df.groupBy(MUNICIPALITY, YEAR).agg(F.avg(RISK).alias(RISK))


def with_chemistry(
    df: DataFrame, tap_samples: DataFrame, year_col: str = YEAR
) -> DataFrame:
    """Add yearly mean pH and chlorine, joined on year only as tap samples have no location."""
    typed_samples = ops.coerce_types(tap_samples, times=[_SAMPLE_DATE])
    return ops.enrich_yearly_mean(
        df, year_col, typed_samples, _SAMPLE_DATE, CHEMISTRY_COLUMNS
    )


def _count_rows_per_place(name_col: Column, municipalities: tuple[str, ...]) -> Column:
    return F.struct(
        *[F.count_if(name_col == name).alias(name) for name in municipalities]
    )


def risk_fusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full risk table enriched with yearly tap-water pH and chlorine."""
    artifacts = Artifacts(spark, output_dir)
    risk_df = read_risk(spark, data_dir)
    enriched_df = with_chemistry(risk_df, read_table(spark, data_dir, "tap_samples"))
    input_count = risk_df.count()
    row_counts = {"rows_before": F.lit(input_count), "rows_after": F.count("*")}
    row_count_rule = ops.Rule.equals("rows_kept", F.count("*"), input_count)
    return artifacts.publish(
        "risk_fusion", enriched_df, metrics=row_counts, rules=[row_count_rule]
    )


def risk_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and summarise the study municipalities' yearly risk, pH and chlorine."""
    artifacts = Artifacts(spark, output_dir)
    risk_df = read_risk(spark, data_dir)
    municipalities = study.of(spark).municipalities
    matched_df = ops.filter_values(risk_df, "municipio", municipalities, strip=True)
    normalized_name = fn.strip_space(F.col("municipio")).alias("municipio_norm")
    selected_df = matched_df.select(
        "municipio", normalized_name, YEAR, RISK, RISK_CLASS
    )
    panel_df = artifacts.publish(
        "risk_panel",
        with_chemistry(selected_df, read_table(spark, data_dir, "tap_samples")),
        metrics={
            "rows_per_municipality": _count_rows_per_place(
                F.col("municipio_norm"), municipalities
            )
        },
    )
    artifacts.report(
        "risk_panel_summary", ops.describe(panel_df, [RISK]).first().asDict()
    )
    return panel_df


def risk_directed_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rows that exactly match a study municipality's name, sorted by year."""
    municipalities = study.of(spark).municipalities
    matched_df = ops.filter_values(
        read_risk(spark, data_dir), "municipio", municipalities
    )
    selected_df = matched_df.select("municipio", YEAR, RISK, RISK_CLASS)
    dated_names = F.when(F.col(YEAR).isNotNull(), F.col("municipio"))
    return Artifacts(spark, output_dir).publish(
        "risk_directed_search",
        ops.sort_evenly(selected_df, [YEAR]),
        metrics={
            "dated_rows_per_municipality": _count_rows_per_place(
                dated_names, municipalities
            )
        },
    )


def risk_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk values per year for each study municipality spelling and flag missing years."""
    risk_df = ops.filter_present(read_risk(spark, data_dir), [YEAR])
    matched_df = ops.filter_contains(
        risk_df, "municipio", study.of(spark).municipality_words, fold=True
    )
    counts_df = matched_df.groupBy("municipio", YEAR).agg(
        F.count(RISK).alias("irca_values")
    )
    yearly_df = ops.complete_common_periods(
        counts_df, ["municipio"], YEAR, grain="year"
    )
    return yearly_df.withColumn("year_missing", F.isnull("irca_values")).fillna(
        0, ["irca_values"]
    )


def risk_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of overall, urban and rural risk and tap-water chemistry."""
    tap_samples = read_table(spark, data_dir, "tap_samples")
    enriched_df = with_chemistry(
        municipal_rows(read_risk(spark, data_dir)), tap_samples
    )
    return ops.correlation_matrix(
        enriched_df, [*_RISK_INDEX_COLUMNS, *CHEMISTRY_COLUMNS]
    )


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years missing from the national risk table for each municipality."""
    return ops.missing_periods(
        municipal_rows(read_risk(spark, data_dir)), [MUNICIPALITY], YEAR
    )


def risk_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of risk, pH and chlorine per municipality, labelled with the next risk."""
    tap_samples = read_table(spark, data_dir, "tap_samples")
    yearly_df = with_chemistry(yearly_risk(read_risk(spark, data_dir)), tap_samples)
    features = F.array(RISK, *CHEMISTRY_COLUMNS)
    windows = ops.sliding_windows(
        yearly_df, [MUNICIPALITY], YEAR, features, RISK, study.LOOK_BACK
    )
    return windows.select(MUNICIPALITY, YEAR, "features", "label")
