"""Data quality checks and summary statistics for the climate data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.plans.climate import panel
from basinframe.sources import read_table

# Plausible air temperature range in degrees Celsius; nothing outside it has ever been recorded.
COLDEST, HOTTEST = -90.0, 60.0


def climate_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of rainfall and temperatures per node."""
    return ops.describe(
        panel.read_panel(spark, data_dir), panel.MEASURES, panel.NODE_KEY, bounded=True
    )


def climate_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid periods, missing values and physically impossible values per node."""
    valid_period = fn.is_year_month(F.col("ano_mes"))
    rain, tmax, tmin = values = [fn.finite(F.col(name)) for name in panel.MEASURES]
    out_of_range = [
        rain < 0,
        ~tmax.between(COLDEST, HOTTEST),
        ~tmin.between(COLDEST, HOTTEST),
    ]
    violations = {
        "null_values": sum(
            F.count_if(valid_period & value.isNull()) for value in values
        ),
        "out_of_range": sum(
            F.count_if(valid_period & condition) for condition in out_of_range
        ),
        "inverted_rows": F.count_if(valid_period & (tmin > tmax)),
    }
    counts = {
        "invalid_periods": F.count_if(~valid_period),
        "valid_rows": F.count_if(valid_period),
        **violations,
    }
    audit = (
        read_table(spark, data_dir, "node_climate")
        .groupBy(*panel.NODE_KEY)
        .agg(*fn.named(counts))
    )
    return audit.withColumn(
        "passed", (F.col("valid_rows") > 0) & (sum(fn.columns(violations)) == 0)
    )


def audit_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each basin's two climate matrices for shape, nulls and values outside [0, 1]."""
    panel_df = panel.read_panel(spark, data_dir)
    matrices = {
        "climate_master": (panel.build_master(panel_df), panel.MASTER_FEATURES),
        "climate_features": (panel.build_features(panel_df), panel.FEATURES),
    }
    audits = {
        name: ops.audit_feature_matrix(matrix, features, ["cuenca"])
        for name, (matrix, features) in matrices.items()
    }
    return ops.stack_series(audits, "artifact").select(
        "cuenca",
        "artifact",
        "row_count",
        "feature_columns",
        "null_values",
        "outside_0_1_range",
    )
