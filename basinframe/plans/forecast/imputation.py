"""Model-based alternatives to seasonal mean imputation for reservoir volumes and river levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.plans.climate.panel import RAIN
from basinframe.plans.context.reservoirs import VOLUME
from basinframe.plans.forecast.history import read_history
from basinframe.plans.hydrology.readings import LEVEL

NEIGHBOURS = 5
IMPUTATION_ITERATIONS = 10
# Minimum number of months with both level and volume needed to model their relationship.
MIN_OVERLAP_MONTHS = 12

_RECENT_RAIN = [RAIN, "rain_before"]


def _months_with_recent_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_history(spark, data_dir, RAIN, VOLUME)
    lagged_df = ops.add_previous_period(
        history, ["cuenca"], "fecha", {"rain_before": RAIN}
    )
    return ops.filter_present(lagged_df, _RECENT_RAIN)


def knn_impute_reservoirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly volumes using k-nearest neighbours on current and lagged rainfall."""
    monthly_df = _months_with_recent_rain(spark, data_dir).withColumn(
        "imputed", F.isnull(VOLUME)
    )
    imputed_df = ops.impute_nearest(
        monthly_df, ["cuenca"], "fecha", VOLUME, _RECENT_RAIN, NEIGHBOURS
    )
    return ops.filter_present(imputed_df, [VOLUME]).select(
        "cuenca", "fecha", VOLUME, "imputed"
    )


def imputation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four storage imputation methods per basin with leave-one-year-out validation.

    ``months`` counts the held-out months a method could impute, and ``rmse`` is its error on them.
    """
    volume, year = F.col(VOLUME), F.year("fecha")
    methods = ["overall_mean", "seasonal_mean", "linear", "nearest_rain"]
    fold_keys = ["cuenca", "year"]
    observed_years = {"year": F.collect_set(F.when(volume.isNotNull(), year))}
    monthly_df = _months_with_recent_rain(spark, data_dir)
    imputed_df = (
        ops.with_group_stats(monthly_df, ["cuenca"], observed_years, bounded=True)
        .withColumn("year", F.explode("year"))
        .withColumns(dict.fromkeys(methods, F.when(year != F.col("year"), volume)))
        .transform(ops.impute_mean, "overall_mean", fold_keys, bounded=True)
        .transform(
            ops.impute_seasonal_mean, "fecha", "seasonal_mean", fold_keys, bounded=True
        )
        .transform(ops.interpolate_linear, ops.Series(fold_keys, ["fecha"]), ["linear"])
        .transform(
            ops.impute_nearest,
            fold_keys,
            "fecha",
            "nearest_rain",
            _RECENT_RAIN,
            NEIGHBOURS,
        )
    )
    holdout_df = imputed_df.filter((year == F.col("year")) & volume.isNotNull())
    estimates = ops.melt(holdout_df, ["cuenca", VOLUME], methods, "method", "estimate")
    return estimates.groupBy("cuenca", "method").agg(
        F.count("estimate").alias("months"),
        fn.rmse(volume, F.col("estimate")).alias("rmse"),
    )


def chained_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each basin's level and volume by predicting each from the other and from rainfall."""
    monthly_df = ops.filter_present(
        read_history(spark, data_dir, RAIN, LEVEL, VOLUME), [RAIN]
    )
    overlap_aggs = {"joint_months": F.count(F.col(LEVEL) + F.col(VOLUME))}
    eligible_df = (
        ops.with_group_stats(monthly_df, ["cuenca"], overlap_aggs, bounded=True)
        .filter(F.col("joint_months") >= MIN_OVERLAP_MONTHS)
        .withColumn("level_imputed", F.col(LEVEL).isNull())
        .withColumn("volume_imputed", F.col(VOLUME).isNull())
    )
    imputed_df = ops.impute_chained(
        eligible_df, ["cuenca"], "fecha", [LEVEL, VOLUME], [RAIN], IMPUTATION_ITERATIONS
    )
    return imputed_df.select(
        "cuenca", "fecha", LEVEL, VOLUME, "level_imputed", "volume_imputed"
    )
