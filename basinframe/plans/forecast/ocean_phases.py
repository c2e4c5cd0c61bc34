"""Analyse basin response to El Niño and La Niña."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.plans.context.ocean_index import INDEX, read_study_index
from basinframe.plans.forecast.history import VARIABLES, read_history
from basinframe.sources import read_table

# An episode needs this many consecutive months with a three-month mean anomaly at or beyond the threshold.
MIN_EPISODE_MONTHS = 5
EPISODE_ANOMALY_THRESHOLD = 0.5


def classify_ocean_phases(index_df: DataFrame) -> DataFrame:
    """Assign an ``ocean_phase`` to each month with index data; one row per month fits in one task."""
    monthly_df = ops.period_mean(index_df, "fecha", [INDEX])
    month_number = fn.month_number(F.col("fecha"))
    month_window = Window.orderBy(month_number)
    rolling_mean = F.round(F.avg("anomaly").over(month_window.rangeBetween(-1, 1)), 9)
    candidate_phase = F.when(rolling_mean >= EPISODE_ANOMALY_THRESHOLD, "nino").when(
        rolling_mean <= -EPISODE_ANOMALY_THRESHOLD, "nina"
    )
    candidate_df = ops.seasonal_anomalies(
        monthly_df, "fecha", INDEX, bounded=True
    ).withColumn("lean", candidate_phase)
    run_id = month_number - F.row_number().over(
        Window.partitionBy("lean").orderBy("fecha")
    )
    meets_min_duration = (
        F.count("*").over(Window.partitionBy("lean", "run")) >= MIN_EPISODE_MONTHS
    )
    phase = F.coalesce(F.when(meets_min_duration, F.col("lean")), F.lit("neutral"))
    return candidate_df.withColumn("run", run_id).select(
        "fecha", phase.alias("ocean_phase")
    )


def ocean_phase_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean seasonal anomalies of rainfall, level and storage per basin and ocean phase."""
    basins = read_table(spark, data_dir, "basins")
    history = read_history(spark, data_dir, *VARIABLES.values()).join(
        basins, "cuenca", "left_semi"
    )
    seasonal_window = Window.partitionBy("cuenca", F.month("fecha"))
    anomaly_cols = {
        name: F.col(column) - F.avg(column).over(seasonal_window)
        for name, column in VARIABLES.items()
    }
    anomaly_df = history.select("cuenca", "fecha", *fn.named(anomaly_cols))
    with_phase_df = anomaly_df.join(
        F.broadcast(classify_ocean_phases(read_study_index(spark, data_dir))), "fecha"
    )
    long_df = ops.melt(
        with_phase_df,
        ["cuenca", "ocean_phase"],
        list(VARIABLES),
        "variable_name",
        "anomaly",
    )
    return (
        ops.filter_present(long_df, ["anomaly"])
        .groupBy("cuenca", "variable_name", "ocean_phase")
        .agg(F.count("*").alias("month_count"), F.avg("anomaly").alias("mean_anomaly"))
    )
