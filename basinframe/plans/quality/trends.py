"""Water quality trends using the seasonal Kendall test (Hirsch, Slack and Smith, 1982)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe.plans.quality.samples import PARAMETER, read_samples

# Relative tolerance within which two values are treated as tied.
_TIE_TOLERANCE = 1e-9
_SERIES_KEYS = ["cuenca", PARAMETER]


def _pairwise_slopes(points: Column) -> Column:
    """Return all pairwise slopes per year for one calendar month's points, given in year order."""

    def compute_slope(earlier: Column, later: Column) -> Column:
        delta = later["value"] - earlier["value"]
        is_tie = F.abs(delta) <= _TIE_TOLERANCE * F.greatest(
            F.abs(earlier["value"]), F.abs(later["value"])
        )
        return F.when(is_tie, 0.0).otherwise(delta / (later["year"] - earlier["year"]))

    def compute_slopes_to(later: Column, index: Column) -> Column:
        return F.transform(
            F.slice(points, 1, index), lambda earlier: compute_slope(earlier, later)
        )

    return F.flatten(F.transform(points, compute_slopes_to))


def quality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median (Sen's) slope and Kendall's tau for each basin and lab parameter.

    Only values of the same calendar month are compared, so seasonality is not mistaken for a trend.
    Results are aggregated by month first, so the date range bounds the size of the slopes array.
    """
    samples = read_samples(spark, data_dir)
    typed_df = ops.coerce_types(samples, measurements=["resultado"], times=["fecha"])
    monthly_df = ops.monthly_mean_of_means(typed_df, "fecha", "resultado", _SERIES_KEYS)
    point = F.struct(F.year("fecha").alias("year"), F.col("resultado").alias("value"))
    by_season = monthly_df.repartition(*_SERIES_KEYS).groupBy(
        *_SERIES_KEYS, F.month("fecha")
    )
    series_df = (
        by_season.agg(F.sort_array(F.collect_list(point)).alias("years"))
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.sum(F.size("years")).alias("month_count"),
            F.sort_array(
                F.flatten(F.collect_list(_pairwise_slopes(F.col("years"))))
            ).alias("slopes"),
        )
    )
    pair_count = F.size("slopes")
    low, high = (
        F.get("slopes", F.shiftright(n, 1)) for n in (pair_count - 1, pair_count)
    )
    kendall_s = F.aggregate(
        "slopes", F.lit(0.0), lambda acc, slope: acc + F.signum(slope)
    )
    return series_df.select(
        *_SERIES_KEYS,
        "month_count",
        pair_count.cast("long").alias("pair_count"),
        ((low + high) / 2).alias("slope_per_year"),
        F.try_divide(kendall_s, pair_count).alias("tau"),
    )
