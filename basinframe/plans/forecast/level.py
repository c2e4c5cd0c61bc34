"""Forecast next month's river level with one linear model for all basins.

Basins differ in depth and climate, so each is first standardised using statistics from its own
training months.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.plans.climate.panel import RAIN
from basinframe.plans.context.ocean_index import INDEX, read_study_index
from basinframe.plans.context.reservoirs import VOLUME
from basinframe.plans.forecast.evaluation import (
    fit_predict_regression,
    round_prediction,
    validation_errors,
)
from basinframe.plans.forecast.history import read_history
from basinframe.plans.hydrology.readings import LEVEL
from basinframe.runtime import run_concurrently, materialize, materialize_with_metrics
from basinframe.sinks import Artifacts

MIN_TRAINING_MONTHS = 24
MIN_OBSERVED_SAMPLES = 12

_BASIN_KEYS = ["cuenca"]
_RIDGE_REG_PARAM = 0.01


def _is_training() -> Column:
    return F.col("fecha") < F.lit(study.LEVEL_VALIDATION_START)


def _standardise_measures(history: DataFrame, measures: list[str]) -> DataFrame:
    """Standardise measures with per-basin training statistics, keeping the raw level as ``actual``.

    The statistics are retained as ``<measure>_mean`` and ``<measure>_sigma`` columns.
    """
    stats = {"training_months": F.count(F.when(_is_training(), F.col(LEVEL)))}
    output_cols = {"actual": F.col(LEVEL), "baseline": F.col(f"{LEVEL}_mean")}
    for name in measures:
        train_value = F.when(_is_training(), F.col(name))
        stats.update(
            {
                f"{name}_mean": F.avg(train_value),
                f"{name}_sigma": F.stddev_pop(train_value),
            }
        )
        output_cols[name] = fn.standard_score(
            *fn.columns([name, f"{name}_mean", f"{name}_sigma"])
        )
    return ops.with_group_stats(history, _BASIN_KEYS, stats, bounded=True).withColumns(
        output_cols
    )


def _prediction_in_metres() -> Column:
    return round_prediction(
        F.col("baseline") + F.col(f"{LEVEL}_sigma") * F.col("prediction")
    )


def build_level_samples(
    history: DataFrame, index_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return one sample per basin and month with an observed level, plus the feature names.

    Features are twelve monthly lags of level and rainfall, the previous month's ocean index, and
    the seasonal mean level for the current and previous month. Missing months are mean-imputed.
    """
    calendar_df = ops.complete_periods(history, _BASIN_KEYS, "fecha")
    enriched_df = ops.enrich_monthly_mean(
        calendar_df, "fecha", index_df, "fecha", [INDEX]
    )
    scaled_df = _standardise_measures(enriched_df, [LEVEL, RAIN, INDEX]).withColumn(
        "season", F.month("fecha")
    )
    seasonal_aggs = {"usual_level": F.avg(F.when(_is_training(), F.col(LEVEL)))}
    seasonal_df = ops.with_group_stats(
        scaled_df, [*_BASIN_KEYS, "season"], seasonal_aggs, bounded=True
    )

    basin_window = ops.Series(_BASIN_KEYS, ["fecha"]).window
    features = {
        "usual_now": F.col("usual_level"),
        "usual_before": F.lag("usual_level").over(basin_window),
        "index_before": F.lag(INDEX).over(basin_window),
    }
    for lag in range(1, study.LOOK_BACK + 1):
        features[f"level_{lag}"] = F.lag(F.coalesce(LEVEL, "usual_level"), lag).over(
            basin_window
        )
        features[f"rain_{lag}"] = F.lag(RAIN, lag).over(basin_window)
    samples = seasonal_df.withColumns(features).fillna(0.0, list(features))
    return ops.filter_present(samples, [LEVEL]), list(features)


def level_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each basin's monthly level from the prior year and evaluate on the validation set."""
    artifacts = Artifacts(spark, output_dir)
    history = read_history(spark, data_dir, LEVEL, RAIN)
    samples, features = build_level_samples(history, read_study_index(spark, data_dir))
    samples = materialize(
        samples.filter(F.col("training_months") >= MIN_TRAINING_MONTHS)
    )
    train_df = samples.filter(_is_training())
    validation_df = samples.filter(~_is_training())

    stat_cols = [name for name in samples.columns if name.endswith(("_mean", "_sigma"))]
    scaling_df = train_df.select(
        *_BASIN_KEYS, *stat_cols, "season", "usual_level"
    ).distinct()
    predictions, _ = run_concurrently(
        spark,
        lambda: fit_predict_regression(
            artifacts,
            "level_model",
            train_df,
            validation_df,
            features,
            LEVEL,
            ridge=_RIDGE_REG_PARAM,
        ),
        lambda: artifacts.write("level_model_scaling", scaling_df),
    )
    forecast_df = predictions.select(
        *_BASIN_KEYS, "fecha", "actual", "baseline", _prediction_in_metres()
    )
    return artifacts.publish("level_forecast", forecast_df, metrics=validation_errors())


def _build_sensitivity_samples(history: DataFrame) -> DataFrame:
    """Build one sample per observed level that has rainfall and a level for the previous month."""
    scaled_df = _standardise_measures(history, [LEVEL, RAIN, VOLUME])
    # Imputed values are fitted on, and used for, training months only. The standardised mean is 0.
    masked_df = scaled_df.withColumn("filled", F.when(_is_training(), F.col(VOLUME)))
    seasonal_df = ops.impute_seasonal_mean(
        masked_df, "fecha", "filled", _BASIN_KEYS, bounded=True
    )
    overall_mean = F.when(F.col(f"{VOLUME}_mean").isNotNull(), 0.0)
    imputed_df = seasonal_df.withColumn(
        "filled", F.coalesce(VOLUME, "filled", overall_mean)
    )
    lag_cols = {
        "last_level": LEVEL,
        "last_rain": RAIN,
        "last_volume": "filled",
        "observed": VOLUME,
    }
    lagged_df = ops.add_previous_period(imputed_df, _BASIN_KEYS, "fecha", lag_cols)
    samples = ops.filter_present(
        lagged_df, [LEVEL, "last_level", "last_rain", "last_volume"]
    )
    count_aggs = {
        "observed_samples": F.count(F.when(_is_training(), F.col("observed")))
    }
    return ops.with_group_stats(samples, _BASIN_KEYS, count_aggs, bounded=True)


def imputation_sensitivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare level forecasts trained with and without imputed reservoir history."""
    artifacts = Artifacts(spark, output_dir)
    is_observed = F.col("observed").isNotNull()
    variant_filters = {
        "observed": _is_training() & is_observed,
        "imputed": _is_training(),
    }
    samples, train_counts = materialize_with_metrics(
        _build_sensitivity_samples(read_history(spark, data_dir, LEVEL, RAIN, VOLUME)),
        {
            variant: F.count_if(condition)
            for variant, condition in variant_filters.items()
        },
    )
    has_enough_samples = F.col("observed_samples") >= MIN_OBSERVED_SAMPLES
    validation_df = samples.filter(~_is_training() & is_observed & has_enough_samples)

    def forecast_variant(variant: str) -> DataFrame:
        train_df = samples.filter(variant_filters[variant])
        features = ["last_level", "last_rain", "last_volume"]
        predictions = fit_predict_regression(
            artifacts,
            f"{variant}_model",
            train_df,
            validation_df,
            features,
            LEVEL,
            ridge=_RIDGE_REG_PARAM,
        )
        return predictions.select(
            *_BASIN_KEYS, "fecha", "actual", _prediction_in_metres()
        )

    def build_variant_metrics(variant: str) -> Column:
        variant_prediction = F.when(
            F.col("variant_name") == variant, F.col("predicted")
        )
        rmse = fn.rmse(F.col("actual"), variant_prediction).alias("validation_rmse")
        return F.struct(F.lit(train_counts[variant]).alias("training_samples"), rmse)

    forecasts = run_concurrently(
        spark, *[partial(forecast_variant, variant) for variant in variant_filters]
    )
    return artifacts.publish(
        "imputation_sensitivity",
        ops.stack_series(dict(zip(variant_filters, forecasts)), "variant_name"),
        metrics={
            variant: build_variant_metrics(variant) for variant in variant_filters
        },
    )
