"""Forecast each municipality's drinking-water risk for the coming year."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe import study
from basinframe.models import fit_classifier
from basinframe.plans.forecast.evaluation import (
    fit_predict_regression,
    round_prediction,
    validation_errors,
)
from basinframe.plans.risk.panel import (
    CHEMISTRY_COLUMNS,
    MUNICIPALITY,
    RISK,
    RISK_CLASS,
    YEAR,
    municipal_rows,
    read_risk,
    with_chemistry,
    yearly_risk,
)
from basinframe.runtime import materialize_with_metrics
from basinframe.sinks import Artifacts
from basinframe.sources import read_table

MIN_TRAINING_YEARS = 5
LOWEST_RISK, HIGHEST_RISK = 0.0, 100.0

_YEARLY_SERIES = ops.Series([MUNICIPALITY], [YEAR])


def _is_training() -> Column:
    return F.col(YEAR) < study.RISK_VALIDATION_START


def _clip_risk(risk: Column) -> Column:
    too_low = risk < LOWEST_RISK
    too_high = risk > HIGHEST_RISK
    return F.when(too_low, LOWEST_RISK).when(too_high, HIGHEST_RISK).otherwise(risk)


def _build_history_features(value: Column) -> dict[str, Column]:
    """Return a municipality's last value, rolling mean and expanding mean over prior years only."""
    history_window = _YEARLY_SERIES.window.rowsBetween(Window.unboundedPreceding, -1)
    last_value = F.last(value, ignorenulls=True).over(history_window)
    return {
        "last_risk": last_value,
        "recent_risk": F.coalesce(
            F.avg(value).over(_YEARLY_SERIES.window.rowsBetween(-3, -1)), last_value
        ),
        "usual_risk": F.avg(value).over(history_window),
    }


def build_risk_samples(risk: DataFrame, tap_samples: DataFrame) -> DataFrame:
    """Build one sample per municipality and year with risk, history and prior-year chemistry."""
    training_risk = F.when(_is_training(), F.col(RISK))
    training_stats = {
        "baseline": F.avg(training_risk),
        "training_years": F.count(training_risk),
    }
    years = yearly_risk(risk).withColumns(_build_history_features(F.col(RISK)))
    years = ops.with_group_stats(years, [MUNICIPALITY], training_stats, bounded=True)
    years = ops.filter_present(years, ["usual_risk"]).withColumn(
        "year_before", F.col(YEAR) - 1
    )
    return with_chemistry(years, tap_samples, "year_before")


def risk_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress yearly risk on its history and prior-year tap chemistry; evaluate on later years."""
    out = Artifacts(spark, output_dir)
    samples, chemistry_means = materialize_with_metrics(
        build_risk_samples(
            read_risk(spark, data_dir), read_table(spark, data_dir, "tap_samples")
        ),
        {
            name: F.avg(F.when(_is_training(), F.col(name)))
            for name in CHEMISTRY_COLUMNS
        },
    )
    out.report("risk_model_typical_chemistry", chemistry_means)

    mean_risk = F.col("usual_risk")
    features = {
        f"{name}_departure": F.col(name) - mean_risk
        for name in ("last_risk", "recent_risk")
    }
    # Chemistry has one value per year, so there are very few observations to fit on. Bounding it
    # to (-1, 1) stops an outlier year from outweighing the ridge penalty.
    for name in CHEMISTRY_COLUMNS:
        features[f"{name}_departure"] = F.coalesce(
            F.tanh(F.col(name) - chemistry_means[name]), F.lit(0.0)
        )
    samples = samples.withColumns({**features, "departure": F.col(RISK) - mean_risk})
    training = samples.filter(_is_training())
    validation = samples.filter(
        ~_is_training() & (F.col("training_years") >= MIN_TRAINING_YEARS)
    )
    scored = fit_predict_regression(
        out, "risk_model", training, validation, list(features), "departure", ridge=10.0
    )

    predicted = round_prediction(_clip_risk(mean_risk + F.col("prediction")))
    forecast = scored.select(
        MUNICIPALITY, YEAR, F.col(RISK).alias("actual"), "baseline", predicted
    )
    return out.publish("risk_forecast", forecast, metrics=validation_errors())


def aggregate_yearly_classes(risk: DataFrame) -> DataFrame:
    """Return each municipality's most frequent class (``actual``) and mean risk index per year."""
    labelled = ops.filter_present(municipal_rows(risk), [RISK_CLASS])
    class_counts = ops.count_by(
        labelled, [MUNICIPALITY, YEAR, RISK_CLASS], {RISK: F.avg(RISK)}
    )
    modal_class = F.min(F.struct(-F.col("row_count"), RISK_CLASS))[RISK_CLASS]
    return class_counts.groupBy(MUNICIPALITY, YEAR).agg(
        modal_class.alias("actual"), F.avg(RISK).alias(RISK)
    )


def build_class_samples(risk: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return yearly classes with any prior-year ``last_class``, and the numeric feature names."""
    # Class thresholds grow roughly geometrically, so log-transform the risk index.
    features = _build_history_features(F.log1p(_clip_risk(F.col(RISK))))
    features["no_record"] = features["last_risk"].isNull().cast("double")
    years = (
        aggregate_yearly_classes(risk).withColumns(features).fillna(0.0, list(features))
    )
    lag_columns = {"last_class": "actual"}
    return ops.add_previous_period(
        years, [MUNICIPALITY], YEAR, lag_columns, grain="year"
    ), list(features)


def risk_level_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for a municipality's next-year risk class; evaluate on later years."""
    out = Artifacts(spark, output_dir)
    samples, features = build_class_samples(read_risk(spark, data_dir))
    samples, metrics = materialize_with_metrics(
        samples, {"training": F.count_if(_is_training())}
    )
    output_columns = [MUNICIPALITY, YEAR, "actual", "predicted"]
    if not metrics["training"]:
        return (
            samples.limit(0)
            .withColumn("predicted", F.col("actual"))
            .select(*output_columns)
        )

    model, fit_summary = fit_classifier(
        samples.filter(_is_training()), features, ["last_class"], "actual"
    )
    out.report("risk_class_fit", fit_summary._asdict())
    # A freshly fitted classifier may reference the SparkSession in its training summary, which
    # breaks task serialization. The reloaded model has no summary.
    out.save_model("risk_class_model", model)
    reloaded_model = PipelineModel.load(out.path("risk_class_model"))
    validation = samples.filter(~_is_training() & F.isnotnull("last_class"))
    scored = reloaded_model.transform(validation).select(*output_columns)

    correct_count = F.sum(
        F.when(F.col("actual") == F.col("predicted"), F.col("row_count")).otherwise(0)
    )
    out.write(
        "risk_class_confusion",
        scored.groupBy("actual", "predicted").agg(F.count("*").alias("row_count")),
        metrics={"accuracy": F.try_divide(correct_count, F.sum("row_count"))},
    )
    return scored
