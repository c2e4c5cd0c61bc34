"""Train one LSTM on all basins' leakage-free feature matrices and use it to forecast river levels.

The inputs are the variables of the causal matrix, as z-scores fitted on each basin's observed
training months, and a seasonal encoding of the target month. Z-scores do not depend on the matrix's
own scaling bounds, so the scaling is fitted and stored in original units. A saved model therefore
preprocesses new data exactly as it did its training data.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.models import Lstm, Schedule, TrainedLstm, train_lstm
from basinframe.plans.forecast.evaluation import round_prediction, validation_errors
from basinframe.plans.forecast.level import MIN_TRAINING_MONTHS
from basinframe.plans.hydrology.monthly import SCALED_LEVEL
from basinframe.plans.hydrology.readings import LEVEL
from basinframe.plans.master.causal import (
    causal_layers,
    build_causal_master,
    is_training,
)
from basinframe.plans.master.layers import Layers
from basinframe.plans.master.matrix import (
    BASIN_KEYS,
    COLUMNS,
    variable_name,
    with_lab_names,
)
from basinframe.runtime import run_concurrently, empty_table, materialize
from basinframe.sinks import Artifacts

log = logging.getLogger("basinframe")

HIDDEN_UNITS = 8
MAX_VARIABLES = 1000
SEASONAL_FEATURES = ["season_sine", "season_cosine"]

# Later values may lie far outside the training range, and must not saturate the network.
_MAX_ABS_Z_SCORE = 4.0
_MONTHLY_SERIES = ops.Series(BASIN_KEYS, ["fecha"])
_INPUT_COLUMNS = [name for name in COLUMNS if name != SCALED_LEVEL]
_LOSS_HISTORY_SCHEMA = (
    "epoch int, train_loss double, validation_loss double, persistence_loss double"
)
_OUTLOOK_SCHEMA = "cuenca string, fecha date, last_level double, predicted double"
_FORECAST_SCHEMA = """
    cuenca string, fecha date, actual double, baseline double, persistence double,
    predicted double"""


def build_monthly_features(layers: Layers) -> DataFrame:
    """Return one row per basin and matrix month with its feature array, ``cells``.

    ``actual`` is the observed level, if any, and ``persistence`` is the previous observed level.
    ``cells`` follows the matrix's column order, and ``lab_names`` names the basin's lab slots.
    """
    month = fn.month_start(F.col("fecha")).alias("fecha")
    observed = layers.level.filter(F.col("readings") > 0)
    actuals = observed.select(*BASIN_KEYS, month, F.col(LEVEL).alias("actual"))
    months = build_causal_master(layers).select(
        *BASIN_KEYS, "fecha", F.array(*_INPUT_COLUMNS).alias("cells")
    )
    history_window = _MONTHLY_SERIES.window.rowsBetween(Window.unboundedPreceding, -1)
    last_observed = F.last("actual", ignorenulls=True).over(history_window)
    labelled = months.join(actuals, [*BASIN_KEYS, "fecha"], "left")
    labelled = labelled.withColumn("persistence", last_observed)
    return materialize(with_lab_names(labelled, layers.parameters))


def _get_variable_names(months: DataFrame) -> DataFrame:
    """Return one row per basin with the variable ``names`` of its ``cells`` array."""
    names = F.array(*map(variable_name, _INPUT_COLUMNS)).alias("names")
    return months.select(*BASIN_KEYS, "lab_names").distinct().select(*BASIN_KEYS, names)


def fit_scaling(months: DataFrame) -> DataFrame:
    """Fit each variable's mean and standard deviation on its basin's observed training months."""
    observed = months.filter(is_training() & F.isnotnull("actual"))
    cells = observed.select(*BASIN_KEYS, F.posexplode("cells").alias("cell", "valor"))
    value = F.col("valor")
    statistics = {
        "centre": fn.mean(value),
        "spread": F.stddev_pop(value),
        "months": F.count(value),
    }
    fitted = cells.dropna().groupBy(*BASIN_KEYS, "cell").agg(*fn.named(statistics))
    name = F.get("names", F.col("cell")).alias("variable_name")
    scaling = fitted.join(_get_variable_names(months), BASIN_KEYS).select(
        *BASIN_KEYS, name, *statistics
    )
    return scaling.filter(F.isnotnull("variable_name"))


def basin_series(months: DataFrame, scaling: DataFrame, names: list[str]) -> DataFrame:
    """Build one ``train_lstm`` input row per basin in ``scaling``, with the level's ``scale``.

    Each month is a time step, and ``targets`` holds the following month for each step. Null or
    missing variables are imputed with their training mean.
    """
    cell_index = (F.array_position("names", F.col("variable_name")) - 1).cast("int")
    indexed_scaling = scaling.join(_get_variable_names(months), BASIN_KEYS).withColumn(
        "cell", cell_index
    )
    entry = F.struct("variable_name", "centre", "spread", "months", "cell")
    scales = indexed_scaling.groupBy(*BASIN_KEYS).agg(
        F.sort_array(F.collect_list(entry)).alias("scales"),
        F.max(F.when(F.col("variable_name") == LEVEL, entry)).alias("scale"),
    )
    target_fields = {
        name: F.lead(name).over(_MONTHLY_SERIES.window)
        for name in ("fecha", "actual", "persistence")
    }
    target_fields["fecha"] = F.coalesce(
        target_fields["fecha"], F.add_months("fecha", 1)
    )
    with_targets = months.withColumn("target", F.struct(*fn.named(target_fields)))

    def clipped_z_score(scale: Column) -> Column:
        score = F.coalesce(_z_score(F.get("cells", scale["cell"]), scale), F.lit(0.0))
        return F.least(
            F.greatest(score, F.lit(-_MAX_ABS_Z_SCORE)), F.lit(_MAX_ABS_Z_SCORE)
        )

    angle = F.month("target.fecha") * math.tau / 12
    values = F.concat(
        F.array(F.sin(angle), F.cos(angle)), F.transform("scales", clipped_z_score)
    )
    step = F.struct("fecha", values.cast("array<float>").alias("values"), "target")
    # Compute the z-scores first to keep cells and scales out of the collect and sort.
    steps = ops.compute_once(with_targets.join(scales, BASIN_KEYS), {"step": step})
    sorted_steps = F.sort_array(F.collect_list("step")).alias("months")
    sequences = steps.groupBy(*BASIN_KEYS).agg(sorted_steps).join(scales, BASIN_KEYS)

    def build_labels(training: bool) -> Column:
        def to_label(target: Column) -> Column:
            score = _z_score(target["actual"], F.col("scale")).cast("float")
            return F.when(is_training(target["fecha"]) == training, score)

        return F.transform("months.target", to_label)

    basin_features = F.concat(F.lit(SEASONAL_FEATURES), "scales.variable_name")
    input_indices = F.transform(
        basin_features, lambda name: F.array_position(F.lit(names), name) - 1
    )
    return sequences.select(
        *BASIN_KEYS,
        "scale",
        input_indices.alias("inputs"),
        F.col("months.values").alias("steps"),
        F.col("months.target").alias("targets"),
        build_labels(training=True).alias("train"),
        build_labels(training=False).alias("validation"),
    )


def _z_score(value: Column, scale: Column) -> Column:
    return fn.standard_score(value, scale["centre"], scale["spread"])


@dataclass(frozen=True)
class LevelNetwork:
    """A saved LSTM with its input feature names and per-basin scaling parameters."""

    model: TrainedLstm
    names: list[str]
    scaling: DataFrame

    @classmethod
    def load(cls, out: Artifacts) -> LevelNetwork:
        weights = out.read("lstm_weights")
        scaling = out.read("lstm_scaling")
        return cls(
            TrainedLstm.from_table(weights), weights.first().input_names, scaling
        )

    def series(self, months: DataFrame) -> DataFrame:
        """Build the ``basin_series`` of ``months`` with this model's scaling and feature names."""
        return basin_series(months, self.scaling, self.names)

    def forecast(self, series: DataFrame) -> DataFrame:
        """Return the ``predicted`` level in metres for the month after each step of ``series``."""
        scored = series.withColumn(
            "output", self.model.predict(F.col("inputs"), F.col("steps"))
        )
        exploded = scored.select(
            *BASIN_KEYS, "scale.*", F.inline(F.arrays_zip("targets", "output"))
        )
        predicted = round_prediction(
            F.col("centre") + F.col("spread") * F.col("output")
        )
        return exploded.select(
            *BASIN_KEYS,
            "targets.*",
            F.col("centre").alias("baseline"),
            "months",
            predicted,
        )


class TrainingResult(NamedTuple):
    """The published loss history and the materialized input series, reusable for forecasting."""

    history: DataFrame
    series: DataFrame


def train_and_store(
    months: DataFrame, out: Artifacts, schedule: Schedule
) -> TrainingResult | None:
    """Train and save the weights, scaling and loss history. Return None without training data."""
    spark = out.spark
    scaling = materialize(fit_scaling(months))
    variables = scaling.select("variable_name").distinct().take(MAX_VARIABLES + 1)
    if len(variables) > MAX_VARIABLES:
        raise ValueError(
            f"Basins name over {MAX_VARIABLES} variables; unify the parameter names"
        )
    if not variables:
        log.warning("No basin has an observed training month, so no network is stored")
        return None
    names = [*SEASONAL_FEATURES, *sorted(name for (name,) in variables)]
    series = materialize(basin_series(months, scaling, names))
    network = Lstm(len(names), HIDDEN_UNITS)
    model, fit_summary, losses = train_lstm(series, network, study.LOOK_BACK, schedule)

    validation = series.select("scale", F.inline("targets")).filter(~is_training())
    actual, persistence = (
        _z_score(F.col(name), F.col("scale")) for name in ("actual", "persistence")
    )
    persistence_loss = validation.agg(F.avg(F.pow(actual - persistence, 2))).scalar()
    epochs = pa.Table.from_pylist(
        [epoch | {"persistence_loss": None} for epoch in losses]
    )
    history = spark.createDataFrame(epochs, _LOSS_HISTORY_SCHEMA).withColumn(
        "persistence_loss", persistence_loss
    )
    published, _ = run_concurrently(
        spark,
        lambda: out.publish("lstm_loss_history", history.coalesce(1)),
        lambda: out.write("lstm_scaling", scaling),
    )
    out.write(
        "lstm_weights", model.to_table(spark).withColumn("input_names", F.lit(names))
    )
    out.report("lstm_fit", fit_summary._asdict())
    return TrainingResult(published, series)


def lstm_level_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train one LSTM on all basins' observed levels, save it, and return its loss history.

    Losses are mean squared errors of the standardised level. ``persistence_loss`` is the baseline
    to beat: the validation loss of predicting the last observed level.
    """
    months = build_monthly_features(causal_layers(spark, data_dir))
    training = train_and_store(months, Artifacts(spark, output_dir), schedule)
    return (
        training.history
        if training
        else empty_table(spark, StructType.fromDDL(_LOSS_HISTORY_SCHEMA))
    )


def lstm_level_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train the LSTM and evaluate it from 2024 on against basin-mean and persistence baselines."""
    out = Artifacts(spark, output_dir)
    months = build_monthly_features(causal_layers(spark, data_dir))
    schema = StructType.fromDDL(_FORECAST_SCHEMA)
    if (training := train_and_store(months, out, schedule)) is None:
        return empty_table(spark, schema)
    is_evaluable = (
        ~is_training()
        & F.isnotnull("actual")
        & (F.col("months") >= MIN_TRAINING_MONTHS)
    )
    predictions = LevelNetwork.load(out).forecast(training.series)
    forecast = predictions.filter(is_evaluable).select(*schema.names)
    persistence_metrics = {
        "persistence_rmse": fn.rmse(F.col("actual"), F.col("persistence"))
    }
    return out.publish(
        "lstm_level_forecast",
        forecast,
        metrics=validation_errors() | persistence_metrics,
    )


def lstm_level_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each basin's predicted level, in metres, for the month after its last reading.

    Uses the model saved in ``output_dir``, training one first if none exists. Gauged basins without
    scaling parameters are listed in ``basins_without_outlook`` instead.
    """
    out = Artifacts(spark, output_dir)
    layers = causal_layers(spark, data_dir)
    months = build_monthly_features(layers)
    outlook = empty_table(spark, StructType.fromDDL(_OUTLOOK_SCHEMA))
    latest = layers.level.groupBy(*BASIN_KEYS).agg(
        fn.month_start(F.max("fecha")).alias("last"),
        F.max_by(LEVEL, "fecha").alias("last_level"),
    )
    model_exists = out.exists("lstm_weights")
    training = None if model_exists else train_and_store(months, out, Schedule())
    if model_exists or training:
        network = LevelNetwork.load(out)
        last_month = F.col("last")
        series = training.series if training else network.series(months)
        step_count = (
            F.size(F.filter("targets", lambda target: target["fecha"] <= last_month))
            + 1
        )
        truncated = {
            name: F.slice(name, 1, step_count) for name in ("steps", "targets")
        }
        forecast = network.forecast(
            series.join(latest, BASIN_KEYS).withColumns(truncated)
        )
        next_forecast = forecast.join(latest, BASIN_KEYS).filter(
            F.col("fecha") > last_month
        )
        outlook = next_forecast.withColumn("fecha", F.add_months(last_month, 1)).select(
            *outlook.columns
        )
    published = out.publish("lstm_level_outlook", outlook)
    missing_basins = latest.select(*BASIN_KEYS).join(published, BASIN_KEYS, "left_anti")
    reason = F.lit("no level among the months that the network was trained on")
    out.list_rejects(
        "basins_without_outlook", missing_basins.withColumn("problem", reason)
    )
    return published
