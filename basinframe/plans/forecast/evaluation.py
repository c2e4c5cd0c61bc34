"""Shared helpers for fitting, saving and evaluating forecast models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.models import fit_regression
from basinframe.sinks import Artifacts

# Distributed summation order varies between runs. Rounding removes the floating-point noise.
_DECIMALS = 6


def fit_predict_regression(
    artifacts: Artifacts,
    model_name: str,
    train_df: DataFrame,
    validation_df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    ridge: float,
) -> DataFrame:
    """Fit a regression, save it as ``model_name`` and add ``prediction`` to ``validation_df``.

    Labels are deviations from a baseline, so the prediction is 0 when the training set is empty.
    """
    if train_df.isEmpty():
        return validation_df.withColumn("prediction", F.lit(0.0))
    model = fit_regression(train_df, features, label, ridge=ridge)
    artifacts.save_model(model_name, model)
    return model.transform(validation_df)


def round_prediction(prediction: Column) -> Column:
    """Return a ``predicted`` column, rounded for reproducibility across runs."""
    return F.round(prediction, _DECIMALS).alias("predicted")


def validation_errors() -> dict[str, Column]:
    """Return RMSE aggregates for ``predicted`` and ``baseline`` against ``actual``."""
    actual = F.col("actual")
    return {
        "model_rmse": fn.rmse(actual, F.col("predicted")),
        "baseline_rmse": fn.rmse(actual, F.col("baseline")),
    }
