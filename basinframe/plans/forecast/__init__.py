"""Forecasting and modelling jobs for historical basin and municipality data."""

from basinframe.plans.forecast.history import (
    lagged_rain_correlation,
    train_validation_split,
)
from basinframe.plans.forecast.imputation import (
    chained_imputation,
    imputation_holdout,
    knn_impute_reservoirs,
)
from basinframe.plans.forecast.level import imputation_sensitivity, level_forecast
from basinframe.plans.forecast.ocean_phases import ocean_phase_response
from basinframe.plans.forecast.recurrent import (
    lstm_level_forecast,
    lstm_level_outlook,
    lstm_level_training,
)
from basinframe.plans.forecast.risk import risk_forecast, risk_level_classifier

__all__ = [
    "chained_imputation",
    "imputation_holdout",
    "imputation_sensitivity",
    "knn_impute_reservoirs",
    "lagged_rain_correlation",
    "level_forecast",
    "lstm_level_forecast",
    "lstm_level_outlook",
    "lstm_level_training",
    "ocean_phase_response",
    "risk_forecast",
    "risk_level_classifier",
    "train_validation_split",
]
