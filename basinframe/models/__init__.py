"""Models trained on Spark DataFrames."""

from basinframe.models.linear import Convergence, fit_classifier, fit_regression
from basinframe.models.lstm import Lstm
from basinframe.models.sequence_training import Schedule, TrainedLstm, train_lstm

__all__ = [
    "Convergence",
    "Lstm",
    "Schedule",
    "TrainedLstm",
    "fit_classifier",
    "fit_regression",
    "train_lstm",
]
