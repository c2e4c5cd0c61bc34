"""MLlib linear models, each wrapped in a pipeline that assembles its feature vector."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

MAX_CLASSES = 200


def _assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def fit_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, *, ridge: float
) -> PipelineModel:
    """Fit ridge regression in one pass using the normal equations. The model adds ``prediction``.

    Features are not standardized, so the penalty shrinks low-variance features the most.
    """
    regression = LinearRegression(
        labelCol=label_col, regParam=ridge, standardization=False, solver="normal"
    )
    return Pipeline(stages=[_assembler(feature_cols), regression]).fit(train_df)


class Convergence(NamedTuple):
    """Convergence summary of an iterative fit."""

    iterations: int
    converged: bool
    objective: float


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label_col: str,
    *,
    ridge: float = 1e-4,
    tolerance: float = 1e-5,
    max_iterations: int = 1000,
) -> tuple[PipelineModel, Convergence]:
    """Fit multinomial logistic regression on string labels and report its convergence.

    ``categorical_cols`` are string columns that are one-hot encoded and may contain null or unseen
    values. The model adds the predicted label as ``predicted``. Raises ``ValueError`` if there are
    more than ``MAX_CLASSES`` distinct labels.
    """
    n_classes = train_df.select(label_col).distinct().count()
    if n_classes > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has {n_classes} distinct values, so it is hardly a class"
        )
    indexer = StringIndexer(
        inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("number", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        _assembler([*feature_cols, *one_hot_cols]),
        LogisticRegression(
            family="multinomial", regParam=ridge, tol=tolerance, maxIter=max_iterations
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer_model.transform(train_df))
    summary = model.stages[-2].summary
    iterations = summary.totalIterations
    return model, Convergence(
        iterations, iterations < max_iterations, summary.objectiveHistory[-1]
    )
