"""Missing value imputation. See ``with_group_stats`` for the meaning of ``bounded``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.conform import with_finite
from basinframe.operators.skew import with_group_stats
from basinframe.runtime import get_parallelism

# Relative tolerances for skipping a predictor: it is constant if its centred norm is negligible
# next to its raw norm, and collinear if its residual on earlier predictors is negligible next to
# its centred norm.
_CONSTANT, _COLLINEAR = 1e-12, 1e-7


def _with_seasonal_stats(
    df: DataFrame,
    time: str,
    keys: Sequence[str],
    stats: dict[str, Column],
    bounded: bool,
) -> DataFrame:
    with_season = df.withColumn("_season", F.month(fn.column(time)))
    return with_group_stats(
        with_season, [*keys, "_season"], stats, bounded=bounded
    ).drop("_season")


def impute_seasonal_mean(
    df: DataFrame,
    time: str,
    measure: str,
    keys: Sequence[str] = (),
    *,
    fit_on: Column | bool = True,
    bounded: bool = False,
) -> DataFrame:
    """Impute missing values with the mean of the same calendar month across years.

    Only rows matching ``fit_on`` contribute to the mean. Calendar months with no values stay null,
    and rows with a null ``time`` are not imputed.
    """
    value = fn.finite(fn.column(measure))
    seasonal_mean = F.avg(F.when(fn.column(time).isNotNull() & fit_on, value))
    with_mean = _with_seasonal_stats(df, time, keys, {"_mean": seasonal_mean}, bounded)
    return with_mean.withColumn(measure, F.coalesce(value, "_mean")).drop("_mean")


def impute_mean(
    df: DataFrame,
    measure: str,
    keys: Sequence[str] = (),
    *,
    fit_on: Column | bool = True,
    bounded: bool = False,
) -> DataFrame:
    """Impute missing values with the per-key mean of the rows matching ``fit_on``.

    By default all values contribute to the mean, including previously imputed ones.
    """
    value = fn.finite(fn.column(measure))
    mean = F.avg(F.when(F.lit(fit_on), value))
    with_mean = with_group_stats(df, keys, {"_mean": mean}, bounded=bounded)
    return with_mean.withColumn(measure, F.coalesce(value, "_mean")).drop("_mean")


def seasonal_anomalies(
    df: DataFrame,
    time: str,
    measure: str,
    keys: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add ``seasonal_mean``, the deviation from it (``anomaly``) and a z-score (``anomaly_z``)."""
    value = fn.finite(fn.column(measure))
    seasonal_mean = F.col("seasonal_mean")
    stats = {
        "seasonal_mean": F.avg(value),
        "_low": F.min(value),
        "_high": F.max(value),
        "_sigma": F.stddev_pop(value),
    }
    return (
        _with_seasonal_stats(df, time, keys, stats, bounded)
        .withColumn(
            "seasonal_mean",
            fn.bounded_mean(seasonal_mean, F.col("_low"), F.col("_high")),
        )
        .withColumn("anomaly", value - seasonal_mean)
        .withColumn(
            "anomaly_z", fn.standard_score(value, seasonal_mean, F.col("_sigma"))
        )
        .drop("_low", "_high", "_sigma")
    )


def impute_nearest(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    measure: str,
    predictors: Sequence[str],
    neighbours: int,
) -> DataFrame:
    """Impute missing values with the mean of the k nearest neighbours (KNN) in predictor space.

    ``df`` must have no null predictors and one row per key and period, so the number of periods
    bounds the donor pool. Squared distances are rounded to nine decimals, and ties are broken by
    the earliest period.
    """

    def impute(values: np.ndarray) -> np.ndarray:
        is_missing = np.isnan(values[:, -1])
        donors = values[~is_missing]
        for row in np.flatnonzero(is_missing) if len(donors) else ():
            distances = ((donors[:, :-1] - values[row, :-1]) ** 2).sum(axis=1).round(9)
            values[row, -1] = donors[
                distances.argsort(kind="stable")[:neighbours], -1
            ].mean()
        return values

    return _fill_each_series(df, keys, period, [*predictors, measure], impute)


def impute_chained(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    measures: Sequence[str],
    predictors: Sequence[str],
    num_iterations: int,
) -> DataFrame:
    """Impute by chained equations, regressing each measure on the predictors and other measures.

    Missing values are initialized to the measure's mean, and observed values never change. ``df``
    must have no null predictors and one row per key and period. Each series is therefore small
    enough to run all iterations in one task, so the job needs a single shuffle.
    """

    def impute(values: np.ndarray) -> np.ndarray:
        is_missing = np.isnan(values)
        valid_cols = np.flatnonzero(~is_missing.all(axis=0))
        for column in valid_cols:
            values[is_missing[:, column], column] = np.nanmean(values[:, column])
        for _ in range(num_iterations):
            for target in valid_cols[is_missing[:, valid_cols].any(axis=0)]:
                mask = is_missing[:, target]
                x = values[:, valid_cols[valid_cols != target]]
                values[mask, target] = _fit_predict_least_squares(
                    x, values[:, target], ~mask
                )[mask]
        return values

    return _fill_each_series(df, keys, period, [*predictors, *measures], impute)


def _fill_each_series(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    cols: Sequence[str],
    impute_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply ``impute_fn`` to each series' ``cols``, sorted by period, with NaN where missing."""

    def impute_series(series: pa.Table) -> pa.Table:
        arrays = dict(zip(series.column_names, series.sort_by(period).columns))
        imputed = impute_fn(
            np.stack([arrays[name].to_numpy() for name in cols], axis=1)
        )
        for name, values in zip(cols, imputed.T):
            arrays[name] = pa.array(values, from_pandas=True)
        return pa.table(arrays)

    by_key = with_finite(df, cols).repartition(
        get_parallelism(df.sparkSession), *fn.columns(keys)
    )
    return by_key.groupBy(*fn.columns(keys)).applyInArrow(impute_series, by_key.schema)


def _fit_predict_least_squares(
    predictors: np.ndarray, target: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Fit least squares with an intercept on the ``observed`` rows and predict all rows.

    Predictors are orthogonalised from left to right (Gram-Schmidt), skipping any that are constant
    or collinear with earlier ones.
    """
    prediction = np.full(len(target), target[observed].mean())
    basis: list[np.ndarray] = []
    for predictor in predictors.T:
        residual = predictor - predictor[observed].mean()
        centred_norm = np.linalg.norm(residual[observed])
        if centred_norm <= _CONSTANT * np.linalg.norm(predictor[observed]):
            continue
        for basis_vector in basis:
            residual -= (residual[observed] @ basis_vector[observed]) * basis_vector
        residual_norm = np.linalg.norm(residual[observed])
        if residual_norm > _COLLINEAR * centred_norm:
            basis.append(residual / residual_norm)
            prediction += (
                (target - prediction)[observed] @ basis[-1][observed]
            ) * basis[-1]
    return prediction
