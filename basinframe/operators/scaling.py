"""Scaling and outlier capping. See ``with_group_stats`` for the meaning of ``bounded``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from basinframe import functions as fn
from basinframe.operators.conform import with_finite
from basinframe.operators.distribution import exact_quantiles
from basinframe.operators.skew import lookup, with_group_stats

# Above this many columns, unrolled scaling expressions generate a method too large for the JVM to
# compile, which runs several times slower than a loop over the columns.
_MAX_UNROLLED_COLUMNS = 12


def _fit_values(name: str, fit_on: Column | None) -> Column:
    return fn.column(name) if fit_on is None else F.when(fit_on, fn.column(name))


def _scaling_bounds(
    measures: Sequence[str], fit_on: Column | None = None
) -> dict[str, Column]:
    bounds = {}
    for name in measures:
        value = _fit_values(name, fit_on)
        bounds.update({f"_min_{name}": F.min(value), f"_max_{name}": F.max(value)})
    return bounds


def _apply_scaling(with_bounds: DataFrame, measures: Sequence[str]) -> DataFrame:
    scale_args = [
        fn.columns([name, f"_min_{name}", f"_max_{name}"]) for name in measures
    ]
    if len(measures) <= _MAX_UNROLLED_COLUMNS:
        return with_bounds.withColumns(
            dict(zip(measures, starmap(fn.unit_scale, scale_args)))
        )
    triples = F.array(*starmap(F.array, scale_args))
    scaled_array = F.transform(
        triples, lambda args: fn.unit_scale(args[0], args[1], args[2])
    )
    scaled = {name: F.col("_scaled")[index] for index, name in enumerate(measures)}
    return with_bounds.withColumn("_scaled", scaled_array).withColumns(scaled)


def fit_minmax(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each measure's min and max per key, to be stored and passed to ``apply_minmax``."""
    return (
        with_finite(df, measures)
        .groupBy(*fn.columns(keys))
        .agg(*fn.named(_scaling_bounds(measures)))
    )


def apply_minmax(
    df: DataFrame, bounds: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Scale a batch or streaming DataFrame using previously fitted bounds.

    Adds ``<measure>_norm``, which is not clipped, and ``<measure>_outside``, which flags
    out-of-bounds values. Both are null for keys with no fitted bounds.
    """
    new_columns = {}
    for name in measures:
        value, low, high = fn.columns([name, f"_min_{name}", f"_max_{name}"])
        new_columns[f"{name}_norm"] = fn.unit_scale(fn.finite(value), low, high)
        new_columns[f"{name}_outside"] = ~fn.finite(value).between(low, high)
    return lookup(df, bounds, keys).select(
        *fn.columns(df.columns), *fn.named(new_columns)
    )


def minmax_scale(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    *,
    nulls: Literal["zero", "keep"] = "zero",
    fit_on: Column | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Scale measures in place to [0, 1] per key. Constant measures scale to 0.

    Missing values are filled with 0 before fitting, or stay null with ``nulls="keep"``.
    ``fit_on`` selects the rows used to fit the min and max; other rows may fall outside [0, 1].
    """
    if nulls not in ("zero", "keep"):
        raise ValueError(f"nulls must be 'zero' or 'keep', not {nulls!r}")
    cleaned = with_finite(df, measures, 0.0 if nulls == "zero" else None)
    fitted = with_group_stats(
        cleaned, keys, _scaling_bounds(measures, fit_on), bounded=bounded
    )
    return _apply_scaling(fitted, measures).select(*fn.columns(df.columns))


def scale_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Min-max scale all numeric columns globally, except those in ``exclude`` (case-insensitive)."""
    excluded = {name.lower() for name in exclude}
    measures = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name.lower() not in excluded
    ]
    return minmax_scale(df, measures) if measures else df


def zscore_scale(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    *,
    fit_on: Column | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Standardise measures in place using each key's mean and population standard deviation.

    Constant measures scale to 0 and missing values stay null. See ``minmax_scale`` for ``fit_on``.
    """
    stats, scores = {}, {}
    for name in measures:
        value = fn.column(name)
        mean_col = f"_mean_{name}"
        stddev_col = f"_sigma_{name}"
        sample = _fit_values(name, fit_on)
        stats.update({mean_col: F.avg(sample), stddev_col: F.stddev_pop(sample)})
        scores[name] = fn.standard_score(
            value, fn.column(mean_col), fn.column(stddev_col)
        )
    fitted = with_group_stats(with_finite(df, measures), keys, stats, bounded=bounded)
    return fitted.withColumns(scores).drop(*stats)


def cap_outliers(
    df: DataFrame,
    measure: str,
    keys: Sequence[str] = (),
    *,
    limit: float | None = None,
    quantile: float = 0.99,
    mode: Literal["cap", "drop"] = "cap",
) -> DataFrame:
    """Cap or drop values above ``limit``, or above the exact per-key ``quantile`` if it is unset.

    The threshold is added as ``cap_value``. Missing values are kept as null.
    """
    if mode not in ("cap", "drop"):
        raise ValueError(f"mode must be 'cap' or 'drop', not {mode!r}")
    cleaned = with_finite(df, [measure])
    if limit is None:
        caps = exact_quantiles(df, measure, {"cap_value": quantile}, keys)
        with_cap = lookup(cleaned, caps, keys)
    else:
        with_cap = cleaned.withColumn("cap_value", F.lit(float(limit)))
    value = fn.column(measure)
    cap = F.col("cap_value")
    if mode == "drop":
        return with_cap.filter(value.isNull() | (value <= cap))
    return with_cap.withColumn(measure, F.when(value > cap, cap).otherwise(value))
