"""Numeric expressions and aggregates. Missing values are always represented as null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Means of equal values can differ in their last bits. A range within this relative tolerance
# is floating-point noise, and scaling must not stretch it to the unit interval.
_NOISE_TOLERANCE = 1e-13


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def varies(low: Column, high: Column) -> Column:
    """Check whether ``high`` exceeds ``low`` by more than floating-point noise."""
    return high - low > F.abs(high) * _NOISE_TOLERANCE


def bounded_mean(estimate: Column, low: Column, high: Column) -> Column:
    """Clamp a computed mean to ``[low, high]``, since summation error can push it out of range."""
    return F.least(F.greatest(estimate, low), high)


def mean(value: Column) -> Column:
    """Compute the mean of a group. The result is exact for constant groups of any size."""
    return bounded_mean(F.avg(value), F.min(value), F.max(value))


def pearson(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation over non-null pairs; null if a side is constant."""
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    is_defined = varies(F.min(paired_x), F.max(paired_x)) & varies(
        F.min(paired_y), F.max(paired_y)
    )
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y))
    return F.when(is_defined, F.when(F.abs(r) > 1, F.signum(r)).otherwise(r))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error of a group."""
    return F.sqrt(F.avg(F.pow(predicted - actual, 2)))


def unit_scale(value: Column, low: Column, high: Column) -> Column:
    """Apply min-max scaling without clipping. Return 0 for equal bounds and propagate nulls."""
    offset = value - low
    return F.when(varies(low, high), offset / (high - low)).when(
        offset.isNotNull(), 0.0
    )


def standard_score(value: Column, centre: Column, sigma: Column) -> Column:
    """Compute the z-score. Return 0 if the standard deviation is negligible and propagate nulls."""
    offset = value - centre
    return F.when(sigma > F.abs(centre) * _NOISE_TOLERANCE, offset / sigma).when(
        offset.isNotNull(), 0.0
    )
