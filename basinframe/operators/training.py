"""Build supervised learning samples from feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.ordering import Series
from basinframe.operators.scaling import minmax_scale


def sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    row_features: Column,
    target: str,
    look_back: int,
) -> DataFrame:
    """Add a window of the previous ``look_back`` rows to each row, dropping rows with less history.

    ``df`` has one row per key and period, and ``row_features`` is the feature array for one row.
    ``features`` lists those arrays oldest first, and ``label`` is the current row's target.
    """
    if look_back < 1:
        raise ValueError("look_back must be at least 1")
    window = Series(keys, [period]).window.rowsBetween(-look_back, -1)
    sample_columns = {
        "features": F.collect_list("_step").over(window),
        "label": fn.column(target),
    }
    samples = (
        df.withColumn("_step", row_features).withColumns(sample_columns).drop("_step")
    )
    return samples.filter(F.size("features") == look_back)


def train_validation_split(
    df: DataFrame,
    period: str,
    cutoff: date | int,
    measures: Sequence[str] = (),
    keys: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Label each row's split (``side``) by time, and scale both splits by the training min and max.

    This prevents data at or after the cutoff from leaking into the training rows.
    """
    is_training = fn.column(period) < F.lit(cutoff)
    split_df = df.withColumn(
        "side", F.when(is_training, "train").when(~is_training, "validation")
    )
    if not measures:
        return split_df
    return minmax_scale(
        split_df, measures, keys, nulls="keep", fit_on=is_training, bounded=bounded
    )
