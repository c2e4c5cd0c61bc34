"""Prepare each basin's observed monthly history as model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe import study
from basinframe.plans.climate.panel import (
    NODE_KEY,
    RAIN,
    nullify_negative_rain,
    read_panel,
)
from basinframe.plans.context.reservoirs import VOLUME, basin_volumes, read_volumes
from basinframe.plans.hydrology.monthly import aggregate_basin_levels
from basinframe.plans.hydrology.readings import LEVEL, read_levels
from basinframe.sources import read_table

# Map report labels to measure columns.
VARIABLES = {"rain": RAIN, "level": LEVEL, "volume": VOLUME}


def read_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean node rainfall per basin and month, omitting months with no valid values."""
    rain_df = ops.filter_present(
        nullify_negative_rain(read_panel(spark, data_dir)), [RAIN]
    )
    return ops.period_mean(rain_df, "fecha", [RAIN], ["cuenca"])


def _read_basin_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    basins = read_table(spark, data_dir, "basins")
    return aggregate_basin_levels(read_levels(spark, data_dir), basins).drop("readings")


def _read_basin_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return basin_volumes(
        read_volumes(spark, data_dir), read_table(spark, data_dir, "basins")
    )


_READERS = {RAIN: read_rain, LEVEL: _read_basin_levels, VOLUME: _read_basin_volumes}


def read_history(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Return one row per basin and month with any requested measure, without imputation."""
    sources = [(_READERS[name](spark, data_dir), "fecha") for name in measures]
    return ops.fuse_monthly(sources, "fecha", ["cuenca"])


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each basin's rainfall and level by date, scaling both sets with training statistics."""
    monthly_df = ops.filter_present(
        read_history(spark, data_dir, RAIN, LEVEL), [RAIN, LEVEL]
    )
    split_df = ops.train_validation_split(
        monthly_df,
        "fecha",
        study.LEVEL_VALIDATION_START,
        [RAIN, LEVEL],
        ["cuenca"],
        bounded=True,
    )
    feature = F.col(RAIN).alias("feature_rain")
    target = F.col(LEVEL).alias("target_level")
    return split_df.select("cuenca", "fecha", "side", feature, target)


def lagged_rain_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each node's rainfall with its basin's river level 0 to 12 months later."""
    return ops.lagged_correlation(
        nullify_negative_rain(read_panel(spark, data_dir)),
        _read_basin_levels(spark, data_dir),
        RAIN,
        LEVEL,
        cause_keys=NODE_KEY,
        effect_keys=["cuenca"],
        month="fecha",
        max_lag=study.LOOK_BACK,
    )
