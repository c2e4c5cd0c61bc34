"""Build a training matrix from layers: merge, fill gaps, add context, impute and scale.

The matrix stays in wide format, with one row per basin and month, so it is shuffled once and every
step is a window partitioned by basin. Lab parameters are stored in numbered slot columns and mapped
to their names on output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.plans.climate.panel import MASTER_FEATURES
from basinframe.plans.context.ocean_index import INDEX
from basinframe.plans.context.reservoirs import VOLUME
from basinframe.plans.hydrology.monthly import SCALED_LEVEL
from basinframe.plans.hydrology.readings import LEVEL
from basinframe.plans.master.layers import Layers
from basinframe.plans.quality.monthly import SLOTS
from basinframe.plans.quality.samples import PARAMETER

BASIN_KEYS = ["cuenca"]
LAB_PREFIX = "lab:"
LAYER_COLUMNS = [*MASTER_FEATURES, LEVEL, SCALED_LEVEL, *SLOTS]
CONTEXT_COLUMNS = [INDEX, VOLUME]
COLUMNS = [*LAYER_COLUMNS, *CONTEXT_COLUMNS]


def merge_layers(layers: Layers) -> DataFrame:
    """Merge climate, level and quality by basin and month, with nulls where a layer has no row.

    The storage layer, if present, is merged in the same shuffle but adds no months.
    """
    climate = layers.climate.withColumn(
        "fecha", fn.year_month_to_date(F.col("ano_mes"))
    )
    inputs = [climate.drop("ano_mes"), layers.level.drop("readings"), layers.quality]
    extras = [] if layers.storage is None else [(layers.storage, "fecha")]
    return ops.fuse_monthly(
        [(df, "fecha") for df in inputs], "fecha", BASIN_KEYS, extras=extras
    )


def fill_layer_gaps(merged: DataFrame) -> DataFrame:
    """Forward-fill, then backfill. A column stays null only if its basin lacks the variable."""
    return ops.fill_forward_backward(
        merged, ops.Series(BASIN_KEYS, ["fecha"]), LAYER_COLUMNS
    )


def add_ocean_index(
    master: DataFrame, layers: Layers, fit_on: Column | bool = True
) -> DataFrame:
    """Join the ocean index, imputing missing months with its mean over the ``fit_on`` rows."""
    return ops.enrich_mean_fill(
        master, "fecha", layers.index, "fecha", INDEX, fit_on=fit_on
    )


def impute_storage(master: DataFrame, fit_on: Column | bool = True) -> DataFrame:
    """Impute storage with the basin's seasonal mean, falling back to its overall mean."""
    seasonal = ops.impute_seasonal_mean(
        master, "fecha", VOLUME, BASIN_KEYS, fit_on=fit_on, bounded=True
    )
    return ops.impute_mean(seasonal, VOLUME, BASIN_KEYS, fit_on=fit_on, bounded=True)


def scale_variables(master: DataFrame, fit_on: Column | None = None) -> DataFrame:
    """Min-max scale every variable per basin so that the ``fit_on`` rows span [0, 1]."""
    return ops.minmax_scale(
        master, COLUMNS, BASIN_KEYS, nulls="keep", fit_on=fit_on, bounded=True
    )


def build_matrix(layers: Layers) -> DataFrame:
    """Build the scaled training matrix for basins that have a river level target."""
    gauged = ops.filter_present(fill_layer_gaps(merge_layers(layers)), [LEVEL])
    return scale_variables(impute_storage(add_ocean_index(gauged, layers)))


def pivot_published_matrix(long_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pivot a published matrix to wide format and return it with each basin's lab parameters."""
    name = F.col("variable_name")
    value_map = F.map_from_entries(F.collect_list(F.struct(name, "valor"))).alias(
        "cells"
    )
    lab_names = F.sort_array(
        F.filter(F.map_keys("cells"), lambda key: key.startswith(LAB_PREFIX))
    )
    monthly_df = (
        long_df.repartition(*BASIN_KEYS).groupBy(*BASIN_KEYS, "fecha").agg(value_map)
    )
    values = {
        column: F.try_element_at("cells", variable_name(column)) for column in COLUMNS
    }
    wide_df = monthly_df.withColumn("lab_names", lab_names).select(
        *BASIN_KEYS, "fecha", *fn.named(values)
    )
    parameter = F.substr(name, F.lit(len(LAB_PREFIX) + 1)).alias(PARAMETER)
    return wide_df, long_df.filter(name.startswith(LAB_PREFIX)).select(
        *BASIN_KEYS, parameter
    )


def with_lab_names(df: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add ``lab_names``, an array of the basin's lab variable names in slot order."""
    names = F.sort_array(F.collect_set(F.concat(F.lit(LAB_PREFIX), PARAMETER))).alias(
        "lab_names"
    )
    return df.join(parameters.groupBy(*BASIN_KEYS).agg(names), BASIN_KEYS, "left")


def variable_name(column: str) -> Column:
    """Return a column's variable name. Slot columns require ``with_lab_names`` to be applied."""
    return F.get("lab_names", SLOTS.index(column)) if column in SLOTS else F.lit(column)


def name_if_present(column: str) -> Column:
    """Return a column's variable name, or null if the row's basin lacks the variable.

    Context columns always count as present, even when null.
    """
    name = variable_name(column)
    return (
        name if column in CONTEXT_COLUMNS else F.when(F.col(column).isNotNull(), name)
    )


def build_variable_entries(columns: Sequence[str] = COLUMNS) -> Column:
    """Build an array of ``(variable_name, valor)`` structs for the variables in a row's basin."""
    schema = "struct<variable_name: string, valor: double>"
    entries = F.array(
        *[F.struct(name_if_present(name), name).cast(schema) for name in columns]
    )
    return F.filter(entries, lambda entry: entry["variable_name"].isNotNull())
