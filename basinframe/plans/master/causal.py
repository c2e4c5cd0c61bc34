"""Training matrices without data leakage from the validation period.

Training rows match the standard matrix built without any later data. Only the training period
determines the basins, lab parameters, imputation values and scaling bounds. Validation months are
observed or forward-filled, never interpolated, so they do not depend on future data.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.plans.climate.panel import build_master, read_panel, unscaled_master
from basinframe.plans.context.ocean_index import read_study_index
from basinframe.plans.context.reservoirs import basin_volumes, read_volumes
from basinframe.plans.hydrology.monthly import (
    SCALED_LEVEL,
    interpolate_levels,
    aggregate_basin_levels,
)
from basinframe.plans.hydrology.readings import LEVEL, read_levels
from basinframe.plans.master import matrix
from basinframe.plans.master.all_basins import validate_and_publish
from basinframe.plans.master.layers import Layers, find_skewed_basins
from basinframe.plans.master.matrix import BASIN_KEYS
from basinframe.plans.quality import monthly as lab
from basinframe.plans.quality.samples import read_samples
from basinframe.runtime import (
    run_concurrently,
    materialize,
    materialize_by,
    partition_by,
)
from basinframe.sinks import Artifacts
from basinframe.sources import read_table


def is_training(date_col: Column | None = None) -> Column:
    """Return whether ``date_col`` (default ``fecha``) is before the validation period."""
    return (F.col("fecha") if date_col is None else date_col) < F.lit(
        study.LEVEL_VALIDATION_START
    )


def causal_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Build every basin's layers, filling gaps in the training period only.

    Rainfall stays in millimetres. Layers are partitioned by basin, so merging needs no shuffle.
    """
    basins = read_table(spark, data_dir, "basins")
    panel = read_panel(spark, data_dir)
    skewed_panel_keys = find_skewed_basins(panel)

    def build_quality() -> tuple[DataFrame, DataFrame]:
        samples = read_samples(spark, data_dir)
        in_training = is_training(fn.parse_time(F.col("fecha")).cast("date"))
        top_params = lab.get_top_parameters(
            samples.filter(F.coalesce(in_training, F.lit(True)))
        )
        means = lab.aggregate_monthly_means(
            lab.select_top_results(samples, top_params), find_skewed_basins(samples)
        )
        filled = lab.interpolate_monthly_means(means.filter(is_training()))
        monthly_df = filled.unionByName(means.filter(~is_training()))
        return materialize_by(lab.pivot_slots(monthly_df), BASIN_KEYS), top_params.table

    def build_climate() -> DataFrame:
        in_training = is_training(fn.year_month_to_date(F.col("ano_mes")))
        reducer = partial(unscaled_master, fit_on=in_training)
        return ops.reduce_per_key(panel, BASIN_KEYS, reducer, skewed_panel_keys)

    def build_level() -> DataFrame:
        means = materialize(
            aggregate_basin_levels(read_levels(spark, data_dir), basins)
        )
        observed = partition_by(means, BASIN_KEYS)
        filled = interpolate_levels(observed.filter(is_training()))
        return materialize_by(
            ops.union_all([filled, observed.filter(~is_training())]), BASIN_KEYS
        )

    lab_tables, *other_layers = run_concurrently(
        spark,
        build_quality,
        build_climate,
        build_level,
        lambda: materialize(read_study_index(spark, data_dir)),
        lambda: materialize_by(
            basin_volumes(read_volumes(spark, data_dir), basins), BASIN_KEYS
        ),
    )
    return Layers(
        basins.select(*BASIN_KEYS),
        panel,
        *lab_tables,
        *other_layers,
        heavy_in_panel=skewed_panel_keys,
    )


def build_causal_master(layers: Layers) -> DataFrame:
    """Build the filled and imputed, unscaled master for basins gauged in the training period."""
    columns = matrix.LAYER_COLUMNS
    counts = {
        f"{name}_count": F.count(F.when(is_training(), F.col(name))) for name in columns
    }
    # Both level columns are equal after scaling on the training period, so a copy is enough.
    merged = matrix.merge_layers(layers).withColumn(SCALED_LEVEL, F.col(LEVEL))
    with_counts = ops.with_group_stats(merged, BASIN_KEYS, counts, bounded=True)
    masked_cols = {
        name: F.when(F.col(f"{name}_count") > 0, F.col(name)) for name in columns
    }
    has_value = reduce(or_, map(F.isnotnull, masked_cols.values()))
    gauged = with_counts.filter((F.col(f"{LEVEL}_count") > 0) & has_value).withColumns(
        masked_cols
    )
    with_index = matrix.add_ocean_index(
        matrix.fill_layer_gaps(gauged.drop(*counts)), layers, is_training()
    )
    return matrix.impute_storage(with_index, is_training())


def basin_training_matrix_causal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each gauged basin's features without leakage from the validation period.

    Lab parameter selection, imputation and scaling are fitted on data before 2024.
    """
    layers = causal_layers(spark, data_dir)
    dated_layers = layers.panel, layers.quality, layers.level
    panel, quality, level = (df.filter(is_training()) for df in dated_layers)
    climate = ops.reduce_per_key(panel, BASIN_KEYS, build_master, layers.heavy_in_panel)
    training_layers = replace(
        layers, panel=panel, climate=climate, quality=quality, level=level
    )

    def build_causal_matrix() -> DataFrame:
        scaled = matrix.scale_variables(build_causal_master(layers), is_training())
        return ops.train_validation_split(scaled, "fecha", study.LEVEL_VALIDATION_START)

    out = Artifacts(spark, output_dir)
    return validate_and_publish(
        out, "basin_training_matrix_causal", training_layers, build_causal_matrix
    )
