"""Aggregate the raw sources into the monthly layers of a master table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe import study
from basinframe.plans.climate.panel import build_master, read_panel
from basinframe.plans.context.ocean_index import read_study_index
from basinframe.plans.context.reservoirs import (
    CODE,
    basin_volumes,
    monthly_volumes,
    read_volumes,
)
from basinframe.plans.hydrology.monthly import (
    build_basin_levels,
    fill_and_scale,
    aggregate_study_levels,
)
from basinframe.plans.hydrology.readings import read_levels
from basinframe.plans.quality import monthly as lab
from basinframe.plans.quality.samples import read_samples
from basinframe.runtime import run_concurrently, materialize, materialize_by
from basinframe.sources import read_table


@dataclass(frozen=True)
class Layers:
    """Inputs to a master table. All tables except the shared ``index`` are keyed by ``cuenca``.

    ``basins`` and ``panel`` are used for validation. The other tables are materialized and have a
    monthly grain, except ``parameters``, which maps the slots of ``quality`` to parameter names.
    ``heavy_in_panel`` holds the skewed basins, which have too many climate rows for one task.
    """

    basins: DataFrame
    panel: DataFrame
    quality: DataFrame
    parameters: DataFrame
    climate: DataFrame
    level: DataFrame
    index: DataFrame | None = None
    storage: DataFrame | None = None
    heavy_in_panel: ops.HeavyKeys = ops.HeavyKeys()


def find_skewed_basins(df: DataFrame) -> ops.HeavyKeys:
    """Find the basins with too many raw rows to process in a single task."""
    return ops.heavy_keys(df, ["cuenca"], by_share=True)


def _compute_layers(
    basins: DataFrame,
    panel: DataFrame,
    samples: DataFrame,
    clean_text: bool,
    by_basin: bool = False,
    **builders: Callable[[], DataFrame],
) -> Layers:
    """Plan and materialize all layers concurrently, since each reads an independent source.

    With ``by_basin``, layers are partitioned by basin so they can be merged without a shuffle.
    """
    skewed_panel_keys = find_skewed_basins(panel) if by_basin else ops.HeavyKeys()

    def build_quality() -> tuple[DataFrame, DataFrame]:
        top_params = lab.get_top_parameters(samples)
        results = lab.select_top_results(samples, top_params, clean_text=clean_text)
        skewed_keys = find_skewed_basins(samples) if by_basin else None
        wide_df = lab.pivot_slots(lab.build_monthly_series(results, skewed_keys))
        return (
            materialize_by(wide_df, ["cuenca"]) if by_basin else materialize(wide_df)
        ), top_params.table

    def build_climate() -> DataFrame:
        if by_basin:
            return ops.reduce_per_key(
                panel, ["cuenca"], build_master, skewed_panel_keys
            )
        return materialize(build_master(panel))

    def materialize_layer(name: str) -> DataFrame:
        if by_basin and name == "level":
            # Gap filling already partitions the rows by basin, so reuse that partitioning.
            return materialize_by(builders[name](), ["cuenca"])
        layer = materialize(builders[name]())
        is_keyed = by_basin and "cuenca" in layer.columns
        return materialize_by(layer, ["cuenca"]) if is_keyed else layer

    actions = [
        build_quality,
        build_climate,
        *[partial(materialize_layer, name) for name in builders],
    ]
    lab_tables, climate, *tables = run_concurrently(panel.sparkSession, *actions)
    other_layers = dict(zip(builders, tables))
    return Layers(
        basins,
        panel,
        *lab_tables,
        climate,
        **other_layers,
        heavy_in_panel=skewed_panel_keys,
    )


def basin_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Build the layers for all basins."""
    basins = read_table(spark, data_dir, "basins")
    return _compute_layers(
        basins.select("cuenca"),
        read_panel(spark, data_dir),
        read_samples(spark, data_dir),
        clean_text=True,
        by_basin=True,
        level=lambda: build_basin_levels(read_levels(spark, data_dir), basins),
        index=lambda: read_study_index(spark, data_dir),
        storage=lambda: basin_volumes(read_volumes(spark, data_dir), basins),
    )


def build_study_layers(
    spark: SparkSession, data_dir: str, *, context: bool = True
) -> Layers:
    """Build the study basin's layers using the study settings.

    The ocean index and reservoir storage are included only if ``context`` is true.
    """
    settings = study.of(spark)
    basin = F.lit(settings.basin).alias("cuenca")

    def build_level() -> DataFrame:
        monthly_levels = aggregate_study_levels(read_levels(spark, data_dir))
        return fill_and_scale(monthly_levels).select(basin, "*")

    def build_storage() -> DataFrame:
        volumes = ops.filter_values(
            read_volumes(spark, data_dir), CODE, [settings.reservoir]
        )
        return monthly_volumes(volumes).drop(CODE).select(basin, "*")

    context_builders = {
        "index": lambda: read_study_index(spark, data_dir),
        "storage": build_storage,
    }
    return _compute_layers(
        spark.range(1, numPartitions=1).select(basin),
        read_panel(spark, data_dir).filter(F.col("cuenca") == settings.basin),
        lab.select_study_samples(read_samples(spark, data_dir)),
        clean_text=False,
        level=build_level,
        **(context_builders if context else {}),
    )
