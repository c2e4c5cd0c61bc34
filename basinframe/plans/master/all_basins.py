"""Training matrices for all gauged basins, and the datasets derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe import study
from basinframe.plans.hydrology.monthly import SCALED_LEVEL
from basinframe.plans.master.checks import check_layers
from basinframe.plans.master.layers import Layers, basin_layers
from basinframe.plans.master.matrix import (
    BASIN_KEYS,
    COLUMNS,
    CONTEXT_COLUMNS,
    build_matrix,
    pivot_published_matrix,
    name_if_present,
    build_variable_entries,
    variable_name,
    with_lab_names,
)
from basinframe.runtime import run_concurrently
from basinframe.sinks import Artifacts
from basinframe.sources.files import literal_path


def validate_and_publish(
    out: Artifacts, name: str, layers: Layers, matrix_builder: Callable[[], DataFrame]
) -> DataFrame:
    """Validate the layers, then publish the result of ``matrix_builder`` in long format."""
    no_failures = ops.Rule.equals("no_failed_checks", F.count_if(~F.col("passed")), 0)
    # The matrix is only planned while the checks run, so their report is written first.
    _, matrix = run_concurrently(
        out.spark,
        lambda: out.write(
            "basin_layer_checks", check_layers(layers), rules=[no_failures]
        ),
        matrix_builder,
    )
    extra_cols = [
        name for name in matrix.columns if name not in (*BASIN_KEYS, "fecha", *COLUMNS)
    ]
    named_df = with_lab_names(matrix, layers.parameters)
    long_df = named_df.select(
        *BASIN_KEYS, "fecha", *extra_cols, F.inline(build_variable_entries())
    )
    return out.publish(
        name,
        long_df.select(*BASIN_KEYS, "fecha", "variable_name", *extra_cols, "valor"),
    )


def basin_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every basin's layers and publish scaled monthly features for gauged basins."""
    out = Artifacts(spark, output_dir)
    layers = basin_layers(spark, data_dir)
    return validate_and_publish(
        out, "basin_training_matrix", layers, lambda: build_matrix(layers)
    )


def _load_or_build_matrix(
    spark: SparkSession, data_dir: str, matrix_dir: str | None
) -> tuple[DataFrame, ...]:
    if matrix_dir:
        return pivot_published_matrix(spark.read.parquet(literal_path(matrix_dir)))
    layers = basin_layers(spark, data_dir)
    return build_matrix(layers), layers.parameters


def feature_correlation_matrix(
    spark: SparkSession, data_dir: str, *, matrix_dir: str | None = None
) -> DataFrame:
    """Compute the full correlation matrix of each basin's final features.

    Pass ``matrix_dir`` to read a published ``basin_training_matrix`` instead of building one.
    """
    matrix, parameters = _load_or_build_matrix(spark, data_dir, matrix_dir)
    correlations = ops.correlation_matrix(matrix, COLUMNS, BASIN_KEYS, bounded=True)
    # A variable is present in a basin if its diagonal entry has a nonzero observation count.
    has_values = (F.col("column_a") == F.col("column_b")) & (F.col("n") > 0)
    aggregations = {"filled": F.collect_list(F.when(has_values, F.col("column_a")))}
    present = F.concat("filled", F.lit(CONTEXT_COLUMNS))
    filtered = ops.with_group_stats(
        correlations, BASIN_KEYS, aggregations, bounded=True
    ).filter(
        F.array_contains(present, F.col("column_a"))
        & F.array_contains(present, F.col("column_b"))
    )
    name_map = F.map_from_arrays(F.lit(COLUMNS), F.array(*map(variable_name, COLUMNS)))
    pair_cols = [
        name_map[F.col(f"column_{side}")].alias(f"variable_{side}") for side in "ab"
    ]
    return with_lab_names(filtered, parameters).select(
        *BASIN_KEYS, *pair_cols, "n", "r"
    )


def sliding_windows(
    spark: SparkSession, data_dir: str, *, matrix_dir: str | None = None
) -> DataFrame:
    """Build twelve-month sliding windows per basin, labelled with the next scaled level.

    Pass ``matrix_dir`` to read a published ``basin_training_matrix`` instead of building one.
    """
    # Slots sort in the same order as their variable names, and both sort before all other columns.
    features = sorted(name for name in COLUMNS if name != SCALED_LEVEL)
    matrix = with_lab_names(*_load_or_build_matrix(spark, data_dir, matrix_dir))
    matrix = matrix.withColumn("names", F.array(*map(name_if_present, features)))
    vector = F.filter(
        F.array(*features), lambda _, index: F.col("names")[index].isNotNull()
    )
    samples = ops.sliding_windows(
        matrix, BASIN_KEYS, "fecha", vector, SCALED_LEVEL, study.LOOK_BACK
    )
    feature_names = F.array_compact("names").alias("feature_names")
    return samples.select(*BASIN_KEYS, "fecha", feature_names, "features", "label")
