"""Validate each basin's climate, level and quality layers before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.plans.climate.panel import MASTER_FEATURES, NODE_KEY, read_panel
from basinframe.plans.hydrology.monthly import (
    SCALED_LEVEL,
    build_basin_levels,
    aggregate_basin_levels,
)
from basinframe.plans.hydrology.readings import LEVEL, read_levels
from basinframe.plans.master.layers import Layers
from basinframe.plans.quality.monthly import (
    SLOTS,
    get_top_parameters,
    select_top_results,
)
from basinframe.plans.quality.samples import read_samples
from basinframe.sources import read_table


def _build_validation_rules(max_level: float) -> list[ops.Rule]:
    in_range = F.coalesce(F.col(SCALED_LEVEL).between(0, 1), F.lit(False))
    return [
        ops.Rule.equals("climate_columns", 2 * F.count("nodo"), len(MASTER_FEATURES)),
        ops.Rule.at_most("level_max", F.max(LEVEL), max_level),
        ops.Rule.equals("level_gaps", F.count_if(F.col("readings") == 0), 0),
        ops.Rule.equals(
            "level_range", F.count_if(F.col("readings").isNotNull() & ~in_range), 0
        ),
        ops.Rule.equals("quality_columns", F.count("slot"), study.TOP_PARAMETERS),
    ]


def _build_validation_inputs(
    panel: DataFrame, level: DataFrame, results: DataFrame
) -> list[DataFrame]:
    return [
        panel.select(*NODE_KEY).distinct(),
        level,
        results.select("cuenca", "slot").distinct(),
    ]


def _evaluate_rules(
    basins: DataFrame, inputs: list[DataFrame], rules: list[ops.Rule]
) -> DataFrame:
    """Union the inputs from all layers and evaluate every rule in a single aggregation."""
    combined = ops.union_all([basins, *inputs])
    return ops.quality_gate(combined, rules, ["cuenca"]).join(basins, "cuenca")


def check_layers(layers: Layers) -> DataFrame:
    """Run the quality gate rules on computed layers, plus climate null and range checks."""
    quality_long = ops.melt(layers.quality, ["cuenca"], SLOTS, "slot", "valor")
    inputs = _build_validation_inputs(
        layers.panel, layers.level, ops.filter_present(quality_long, ["valor"])
    )
    climate_audit = ops.audit_feature_matrix(
        layers.climate, MASTER_FEATURES, ["cuenca"]
    )
    climate_rules = [
        ops.Rule.equals("climate_nulls", F.max("null_values"), 0),
        ops.Rule.equals("climate_range", F.max("outside_0_1_range"), 0),
    ]
    rules = [*climate_rules, *_build_validation_rules(study.of(layers.level).max_level)]
    return _evaluate_rules(layers.basins, [*inputs, climate_audit], rules)


def _read_top_results(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = read_samples(spark, data_dir)
    return select_top_results(samples, get_top_parameters(samples))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail result for each basin and pre-merge validation rule."""
    basins = read_table(spark, data_dir, "basins")
    panel = read_panel(spark, data_dir)
    level = build_basin_levels(read_levels(spark, data_dir), basins)
    inputs = _build_validation_inputs(panel, level, _read_top_results(spark, data_dir))
    return _evaluate_rules(
        basins.select("cuenca"),
        inputs,
        _build_validation_rules(study.of(spark).max_level),
    )


def _build_month_spine(df: DataFrame) -> DataFrame:
    """Generate every month in each basin's date range, matching an interpolated layer."""
    first = fn.month_start(F.min("fecha"))
    last = fn.month_start(F.max("fecha"))
    date_ranges = df.groupBy("cuenca").agg(
        F.array_distinct(F.array(first, last)).alias("ends")
    )
    endpoints = date_ranges.select("cuenca", F.explode("ends").alias("fecha"))
    return ops.complete_periods(endpoints, ["cuenca"], "fecha")


def fusion_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the time overlap of each basin's three layers and the gaps a merge must fill."""
    basins = read_table(spark, data_dir, "basins")
    calendars = {
        "climate": read_panel(spark, data_dir).select("cuenca", "fecha").distinct(),
        "level": _build_month_spine(
            aggregate_basin_levels(read_levels(spark, data_dir), basins)
        ),
        "quality": _build_month_spine(_read_top_results(spark, data_dir)),
    }
    flagged = [
        (df.withColumn(name, F.lit(True)), "fecha") for name, df in calendars.items()
    ]
    profiles = [
        F.struct(
            F.lit(name).alias("layer"),
            F.count("*").alias("axis_months"),
            F.count_if(F.col(name).isNull()).alias("missing_months"),
            F.min(F.when(F.col(name), F.col("fecha"))).alias("first_month"),
            F.max(F.when(F.col(name), F.col("fecha"))).alias("last_month"),
            F.count_if(F.col("climate") & F.col("level") & F.col("quality")).alias(
                "common_months"
            ),
        )
        for name in calendars
    ]
    grouped = ops.fuse_monthly(flagged, "fecha", ["cuenca"]).groupBy("cuenca")
    return grouped.agg(F.array(*profiles).alias("layers")).select(
        "cuenca", F.inline_outer("layers")
    )
