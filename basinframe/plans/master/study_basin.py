"""Jobs for each stage of the study basin's master table, and the end-to-end pipeline."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.plans.climate.panel import MASTER_FEATURES
from basinframe.plans.context.reservoirs import VOLUME
from basinframe.plans.hydrology.monthly import select_published_columns
from basinframe.plans.hydrology.readings import LEVEL
from basinframe.plans.master import matrix
from basinframe.plans.master.checks import check_layers
from basinframe.plans.master.layers import Layers, build_study_layers
from basinframe.plans.quality.monthly import rename_slot_columns, get_slot_names
from basinframe.runtime import run_concurrently, materialize, materialize_with_metrics
from basinframe.sinks import Artifacts, exact_names

# Maps audit operator metric names to the names reported by ``run_all``, where they differ.
_METRIC_NAMES = {"row_count": "rows", "column_count": "columns"}


@dataclass(frozen=True)
class _MergedLayers:
    """One basin's merged layers, with the metadata that maps columns to variable names."""

    layers: Layers
    with_gaps: DataFrame
    parameters: dict[str, str]
    missing_months: dict[str, int]

    @classmethod
    def of(cls, layers: Layers) -> _MergedLayers:
        counts = {
            "months": F.count("*"),
            **{name: F.count(name) for name in matrix.LAYER_COLUMNS},
        }
        (merged, metrics), parameters = run_concurrently(
            layers.basins.sparkSession,
            lambda: materialize_with_metrics(matrix.merge_layers(layers), counts),
            lambda: get_slot_names(layers.parameters),
        )
        month_count = metrics.pop("months")
        missing_months = {
            name: month_count - count for name, count in metrics.items() if count
        }
        used_params = {
            slot: parameters[slot] for slot in missing_months if slot in parameters
        }
        return cls(layers, merged, used_params, missing_months)

    def filled(self) -> DataFrame:
        return matrix.fill_layer_gaps(self.with_gaps)

    def with_context(self) -> DataFrame:
        return matrix.add_ocean_index(self.filled(), self.layers)

    def scaled(self) -> DataFrame:
        return matrix.scale_variables(matrix.impute_storage(self.with_context()))

    def variables(self, master: DataFrame) -> dict[str, str]:
        """Map each column of ``master`` that this basin uses to its variable name."""
        lab_names = {
            slot: matrix.LAB_PREFIX + name for slot, name in self.parameters.items()
        }
        context_cols = [
            name for name in matrix.CONTEXT_COLUMNS if name in master.columns
        ]
        return {
            name: lab_names.get(name, name)
            for name in (*self.missing_months, *context_cols)
        }

    def wide(self, master: DataFrame) -> DataFrame:
        name_map = self.variables(master)
        sorted_df = master.select("fecha", *name_map).sortWithinPartitions("fecha")
        return sorted_df.toDF("fecha", *name_map.values())

    def long(self, master: DataFrame) -> DataFrame:
        columns = [name for name in matrix.COLUMNS if name in master.columns]
        long_df = ops.melt(master, ["fecha"], columns, "variable_name", "valor")
        return _rename_variables(long_df, self.variables(master))


def _rename_variables(table: DataFrame, name_map: Mapping[str, str]) -> DataFrame:
    filtered = ops.filter_values(table, "variable_name", list(name_map))
    return (
        filtered.replace(dict(name_map), subset=["variable_name"])
        if name_map
        else filtered
    )


def master_fusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the study basin's climate, level and quality layers, merge by month and publish."""
    out = Artifacts(spark, output_dir)
    layers = build_study_layers(spark, data_dir, context=False)
    out.report(
        "layer_checks", {"checks": check_layers(layers).drop("cuenca").collect()}
    )
    merged = _MergedLayers.of(layers)
    master = materialize(merged.filled())
    name_map = merged.variables(master)
    out.report(
        "missing_months",
        {name_map[name]: n for name, n in merged.missing_months.items()},
    )
    out.write("master_fusion", merged.wide(master))
    return merged.long(master)


def master_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the ocean index and imputed reservoir storage to the master, publishing each version."""
    out = Artifacts(spark, output_dir)
    merged = _MergedLayers.of(build_study_layers(spark, data_dir))
    with_gaps = materialize(merged.with_context())
    imputed = matrix.impute_storage(with_gaps)
    metrics = {"missing_reservoir_months": F.count_if(F.col(VOLUME).isNull())}
    run_concurrently(
        spark,
        lambda: out.write("master_with_index", merged.wide(with_gaps.drop(VOLUME))),
        lambda: out.write(
            "master_with_reservoir_gaps", merged.wide(with_gaps), metrics=metrics
        ),
        lambda: out.write("master_enrichment", merged.wide(imputed), metrics=metrics),
    )
    return merged.long(imputed)


def _summary_stats(value: Column) -> Column:
    return F.struct(
        F.count_if(value.isNull()).alias("nulls"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the study basin's scaled monthly features, built from the five raw sources."""
    merged = _MergedLayers.of(build_study_layers(spark, data_dir))
    scaled = materialize(merged.scaled())
    summaries = {
        name: _summary_stats(fn.column(name))
        for name in merged.variables(scaled).values()
    }
    Artifacts(spark, output_dir).write(
        "training_matrix", merged.wide(scaled), metrics=summaries
    )
    return merged.long(scaled)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study basin's top six and bottom five features by correlation with river level."""
    merged = _MergedLayers.of(build_study_layers(spark, data_dir))
    scaled = merged.scaled()
    ranked = ops.target_correlations(scaled, matrix.COLUMNS, LEVEL, top=6, bottom=5)
    return _rename_variables(ranked, merged.variables(scaled))


def _audit_climate(master: DataFrame) -> DataFrame:
    features = [name for name in master.columns if name != "ano_mes"]
    return ops.audit_feature_matrix(master, features, expected=len(MASTER_FEATURES))


def _write_and_audit(
    out: Artifacts, name: str, table: DataFrame, audit: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    with exact_names(out.spark, table.columns):
        audit_df = audit(out.publish(name, table)).withColumnsRenamed(_METRIC_NAMES)
        metrics = ops.melt(audit_df, [], audit_df.columns, "metric", "metric_value")
        return materialize(metrics.select(F.lit(name).alias("artifact"), "*"))


def run_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the study basin's five artifacts from raw inputs, and return their audits.

    ``reports/run_all.json`` lists the paths and audits. Every run overwrites all five artifacts, so
    an interrupted job is safe to rerun.
    """
    out = Artifacts(spark, output_dir)
    layers = build_study_layers(spark, data_dir)
    merged = _MergedLayers.of(layers)
    climate_matrix = layers.climate.drop("cuenca").sortWithinPartitions("ano_mes")
    lab_matrix = rename_slot_columns(layers.quality, merged.parameters)
    audit_jobs = {
        "climate_master": (climate_matrix, _audit_climate),
        "hydrology_monthly": (select_published_columns(layers.level), ops.audit_table),
        "quality_monthly": (lab_matrix, ops.audit_table),
        "climate_index_monthly": (layers.index.orderBy("fecha"), ops.audit_table),
    }
    _, *audits = run_concurrently(
        spark,
        lambda: out.write("training_matrix", merged.wide(merged.scaled())),
        *[
            partial(_write_and_audit, out, name, *job)
            for name, job in audit_jobs.items()
        ],
    )
    result = ops.union_all(audits)
    report = {
        name: {"path": out.path(name)} for name in (*audit_jobs, "training_matrix")
    }
    for row in result.collect():
        report[row.artifact][row.metric] = row.metric_value
    out.report("run_all", report)
    return result
