"""Monthly water-quality series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe import study
from basinframe.plans.quality.samples import PARAMETER, filter_study_river, read_samples
from basinframe.runtime import materialize_with_metrics
from basinframe.sinks import Artifacts

# Top parameters differ between basins. Wide tables assign each basin's parameters to these columns
# in name order, so that all basins share one schema.
SLOTS = [f"lab_{number:02d}" for number in range(1, study.TOP_PARAMETERS + 1)]


def select_study_samples(samples: DataFrame) -> DataFrame:
    """Select the study river's results and overwrite their basin with the study basin."""
    return filter_study_river(samples).withColumn(
        "cuenca", F.lit(study.of(samples).basin)
    )


def get_top_parameters(samples: DataFrame) -> ops.Lookup:
    """Return each basin's most sampled parameters, with ``slot`` numbered in name order."""
    basin_samples = ops.filter_present(samples, ["cuenca"])
    top_params = ops.top_categories(basin_samples, PARAMETER, len(SLOTS), ["cuenca"])
    slot = F.row_number().over(ops.Series(["cuenca"], [PARAMETER]).window)
    return ops.Lookup(top_params.select("cuenca", PARAMETER, slot.alias("slot")))


def select_top_results(
    samples: DataFrame, top_params: ops.Lookup, *, clean_text: bool = True
) -> DataFrame:
    """Select dated, numeric results (``valor``) for each basin's top parameters, by ``slot``.

    If ``clean_text`` is false, results in lab notation such as ``<0,5`` are dropped as non-numeric.
    """
    results = samples.select(
        "cuenca", PARAMETER, "fecha", F.col("resultado").alias("valor")
    )
    top_results = top_params.join(results, ["cuenca", PARAMETER], "inner").drop(
        PARAMETER
    )
    cast_options = {"measurements" if clean_text else "numbers": ["valor"]}
    typed = ops.coerce_types(top_results, times=["fecha"], **cast_options)
    return ops.filter_present(typed, ["fecha", "valor"])


def aggregate_monthly_means(
    results: DataFrame, skewed_keys: ops.HeavyKeys | None = None
) -> DataFrame:
    """Compute each parameter's mean per sampled month, dated at month start.

    If ``skewed_keys`` is given, the means are materialized and partitioned by basin.
    """
    return ops.monthly_mean_of_means(
        results, "fecha", "valor", ["cuenca", "slot"], heavy=skewed_keys
    )


def build_monthly_series(
    results: DataFrame, skewed_keys: ops.HeavyKeys | None = None
) -> DataFrame:
    """Compute monthly parameter means, dated at month end and interpolated per basin date range."""
    return interpolate_monthly_means(aggregate_monthly_means(results, skewed_keys))


def interpolate_monthly_means(means: DataFrame) -> DataFrame:
    """Interpolate the output of ``aggregate_monthly_means`` over each basin's date range.

    The returned rows are dated at month end.
    """
    date_bounds = {"first": F.min("fecha"), "last": F.max("fecha")}
    filled = ops.complete_periods(
        ops.with_group_stats(means, ["cuenca"], date_bounds, bounded=True),
        ["cuenca", "slot"],
        "fecha",
        interpolate=["valor"],
        span=(F.col("first"), F.col("last")),
    )
    return filled.withColumn("fecha", F.last_day("fecha")).drop(*date_bounds)


def pivot_slots(monthly_df: DataFrame) -> DataFrame:
    """Pivot to one row per basin and month, with the parameters in the ``SLOTS`` columns."""
    numbers = range(1, len(SLOTS) + 1)
    return ops.pivot_series(
        monthly_df,
        ["cuenca", "fecha"],
        "slot",
        numbers,
        ["valor"],
        name=lambda _, n: SLOTS[n - 1],
    )


def _with_parameters(monthly_df: DataFrame, top_params: ops.Lookup) -> DataFrame:
    return top_params.join(monthly_df, ["cuenca", "slot"], bounded=True)


def get_slot_names(top_params: DataFrame) -> dict[str, str]:
    """Map slot columns to parameter names, given the top parameters of a single basin."""
    return {SLOTS[row.slot - 1]: row[PARAMETER] for row in top_params.collect()}


def rename_slot_columns(matrix: DataFrame, parameters: Mapping[str, str]) -> DataFrame:
    """Select the given slots from one basin's matrix and rename them to their parameter names."""
    names = [
        "fecha (parameter)" if name == "fecha" else name for name in parameters.values()
    ]
    return (
        matrix.select("fecha", *parameters)
        .sortWithinPartitions("fecha")
        .toDF("fecha", *names)
    )


def quality_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clean_text: bool = False,
) -> DataFrame:
    """Publish and check the study river's gap-free matrix of its ten most sampled parameters."""
    samples = select_study_samples(read_samples(spark, data_dir))
    top_params = get_top_parameters(samples)
    filled = build_monthly_series(
        select_top_results(samples, top_params, clean_text=clean_text)
    )
    series, metrics = materialize_with_metrics(
        _with_parameters(filled, top_params),
        {"used": F.collect_set(F.struct("slot", PARAMETER))},
    )
    parameters = {SLOTS[slot - 1]: name for slot, name in sorted(metrics["used"])}
    matrix = rename_slot_columns(pivot_slots(series), parameters)
    param_count_rule = ops.Rule.equals(
        "parameters", F.lit(len(parameters)), study.TOP_PARAMETERS
    )
    out = Artifacts(spark, output_dir)
    out.write(
        "quality_monthly", matrix, rules=[ops.Rule.no_nulls(matrix), param_count_rule]
    )
    return series.select("fecha", PARAMETER, "valor")


def basin_quality_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every basin's gap-free monthly series of its ten most sampled parameters."""
    samples = read_samples(spark, data_dir)
    top_params = get_top_parameters(samples)
    filled = build_monthly_series(select_top_results(samples, top_params))
    series = _with_parameters(filled, top_params).select(
        "cuenca", "fecha", PARAMETER, "valor"
    )
    return Artifacts(spark, output_dir).publish("basin_quality_monthly", series)


def pivot_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each basin's monthly means of the ten most sampled parameters overall.

    Gaps are not filled. ``parameters`` lists the parameter in each slot, most sampled first.
    """
    samples = read_samples(spark, data_dir)
    top_params = ops.top_categories(samples, PARAMETER, len(SLOTS)).orderBy("ranking")
    names = F.lit([row[PARAMETER] for row in top_params.collect()]).cast(
        "array<string>"
    )
    slot = F.get(
        F.lit(SLOTS), F.array_position(names, F.col(PARAMETER)).cast("int") - 1
    )
    results = samples.select("cuenca", "fecha", "resultado", slot.alias("slot"))
    typed = ops.coerce_types(results, measurements=["resultado"], times=["fecha"])
    matrix = ops.pivot_monthly_mean(
        typed, "fecha", "slot", SLOTS, "resultado", ["cuenca"]
    )
    return matrix.withColumn("parameters", names)


def period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean lab result per month, municipality and parameter."""
    results = read_samples(spark, data_dir).withColumnRenamed("resultado", "valor")
    typed = ops.coerce_types(results, measurements=["valor"], times=["fecha"])
    means = ops.period_mean(typed, "fecha", ["valor"], ["municipio", PARAMETER])
    return means.select("fecha", "municipio", PARAMETER, "valor")
