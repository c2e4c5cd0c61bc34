"""Clean the monthly climate panel and derive model features from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.sinks import Artifacts
from basinframe.sources import read_table

NODE_KEY = ["cuenca", "nodo"]
NODE_SERIES = ops.Series(NODE_KEY, ["ano_mes"])

RAIN, RAIN_LAG = "precipitacion_mm", "prec_lag1"
SHORT_NAMES = {RAIN: "prec", "temp_max_c": "tmax", "temp_min_c": "tmin"}
MEASURES = list(SHORT_NAMES)
FEATURES = [*MEASURES, RAIN_LAG, *[f"{name}_diff" for name in MEASURES]]

# The provider's sentinel for missing values.
FILL_VALUE = -999.0


def _node_column(measure: str, node: str) -> str:
    return f"{measure}_{node.lower()}"


MASTER_FEATURES = [
    _node_column(name, node) for name in (RAIN, RAIN_LAG) for node in study.NODES
]


def clean_panel(climate_df: DataFrame) -> DataFrame:
    """Drop invalid months, add the ``fecha`` date and replace NaN and infinities with null."""
    finite_measures = {name: fn.finite(F.col(name)) for name in MEASURES}
    cleaned_cols = {
        "fecha": fn.year_month_to_date(F.col("ano_mes"), strict=False),
        **finite_measures,
    }
    return ops.filter_valid_year_month(climate_df, "ano_mes").withColumns(cleaned_cols)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the node climate table."""
    return clean_panel(read_table(spark, data_dir, "node_climate"))


def nullify_negative_rain(panel: DataFrame) -> DataFrame:
    """Replace negative rainfall, including the fill value, with null."""
    return panel.withColumn(RAIN, F.when(F.col(RAIN) >= 0, F.col(RAIN)))


def build_features(panel: DataFrame) -> DataFrame:
    """Add unscaled differences and a rainfall lag, then min-max scale measures and lag per basin."""
    diffs_df = ops.add_diffs(panel, NODE_SERIES, MEASURES)
    lagged_df = ops.add_lags(diffs_df, NODE_SERIES, {RAIN_LAG: RAIN})
    scaled_df = ops.minmax_scale(lagged_df, [*MEASURES, RAIN_LAG], ["cuenca"])
    return scaled_df.select(*NODE_KEY, "ano_mes", "fecha", *FEATURES)


def _with_rain_lag(panel: DataFrame) -> DataFrame:
    """Add the rainfall lag, failing on duplicate months per node, which would make it ambiguous."""
    lagged_df = ops.add_lags(
        panel, NODE_SERIES, {RAIN_LAG: RAIN, "previous_month": "ano_mes"}
    )
    is_duplicate = F.col("previous_month") == F.col("ano_mes")
    duplicate_error = F.raise_error(
        F.format_string("%s/%s has month %d twice", *NODE_KEY, "ano_mes")
    )
    return lagged_df.filter(F.when(is_duplicate, duplicate_error).otherwise(True))


def _pivot_nodes(
    panel: DataFrame,
    value_fn: Callable[[Column, Column, Column], Column],
    fit_on: Column | bool,
) -> DataFrame:
    """Pivot to one row per basin and month, applying ``value_fn(value, basin_min, basin_max)``.

    The pivot runs first and also aggregates each month's min and max. Window partitions then hold
    one row per month regardless of the basin's node count, and no join is needed.
    """
    measures = [RAIN, RAIN_LAG]
    group_keys = ["cuenca", "ano_mes"]
    monthly_aggs = {}
    basin_aggs = {}
    feature_cols = {}
    for name in measures:
        min_col = f"basin_min_{name}"
        max_col = f"basin_max_{name}"
        monthly_aggs |= {f"min_{name}": F.min(name), f"max_{name}": F.max(name)}
        basin_aggs[min_col] = F.min(F.when(F.lit(fit_on), F.col(f"min_{name}")))
        basin_aggs[max_col] = F.max(F.when(F.lit(fit_on), F.col(f"max_{name}")))
        for column in (_node_column(name, node) for node in study.NODES):
            feature_cols[column] = value_fn(*fn.columns([column, min_col, max_col]))

    lagged_df = _with_rain_lag(panel).fillna(0.0, measures)
    wide_df = ops.pivot_series(
        lagged_df,
        group_keys,
        "nodo",
        study.NODES,
        measures,
        name=_node_column,
        extra=monthly_aggs,
    )
    with_stats_df = ops.with_group_stats(wide_df, ["cuenca"], basin_aggs, bounded=True)
    return with_stats_df.select(*group_keys, *fn.named(feature_cols))


def build_master(panel: DataFrame) -> DataFrame:
    """Pivot scaled node rainfall and lag to one row per basin and month; missing nodes get 0."""
    return _pivot_nodes(panel, fn.unit_scale, True).fillna(0.0, MASTER_FEATURES)


def unscaled_master(panel: DataFrame, fit_on: Column) -> DataFrame:
    """Build the master table in mm; missing nodes get the basin minimum over ``fit_on`` months."""
    return _pivot_nodes(
        panel, lambda value, basin_min, _: F.coalesce(value, basin_min), fit_on
    )


def climate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly node features: differences, lagged rainfall and measures scaled per basin."""
    return build_features(read_panel(spark, data_dir))


def climate_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and audit every basin's month-by-node matrix of scaled rainfall and its lag."""
    master_df = build_master(read_panel(spark, data_dir))
    features = [name for name in master_df.columns if name not in ("cuenca", "ano_mes")]
    metrics = ops.feature_metrics(master_df, features, expected=len(MASTER_FEATURES))
    return Artifacts(spark, output_dir).publish(
        "climate_master", master_df, metrics=metrics
    )


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each basin's four nodes into unscaled columns, keeping only months common to all."""
    return ops.align_series(
        ops.filter_values(read_panel(spark, data_dir), "nodo", study.NODES),
        ["cuenca", "ano_mes"],
        "nodo",
        study.NODES,
        MEASURES,
        name=lambda measure, node: _node_column(SHORT_NAMES[measure], node),
    )


def assign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dates by row number within each node and flag period mismatches caused by gaps."""
    monthly_df = read_panel(spark, data_dir).select(*NODE_KEY, "ano_mes", "fecha")
    frequencies = {"week_date": "week", "month_date": "month"}
    calendar_df = ops.assign_calendar(
        monthly_df, NODE_SERIES, study.PERIOD_START, frequencies, row_number="row_no"
    )
    return calendar_df.select(
        *NODE_KEY,
        "ano_mes",
        "row_no",
        "week_date",
        fn.month_start(F.col("week_date")).alias("week_month"),
        "month_date",
        (F.col("month_date") == F.col("fecha")).alias("matches_period"),
    )


def scale_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all numeric columns except the period to [0, 1] over the whole node table."""
    return ops.scale_numeric_columns(
        read_table(spark, data_dir, "node_climate"), ["ano_mes"]
    )


def zscore_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each node's measures to mean 0 and standard deviation 1."""
    scaled_df = ops.zscore_scale(
        read_panel(spark, data_dir), MEASURES, NODE_KEY, bounded=True
    )
    return scaled_df.select(
        *NODE_KEY, "ano_mes", *[F.col(name).alias(f"{name}_z") for name in MEASURES]
    )


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's deviation from the seasonal mean for its node and measure."""
    # Repartition first to shuffle a third as many rows. Unlike unpivot, stack preserves partitioning.
    partitioned_df = read_panel(spark, data_dir).repartition(*NODE_KEY)
    stack_args = [arg for name in MEASURES for arg in (F.lit(name), F.col(name))]
    stack_expr = F.stack(F.lit(len(MEASURES)), *stack_args).alias(
        "measure_name", "valor"
    )
    long_df = partitioned_df.select(*NODE_KEY, "ano_mes", "fecha", stack_expr)
    valid_df = long_df.filter(F.col("valor") != FILL_VALUE)
    keys = [*NODE_KEY, "measure_name"]
    return ops.seasonal_anomalies(valid_df, "fecha", "valor", keys, bounded=True).drop(
        "fecha"
    )
