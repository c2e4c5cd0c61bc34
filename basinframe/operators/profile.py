"""Data profiling: row counts, value ranges and distinct values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from basinframe import functions as fn
from basinframe.operators.filters import filter_present
from basinframe.operators.reshape import melt
from basinframe.operators.skew import lookup
from basinframe.runtime import materialize

# A theta sketch keeps the 2^14 smallest hashes: exact up to that count, then about 0.8% error.
_SKETCH_SIZE_LOG2 = 14
_MERGE_TASKS = 256


def count_by(
    df: DataFrame, keys: Sequence[str], extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``row_count`` and any ``extra_aggs`` per key, dropping rows with a null key."""
    aggregates = {"row_count": F.count("*"), **(extra_aggs or {})}
    return (
        filter_present(df, keys).groupBy(*fn.columns(keys)).agg(*fn.named(aggregates))
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null ``distinct_value`` per key and ``column_name``."""
    long_df = melt(df, keys, columns, "column_name", "distinct_value")
    return filter_present(long_df, [*keys, "distinct_value"]).distinct()


def value_range(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``min_<name>`` and ``max_<name>`` per key for each time or measure column."""
    aggregates = {}
    for name in columns:
        value = fn.column(name)
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            value = fn.finite(value)
        aggregates.update({f"min_{name}": F.min(value), f"max_{name}": F.max(value)})
    return (
        filter_present(df, keys).groupBy(*fn.columns(keys)).agg(*fn.named(aggregates))
    )


def completeness_matrix(
    df: DataFrame, keys: Sequence[str], period: str, measure: str, *, count: str
) -> DataFrame:
    """Count finite values per key for every period in ``df``, with 0 where a key has none."""
    period_col = fn.column(period)
    agg = F.count(fn.finite(fn.column(measure))).alias("_values")
    counts = materialize(
        filter_present(df, [period]).groupBy(*fn.columns(keys), period_col).agg(agg)
    )
    per_key = counts.groupBy(*fn.columns(keys)).agg(
        F.map_from_entries(F.collect_list(F.struct(period_col, "_values"))).alias(
            "_counts"
        )
    )
    calendar = counts.agg(F.collect_set(period_col).alias("_periods"))
    grid_df = lookup(per_key, calendar, []).withColumn(
        period, F.explode_outer("_periods")
    )
    value_count = F.coalesce(F.try_element_at("_counts", period_col), F.lit(0))
    return grid_df.select(*fn.columns(keys), period_col, value_count.alias(count))


def distinct_counts_approx(
    df: DataFrame, group_col: str, distinct_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute an exact ``row_count`` and approximate distinct counts per group and in total.

    ``distinct_cols`` maps each output column to the columns whose combinations it counts. The grand
    total row has a null group and merges the per-group sketches, so the table is scanned once.
    Estimates are unaffected by row order or duplicates.
    """
    sketches = {
        name: F.theta_sketch_agg(
            F.xxhash64(*fn.columns(source_cols)), _SKETCH_SIZE_LOG2
        )
        for name, source_cols in distinct_cols.items()
    }
    estimates = {
        name: F.theta_sketch_estimate(
            F.theta_union_agg(fn.column(name), _SKETCH_SIZE_LOG2)
        )
        for name in distinct_cols
    }
    # Each input partition emits a sketch per group. Salt to distribute the merge over two stages.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _MERGE_TASKS)
    return (
        count_by(salted_df, [group_col, "_salt"], sketches)
        .rollup(fn.column(group_col))
        .agg(F.sum("row_count").alias("row_count"), *fn.named(estimates))
    )
