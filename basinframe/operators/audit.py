"""Data quality audits that report findings without failing the job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from basinframe import functions as fn
from basinframe.operators.reshape import melt
from basinframe.runtime import repartition_if_large

# Ignore range violations that disappear when a scaled value is rounded to nine decimal places.
_RANGE_TOLERANCE = 5e-10


def _is_missing(df: DataFrame, name: str) -> Column:
    value = fn.column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def _count_cells(conditions: Iterable[Column]) -> Column:
    return sum(map(F.count_if, conditions), F.lit(0).cast("long"))


def null_cells(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return an aggregate that counts null or NaN cells in ``columns`` (default: all columns)."""
    return _count_cells(
        _is_missing(df, name) for name in (df.columns if columns is None else columns)
    )


def cells_outside_unit_range(columns: Sequence[str]) -> Column:
    """Return an aggregate that counts cells outside [0, 1], ignoring missing values."""
    return _count_cells(
        ~F.isnan(value) & (F.abs(value - 0.5) >= 0.5 + _RANGE_TOLERANCE)
        for value in fn.columns(columns)
    )


def audit_table(
    df: DataFrame, keys: Sequence[str] = (), extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count rows, columns, missing cells and duplicate rows, overall or per key.

    The duplicate count excludes first occurrences and treats null and NaN as equal. ``extra``
    aggregates are computed over the deduplicated rows.
    """
    normalized_cols = [
        F.when(~_is_missing(df, name), fn.column(name)).alias(name)
        for name in df.columns
    ]
    normalized_df = repartition_if_large(df.select(*normalized_cols), df.columns)
    distinct_df = normalized_df.groupBy(*fn.columns(df.columns)).agg(
        F.count("*").alias("_copies")
    )
    occurrences = F.col("_copies")
    null_count = sum(value.isNull().cast("long") for value in fn.columns(df.columns))

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return distinct_df.groupBy(*fn.columns(keys)).agg(
        sum_or_zero(occurrences).alias("row_count"),
        F.lit(len(df.columns)).cast("long").alias("column_count"),
        sum_or_zero(null_count * occurrences).alias("null_values"),
        sum_or_zero(occurrences - 1).alias("duplicate_rows"),
        *fn.named(extra or {}),
    )


def null_profile(df: DataFrame, *, only_incomplete: bool = False) -> DataFrame:
    """Compute ``null_values`` and ``row_count`` for each ``column_name`` in a single pass."""
    null_counts = {name: F.count_if(_is_missing(df, name)) for name in df.columns}
    wide_df = df.agg(F.count("*").alias("_rows"), *fn.named(null_counts))
    profile_df = melt(
        wide_df, ["_rows"], df.columns, "column_name", "null_values"
    ).select("column_name", "null_values", F.col("_rows").alias("row_count"))
    return (
        profile_df.filter(F.col("null_values") > 0) if only_incomplete else profile_df
    )


def feature_metrics(
    df: DataFrame, features: Sequence[str], expected: int | None = None
) -> dict[str, Column]:
    """Return aggregates for a scaled feature matrix's shape, null count and out-of-range count."""
    shape = {"feature_columns": len(features), "expected_feature_columns": expected}
    return {
        "row_count": F.count("*"),
        **{
            name: F.lit(size).cast("long")
            for name, size in shape.items()
            if size is not None
        },
        "null_values": null_cells(df, features),
        "outside_0_1_range": cells_outside_unit_range(features),
    }


def audit_feature_matrix(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    *,
    expected: int | None = None,
) -> DataFrame:
    """Compute ``feature_metrics`` for a feature matrix, overall or per key."""
    return df.groupBy(*fn.columns(keys)).agg(
        *fn.named(feature_metrics(df, features, expected))
    )


@dataclass(frozen=True)
class Rule:
    """A named aggregate and the predicate it must satisfy. A null aggregate fails the rule."""

    name: str
    observed: Column
    test: Callable[[Column], Column]

    @classmethod
    def equals(cls, name: str, observed: Column, expected: float) -> Rule:
        return cls(name, observed, lambda value: value == expected)

    @classmethod
    def at_most(cls, name: str, observed: Column, limit: float) -> Rule:
        return cls(name, observed, lambda value: value <= limit)

    @classmethod
    def no_nulls(cls, df: DataFrame) -> Rule:
        return cls.equals("no_nulls", null_cells(df), 0)

    @classmethod
    def unit_range(cls, columns: Sequence[str]) -> Rule:
        return cls.equals("unit_range", cells_outside_unit_range(columns), 0)

    @property
    def outcome(self) -> Column:
        """The rule result as an aggregate struct of ``rule_name``, ``observed`` and ``passed``."""
        return F.struct(
            F.lit(self.name).alias("rule_name"),
            self.observed.cast("double").alias("observed"),
            F.coalesce(self.test(self.observed), F.lit(False)).alias("passed"),
        )


def quality_gate(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all rules in a single aggregation, overall or per key."""
    outcomes = F.array(*[rule.outcome for rule in rules]).alias("_outcomes")
    outcomes_df = df.groupBy(*fn.columns(keys)).agg(outcomes)
    return outcomes_df.select(*fn.columns(keys), F.inline_outer("_outcomes"))


@dataclass(frozen=True)
class Stage:
    """A filter stage to reconcile. Rows matching ``keeps`` should have a non-null ``value``."""

    name: str
    keeps: Column
    value: Column


def reconcile_counts(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Count rows before and after each filter in a chain, and remaining rows with a null value."""
    stage_counts, input_filter = [], F.lit(True)
    for stage in stages:
        output_filter = input_filter & stage.keeps
        stage_counts.append(
            F.struct(
                F.lit(stage.name).alias("stage"),
                F.count_if(input_filter).alias("rows_before"),
                F.count_if(output_filter).alias("rows_after"),
                F.count_if(output_filter & stage.value.isNull()).alias(
                    "rows_without_value"
                ),
            )
        )
        input_filter = output_filter
    return df.agg(F.array(*stage_counts).alias("_stages")).select(
        F.inline_outer("_stages")
    )


def reconcile_merge(
    name: str, before_df: DataFrame, after_df: DataFrame, value_col: str
) -> DataFrame:
    """Compute the ``reconcile_counts`` metrics for a join, which can both add and drop rows."""
    counts_df = reconcile_counts(
        after_df, [Stage(name, F.lit(True), fn.column(value_col))]
    )
    return counts_df.withColumn("rows_before", before_df.agg(F.count("*")).scalar())
