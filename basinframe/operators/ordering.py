"""Skew-tolerant window operations over ordered series of any length.

A window processes a whole series in one task, which is fine for monthly or daily data but not for
the raw readings of a high-volume gauge. Long series are therefore range-partitioned into blocks of
roughly equal size. Each block is scanned independently, and a summary table with one row per block
propagates counts and boundary values between blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.skew import HeavyKeys, heavy_keys
from basinframe.runtime import materialize, get_parallelism

POSITION = "_position"
_BLOCK_KEY = ["_series", "_block"]


@dataclass(frozen=True)
class Series:
    """The partition keys and sort columns (ascending, nulls last) that define a table's series."""

    keys: Sequence[str]
    order: Sequence[str]
    heavy: HeavyKeys = HeavyKeys()

    def split_long(self, df: DataFrame) -> Series:
        """Return a copy that marks the heavy keys in ``df`` for splitting across tasks.

        Use this whenever series length is not bounded by the number of calendar periods. Only the
        key columns are read, so pass the raw table rather than a derived DataFrame.
        """
        return replace(self, heavy=heavy_keys(df, self.keys))

    @property
    def sort_order(self) -> list[Column]:
        return [col.asc_nulls_last() for col in fn.columns(self.order)]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*fn.columns(self.keys)).orderBy(*self.sort_order)


@dataclass(frozen=True)
class NearestValue:
    """The previous or next non-null ``value``, or its position if ``position`` is set."""

    side: Literal["before", "after"]
    value: Column
    position: bool = False

    @property
    def source(self) -> Column:
        return (
            F.when(self.value.isNotNull(), F.col(POSITION))
            if self.position
            else self.value
        )

    def find(self, source: Column, window: WindowSpec) -> Column:
        if self.side == "before":
            preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.last(source, ignorenulls=True).over(preceding_frame)
        # LEAD with IGNORE NULLS runs in linear time without a second sort, whereas an unbounded
        # following frame is rescanned for every row.
        lead_ignore_nulls_args = (F.lit(1), F.lit(None), F.lit(True))
        return F.call_function("lead", source, *lead_ignore_nulls_args).over(window)

    def at_edge(self) -> Column:
        """Aggregate a block's boundary value: its last non-null for "before", else its first."""
        agg_fn = F.max_by if self.side == "before" else F.min_by
        return agg_fn(self.source, F.when(self.value.isNotNull(), F.col(POSITION)))

    def in_series(self, block_result: Column) -> Column:
        """Convert a block-relative position to a series position. Values are unchanged."""
        return block_result + F.col("_offset") if self.position else block_result


@dataclass(frozen=True)
class SeriesAggregate:
    """The sum or the first non-null ``value`` over an entire series."""

    kind: Literal["sum", "first"]
    value: Column

    def find(self, source: Column, window: WindowSpec) -> Column:
        agg = F.sum(source) if self.kind == "sum" else F.first(source, ignorenulls=True)
        return agg.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )


@dataclass(frozen=True)
class ScanSpec:
    """The window columns to compute for each row of a series, keyed by output column name.

    ``POSITION`` is always added: the 1-based row number, or the running sum of ``weight``.
    """

    nearest: Mapping[str, NearestValue] = field(default_factory=dict)
    overall: Mapping[str, SeriesAggregate] = field(default_factory=dict)
    weight: Column | None = None

    def along(self, df: DataFrame, series: Series) -> DataFrame:
        """Add the requested columns to ``df``."""
        if not series.heavy:
            return self._within(df, series.window)
        is_heavy = series.heavy.match(series.keys)
        short_series_df = self._within(df.filter(~is_heavy), series.window)
        return short_series_df.unionByName(
            self._across_blocks(df.filter(is_heavy), series)
        )

    def _within(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        if self.weight is None:
            position = F.row_number().over(window)
        else:
            position = F.sum(self.weight).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
        exprs = {
            name: spec.find(spec.source, window) for name, spec in self.nearest.items()
        }
        exprs |= {
            name: agg.find(agg.value, window) for name, agg in self.overall.items()
        }
        return df.withColumn(POSITION, position.cast("long")).withColumns(exprs)

    def _across_blocks(self, df: DataFrame, series: Series) -> DataFrame:
        blocks = materialize(
            self._within(
                _partition_by_range(df, series), Series(_BLOCK_KEY, series.order).window
            )
        )
        carried = F.col("_carried")
        merged_cols = {name: carried[name] for name in self.overall}
        merged_cols[POSITION] = F.col(POSITION) + F.col("_offset")
        for name, spec in self.nearest.items():
            merged_cols[name] = F.coalesce(spec.in_series(F.col(name)), carried[name])
        joined_df = blocks.join(F.broadcast(self._carries(blocks)), _BLOCK_KEY)
        return joined_df.withColumns(merged_cols).drop(
            *_BLOCK_KEY, "_offset", "_carried"
        )

    def _carries(self, blocks: DataFrame) -> DataFrame:
        """Compute each block's offset and the values carried over from other blocks.

        The result has only a few rows per task, regardless of data size.
        """
        summaries = blocks.groupBy(*_BLOCK_KEY).agg(
            F.max(POSITION).alias("_length"),
            *[spec.at_edge().alias(name) for name, spec in self.nearest.items()],
            *[F.any_value(name).alias(name) for name in self.overall],
        )
        window = Window.partitionBy("_series").orderBy("_block")
        carried = {
            name: agg.find(F.col(name), window) for name, agg in self.overall.items()
        }
        for name, spec in self.nearest.items():
            carried[name] = spec.find(spec.in_series(F.col(name)), window)
        offsets = summaries.withColumn(
            "_offset", F.sum("_length").over(window) - F.col("_length")
        )
        return offsets.select(
            *_BLOCK_KEY, "_offset", F.struct(*fn.named(carried)).alias("_carried")
        )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add an ``_id`` tiebreaker so that rows with equal sort keys can span range partitions.

    Materializing keeps the ids stable on retries and avoids recomputation in the sampling pass.
    """
    return materialize(df.withColumn("_id", F.monotonically_increasing_id()))


def sort_evenly(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally with nulls last, splitting ties across partitions to avoid skew."""
    return (
        _with_row_ids(df).orderBy(*Series([], order_by).sort_order, "_id").drop("_id")
    )


def _partition_by_range(df: DataFrame, series: Series) -> DataFrame:
    """Range-partition rows into one block per task, tagged with ``_series`` and ``_block``."""
    keys = fn.columns(series.keys)
    num_partitions = get_parallelism(df.sparkSession)
    blocks = _with_row_ids(df).repartitionByRange(
        num_partitions, *keys, *series.sort_order, "_id"
    )
    tagged_df = blocks.withColumns(
        {"_series": F.struct(*keys), "_block": F.spark_partition_id()}
    )
    return tagged_df.drop("_id").repartitionById(num_partitions, "_block")
