"""Incrementally update monthly station levels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.plans.hydrology.readings import (
    LEVEL,
    POSITION,
    STATION,
    TIME,
    filter_valid_readings,
)
from basinframe.runtime import materialize_with_metrics
from basinframe.sinks import MergedTable, StreamOutputs
from basinframe.sources import stream_table

# Everything received before this time is one initial load; after it, each month is a load.
INITIAL_LOAD_END = "2026-01-01"


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _merge_partial_aggregates(partials: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge monthly aggregates, keeping sums and counts so that late readings can be added."""
    months = partials.groupBy(*extra_keys, STATION, "fecha").agg(
        F.sum("readings").alias("readings"),
        F.sum("level_sum").alias("level_sum"),
        F.max("last_recibido").alias("last_recibido"),
    )
    return months.withColumn(LEVEL, F.col("level_sum") / F.col("readings"))


def _aggregate_months_by_load(levels: DataFrame) -> DataFrame:
    """Aggregate readings by ``load``, station and month. Loads are numbered in arrival order."""
    received_at = F.col("recibido")
    load_id = F.when(received_at < _timestamp_literal(INITIAL_LOAD_END), 0).otherwise(
        fn.month_number(received_at)
    )
    partials = filter_valid_readings(levels).select(
        load_id.alias("load"),
        STATION,
        fn.month_start(F.col(TIME)).alias("fecha"),
        F.lit(1).alias("readings"),
        F.col(LEVEL).alias("level_sum"),
        received_at.alias("last_recibido"),
    )
    return _merge_partial_aggregates(partials, "load")


def merge_loads(table: MergedTable, levels: DataFrame, batch: int) -> None:
    """Merge a micro-batch's loads into ``table``, oldest first, scanning the input only once.

    Each commit records its batch and load IDs, so committed loads are skipped on restart.
    """
    pending, metrics = materialize_with_metrics(
        _aggregate_months_by_load(levels), {"loads": F.collect_set("load")}
    )
    for load_id in sorted(metrics["loads"]):
        changes = pending.filter(F.col("load") == load_id).drop("load")
        table.merge(
            changes,
            lambda existing, new: _merge_partial_aggregates(existing.unionByName(new)),
            [batch, load_id],
        )


def hydrology_incremental_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new loads, including late-arriving readings, into the stored monthly station levels.

    New data is tracked by file, not by timestamp, so a file is processed however late it arrives.
    """
    stream = stream_table(spark, data_dir, "river_levels").drop(*POSITION)
    with StreamOutputs(spark, output_dir) as out:
        months = _aggregate_months_by_load(stream).drop("load")
        table = out.table("station_monthly_levels", months, F.year("fecha"))
        out.each_batch("station_monthly_levels", stream, partial(merge_loads, table))
    return table.read().select(STATION, "fecha", "readings", LEVEL, "last_recibido")
