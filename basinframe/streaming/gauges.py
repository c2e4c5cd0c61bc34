"""Streaming jobs for the gauge feed, which contains late, out-of-order and duplicate readings.

Each job returns its persisted result. See ``StreamOutputs`` for the ``every`` parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.plans.hydrology.monthly import aggregate_basin_levels
from basinframe.plans.hydrology.readings import (
    LEVEL,
    POSITION,
    STATION,
    TIME,
    TYPED_FIELDS,
    read_levels,
    deduplicate_readings,
    typed_readings,
    filter_valid_readings,
)
from basinframe.runtime import (
    cached,
    empty_table,
    repartition_if_large,
    estimate_task_count,
)
from basinframe.sinks import StreamOutputs
from basinframe.sources import read_table, stream_table

GLOBAL_BOUNDS = ops.Box(lat_min=-90, lat_max=90, lon_min=-180, lon_max=180)

_READING_KEYS = [STATION, TIME]
# Maximum micro-batch size, in estimated tasks, for a broadcast join with previously seen readings.
_BROADCAST_TASKS = 4


def _read_level_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "river_levels")


def validate_readings(levels: DataFrame) -> DataFrame:
    """Parse readings and add a validation ``verdict``, keeping raw strings as ``<field>_text``."""
    raw_columns = {f"{name}_text": F.col(name) for name in TYPED_FIELDS}
    has_valid_coordinates = F.coalesce(
        GLOBAL_BOUNDS.contains(*fn.columns(POSITION)), F.lit(False)
    )
    verdict = (
        F.when(F.col(TIME).isNull(), "bad_time")
        .when(~has_valid_coordinates, "bad_coordinates")
        .when(F.col(LEVEL).isNull(), "bad_level")
        .when(F.col(LEVEL) > study.of(levels).max_level, "over_limit")
        .otherwise("accepted")
    )
    return typed_readings(levels.withColumns(raw_columns), position=True).withColumn(
        "verdict", verdict
    )


def stream_level_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Parse and validate incoming readings, storing valid rows and quarantining the rest."""
    validated = validate_readings(_read_level_stream(spark, data_dir))
    is_valid = F.col("verdict") == "accepted"
    columns = [STATION, *TYPED_FIELDS, "recibido", "verdict"]
    with StreamOutputs(spark, output_dir, every) as out:
        accepted = out.table(
            "accepted_readings", validated.select(*columns), F.year(TIME)
        )
        quarantine = out.table("quarantined_readings", validated)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                accepted.append(batch.filter(is_valid).select(*columns), batch_id)
                quarantine.append(batch.filter(~is_valid), batch_id)

        raw_columns = {
            f"{name}_text": F.when(~is_valid, F.col(f"{name}_text"))
            for name in TYPED_FIELDS
        }
        out.each_batch(
            "level_ingest", validated.withColumns(raw_columns), process_batch
        )
    return accepted.read().unionByName(quarantine.read().select(*columns))


def _combine_monthly_levels(*parts: DataFrame) -> DataFrame:
    weighted_mean = F.sum(F.col(LEVEL) * F.col("readings")) / F.sum("readings")
    by_month = ops.union_all(parts).groupBy("cuenca", "fecha")
    return by_month.agg(F.sum("readings").alias("readings"), weighted_mean.alias(LEVEL))


def stream_basin_monthly_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly mean levels per basin. Late readings update their event-time month."""
    basins = read_table(spark, data_dir, "basins")
    schema = StructType.fromDDL(
        f"cuenca string, fecha date, readings long, {LEVEL} double"
    )
    with StreamOutputs(spark, output_dir, every) as out:
        table = out.table("basin_levels", empty_table(spark, schema), F.year("fecha"))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            monthly_levels = aggregate_basin_levels(batch, basins).withColumn(
                "fecha", F.last_day("fecha")
            )
            table.merge(monthly_levels, _combine_monthly_levels, batch_id)

        out.each_batch(
            "basin_levels",
            _read_level_stream(spark, data_dir).select(*TYPED_FIELDS),
            process_batch,
        )
    return table.read()


def _aggregate_deliveries(*parts: DataFrame) -> DataFrame:
    """Merge delivery counts and min/max arrival times and levels for each reading."""
    return (
        repartition_if_large(ops.union_all(parts), _READING_KEYS)
        .groupBy(*_READING_KEYS)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *[F.min(name).alias(name) for name in ("first_recibido", "lowest")],
            *[F.max(name).alias(name) for name in ("last_recibido", "highest")],
        )
    )


def _find_redelivered_readings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``existing`` rows with a key in ``incoming``, shuffling only for large batches."""
    if estimate_task_count(incoming) <= _BROADCAST_TASKS:
        return existing.join(F.broadcast(incoming), _READING_KEYS, "left_semi")
    return repartition_if_large(existing, _READING_KEYS).join(
        incoming, _READING_KEYS, "left_semi"
    )


def stream_duplicate_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Report duplicate readings, however far apart they arrive, and flag conflicting levels.

    Previously seen readings are kept in a table in shared storage, partitioned by observation
    month, rather than in executor state. Each micro-batch reads only the months it touches. Writes
    are append-only: the batch adds its own readings and updated totals for any duplicates.
    """
    deliveries = ops.filter_time_range(
        typed_readings(_read_level_stream(spark, data_dir)), TIME
    ).select(
        STATION,
        TIME,
        F.lit(1).alias("deliveries"),
        *[
            F.col("recibido").alias(name)
            for name in ("first_recibido", "last_recibido")
        ],
        *[F.col(LEVEL).alias(name) for name in ("lowest", "highest")],
    )
    empty_totals = _aggregate_deliveries(empty_table(spark, deliveries.schema))
    with StreamOutputs(spark, output_dir, every) as out:
        seen = out.table("seen_readings", empty_totals, fn.month_number(F.col(TIME)))
        duplicates = out.table("repeated_readings", empty_totals)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(_aggregate_deliveries(batch)) as incoming:
                totals = incoming
                if seen.exists:
                    totals = _aggregate_deliveries(
                        incoming,
                        _find_redelivered_readings(
                            seen.read_around(incoming), incoming
                        ),
                    )
                # Write to `seen` last so that a retried batch is not counted as its own duplicate.
                duplicates.append(totals.filter(F.col("deliveries") > 1), batch_id)
                seen.append(incoming, batch_id)

        out.each_batch("repeated_readings", deliveries, process_batch)
    has_conflict = F.coalesce(F.col("lowest") < F.col("highest"), F.lit(False)).alias(
        "conflicting"
    )
    latest = F.max(
        F.struct("deliveries", "first_recibido", "last_recibido", has_conflict)
    )
    by_reading = repartition_if_large(duplicates.read(), _READING_KEYS).groupBy(
        *_READING_KEYS
    )
    return by_reading.agg(latest.alias("latest")).select(*_READING_KEYS, "latest.*")


def stream_load_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain a pass/fail status per daily load, checking for nulls and levels over the limit."""
    readings = typed_readings(_read_level_stream(spark, data_dir), position=True)
    totals = readings.groupBy(F.col("recibido").cast("date").alias("load_day")).agg(
        F.count("*").alias("row_count"),
        ops.null_cells(readings, TYPED_FIELDS).alias("null_values"),
        F.count_if(F.col(LEVEL) > study.of(spark).max_level).alias("over_limit"),
        F.max(LEVEL).alias("max_level"),
    )
    daily_status = totals.withColumn(
        "passed", (F.col("null_values") == 0) & (F.col("over_limit") == 0)
    )

    with StreamOutputs(spark, output_dir, every) as out:
        table = out.table("load_gate", daily_status)

        def process_batch(updates: DataFrame, _: int) -> None:
            table.upsert(updates, ["load_day"])
            no_failures_rule = ops.Rule.equals("no_failed_days", F.count("*"), 0)
            out.write(
                "failed_load_days",
                table.read().filter(~F.col("passed")),
                rules=[no_failures_rule],
            )

        out.each_batch("load_gate", daily_status, process_batch)
    return table.read()


def stream_scaled_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Min-max scale new readings with limits fitted once per station; flag out-of-range values."""
    cutoff = F.lit(study.LEVEL_VALIDATION_START).cast("timestamp_ntz")
    history = filter_valid_readings(
        read_levels(spark, data_dir).filter(F.col("recibido") < cutoff)
    )
    incoming = filter_valid_readings(
        _read_level_stream(spark, data_dir).filter(F.col("recibido") >= cutoff)
    )
    limits = ops.fit_minmax(history, [LEVEL], [STATION])

    with StreamOutputs(spark, output_dir, every) as out:
        if not out.exists("level_limits"):
            out.write("level_limits", limits)
        stored_limits = out.read("level_limits", limits.schema)
        scaled = ops.apply_minmax(
            incoming.select(STATION, TIME, LEVEL), stored_limits, [LEVEL], [STATION]
        )
        scaled = scaled.withColumnRenamed(f"{LEVEL}_outside", "outside_history")
        out.append("scaled_levels", scaled)
    return out.read("scaled_levels", scaled.schema)


def get_latest_levels(readings: DataFrame) -> DataFrame:
    """Return one row per station with its two latest observations, newest first, in ``recent``."""
    latest_readings = ops.sort_head(
        deduplicate_readings(readings), [F.desc(TIME)], 2, [STATION]
    )
    recent = F.sort_array(F.collect_list(F.struct(TIME, "recibido", LEVEL)), asc=False)
    last = F.get("recent", 0)
    previous = F.get("recent", 1)
    return (
        latest_readings.groupBy(STATION)
        .agg(recent.alias("recent"))
        .withColumns(
            {
                "last_time": last[TIME],
                "last_level": last[LEVEL],
                "previous_time": previous[TIME],
                "previous_level": previous[LEVEL],
                "level_diff": last[LEVEL] - previous[LEVEL],
            }
        )
    )


def _prefilter_latest_per_partition(readings: DataFrame) -> DataFrame:
    """Keep rows at each station's two latest times per input partition, before any shuffle."""
    window = Window.partitionBy(STATION, "split").orderBy(F.desc(TIME))
    with_partition_id = readings.withColumn("split", F.spark_partition_id())
    return with_partition_id.withColumn("age", F.dense_rank().over(window)).filter(
        F.col("age") <= 2
    )


def stream_station_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Track each station's latest level and level change, handling out-of-order readings.

    State is kept in the output table because a stateful operator would suffer from skew, sending
    all readings of a high-volume gauge through one task. Instead, each micro-batch is reduced to
    two readings per station before it is merged with the stored state.
    """

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_latest_levels(
            existing.unionByName(incoming).select(STATION, F.inline("recent"))
        )

    readings = filter_valid_readings(
        _read_level_stream(spark, data_dir).drop(*POSITION)
    )
    with StreamOutputs(spark, output_dir, every) as out:
        table = out.table("station_latest", get_latest_levels(readings))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            table.merge(
                get_latest_levels(_prefilter_latest_per_partition(batch)),
                merge_latest,
                batch_id,
            )

        out.each_batch("station_latest", readings, process_batch)
    return table.read().drop("recent")
