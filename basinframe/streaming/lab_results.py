"""Streaming job for paginated laboratory results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe.plans.quality.samples import PAGE_FIELDS, PARAMETER, filter_study_river
from basinframe.runtime import cached
from basinframe.sinks import StreamOutputs
from basinframe.sources import read_json_records, stream_table


def _merge_partial_aggregates(*parts: DataFrame) -> DataFrame:
    """Merge monthly aggregates, keeping sums and counts so means can be updated incrementally."""
    by_month = ops.union_all(parts).groupBy("fecha", PARAMETER)
    totals = by_month.agg(
        F.sum("result_count").alias("result_count"), F.sum("total").alias("total")
    )
    return totals.withColumn("valor", F.try_divide("total", "result_count"))


def _aggregate_monthly(records: DataFrame) -> DataFrame:
    typed = ops.coerce_types(
        filter_study_river(records), measurements=["resultado"], times=["fecha"]
    )
    results = ops.filter_present(typed, ["fecha", PARAMETER]).select(
        F.trunc("fecha", "month").alias("fecha"),
        PARAMETER,
        F.isnotnull("resultado").cast("long").alias("result_count"),
        F.col("resultado").alias("total"),
    )
    return _merge_partial_aggregates(results)


def _select_invalid_records(records: DataFrame) -> DataFrame:
    return ops.filter_present(records, ["problem"]).select(
        "pagina_id", "recibido", "problem"
    )


def stream_lab_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update the study river's monthly parameter means as pages arrive, and log invalid pages."""
    records = read_json_records(stream_table(spark, data_dir, "lab_pages"), PAGE_FIELDS)
    with StreamOutputs(spark, output_dir, every) as out:
        error_log = out.table("unusable_lab_page_log", _select_invalid_records(records))
        table = out.table("lab_monthly", _aggregate_monthly(records))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                error_log.append(_select_invalid_records(batch), batch_id)
                table.merge(
                    _aggregate_monthly(batch), _merge_partial_aggregates, batch_id
                )

        out.each_batch("lab_monthly", records, process_batch)
    return table.read().drop("total")
