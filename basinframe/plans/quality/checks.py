"""Profile lab results by parameter, location and sampling frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe import study
from basinframe.plans.quality.samples import PARAMETER, read_samples


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab results per basin and year, with the first and last sampling times."""
    samples = ops.coerce_types(read_samples(spark, data_dir), times=["fecha"])
    aggregations = {
        "result_count": F.count("resultado"),
        "first_time": F.min("fecha"),
        "last_time": F.max("fecha"),
    }
    return ops.count_by(
        samples.withColumn("a_o", F.year("fecha")), ["cuenca", "a_o"], aggregations
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct municipalities and parameters sampled along each watercourse."""
    samples = read_samples(spark, data_dir)
    return ops.distinct_values(samples, ["municipio", PARAMETER], ["corriente"])


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most sampled parameters across all watercourses."""
    top_params = ops.top_categories(
        read_samples(spark, data_dir), PARAMETER, study.TOP_PARAMETERS
    )
    return top_params.select("ranking", PARAMETER, "row_count")


def frequent_series_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Estimate the frequent (watercourse, parameter) pairs, with ``share`` as minimum support."""
    keys = ["corriente", PARAMETER]
    samples = ops.filter_present(read_samples(spark, data_dir), keys)
    return ops.frequent_items(samples, keys, share).withColumnRenamed(
        "row_count", "row_estimate"
    )


def fold_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each watercourse's spellings and the rows an accent-sensitive search would miss."""
    name = F.col("corriente")
    row_count = F.col("row_count")
    spellings = ops.count_by(read_samples(spark, data_dir), ["corriente"])
    accented_count = F.when(
        fn.upper_case(name) != fn.fold_name(name), row_count
    ).otherwise(0)
    return spellings.groupBy(fn.fold_name(name).alias("corriente_norm")).agg(
        F.count("*").alias("spellings"),
        F.sum(row_count).alias("row_count"),
        F.sum(accented_count).alias("accented_rows"),
    )
