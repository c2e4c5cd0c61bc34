"""Detect redundant climate nodes.

The provider uses a coarse grid, so nearby nodes often have identical or near-identical series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.plans.climate.panel import (
    NODE_KEY,
    RAIN,
    SHORT_NAMES,
    nullify_negative_rain,
    read_panel,
)
from basinframe.sources import read_table

NEAR_IDENTICAL = ops.Likeness(min_r=0.99, min_months=60)


def identical_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all node pairs with identical rainfall series, within or across basins."""
    return ops.identical_series(read_panel(spark, data_dir), NODE_KEY, "fecha", RAIN)


def identical_node_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each node to a canonical node, the first one with an identical rainfall series."""
    return ops.identical_series_groups(
        read_panel(spark, data_dir), NODE_KEY, "fecha", RAIN
    )


def near_identical_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all node pairs with a rainfall correlation of 0.99 or more over at least five years."""
    rain_df = nullify_negative_rain(read_panel(spark, data_dir))
    return ops.near_identical_series(rain_df, NODE_KEY, "fecha", RAIN, NEAR_IDENTICAL)


def redundant_node_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of nodes with near-identical rain in the same or adjacent basins."""
    # Keep rows with invalid periods but null their rainfall, so every node is assigned a group.
    period = F.col("ano_mes")
    nodes = read_table(spark, data_dir, "node_climate").select(
        *NODE_KEY,
        fn.year_month_to_date(period, strict=False).alias("fecha"),
        F.when(fn.is_year_month(period), F.col(RAIN)).alias(RAIN),
    )
    # Basins with the same bounding box form one site, whose nodes are all neighbours.
    basins = read_table(spark, data_dir, "basins")
    site_lookup = ops.Lookup(
        ops.distinct_boxes(basins, "cuenca").withColumnRenamed("cuenca", "site")
    )
    basin_sites = site_lookup.join(basins, ops.BOUNDS, "inner").select("cuenca", "site")
    with_site_df = ops.lookup(nodes, basin_sites, ["cuenca"]).withColumn(
        "site", F.coalesce("site", "cuenca")
    )
    groups = ops.redundant_series_groups(
        nullify_negative_rain(with_site_df),
        [*NODE_KEY, "site"],
        "fecha",
        RAIN,
        NEAR_IDENTICAL,
        region="site",
        neighbours=ops.touching_boxes(site_lookup.table, "site"),
    )
    return groups.drop("site", "lead_site")


def node_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rainfall and temperatures between a basin's nodes over months common to all."""
    panel = read_panel(spark, data_dir)
    node_counts = panel.groupBy("cuenca").agg(F.count_distinct("nodo").alias("nodes"))
    monthly_counts = (
        panel.groupBy("cuenca", "ano_mes").count().join(node_counts, "cuenca")
    )
    coverage_df = monthly_counts.select(
        "cuenca", "ano_mes", (F.col("count") == F.col("nodes")).alias("shared")
    )
    # Null other months instead of dropping them, so series with no shared months still appear.
    masked_measures = {
        short_name: F.when(F.col("shared"), F.col(name))
        for name, short_name in SHORT_NAMES.items()
    }
    aligned_df = ops.lookup(panel, coverage_df, ["cuenca", "ano_mes"]).withColumns(
        masked_measures
    )
    long_df = ops.melt(
        aligned_df, [*NODE_KEY, "fecha"], list(masked_measures), "measure", "value"
    )
    series_df = long_df.withColumn("series", F.concat_ws("_", "measure", "nodo"))
    return ops.series_correlations(series_df, ["cuenca"], "series", "fecha", "value")
