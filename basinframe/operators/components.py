"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and long paths shrink geometrically.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.operators.skew import lookup, with_group_stats
from basinframe.runtime import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Map each vertex ``id`` to the minimum id in its component, given edges ``a`` to ``b``.

    The minimum id is the component's root, returned as ``lead``. Roots have no row of their own.
    """
    oriented_df = df.select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("lead")
    )
    edges_df = materialize(
        oriented_df.hint("rebalance", "lead").mapInArrow(
            _contract_edges, oriented_df.schema
        )
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def merge_components(
    parent: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run local union-find on edges ``src`` to ``dst``, rooting components at their minimum index."""
    while (parent[src] != parent[dst]).any() or (parent[parent] != parent).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        parent = parent[parent]
    return parent


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into stars, so small components need no further iterations."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        fields = (
            endpoints.flatten() if pa.types.is_struct(endpoints.type) else [endpoints]
        )
        ranks = [
            pc.rank(field, null_placement="at_start", tiebreaker="dense")
            for field in fields
        ]
        _, unique_indices, vertex_indices = np.unique(
            ranks, axis=1, return_index=True, return_inverse=True
        )
        roots = merge_components(
            np.arange(len(unique_indices)), *vertex_indices.reshape(2, -1)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        ids = endpoints.take(unique_indices)
        yield pa.record_batch(
            {"id": ids.take(non_roots), "lead": ids.take(roots[non_roots])}
        )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``lead`` with that vertex's minimum parent, if it has one."""
    parents_df = edges_df.groupBy("id").agg(F.min("lead")).toDF("lead", "parent")
    return lookup(edges_df, parents_df, ["lead"]).select(
        "id", F.coalesce("parent", "lead").alias("lead")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each vertex's minimum parent and reattach its other parents to that minimum."""
    min_parent = F.col("least")
    with_min_parent_df = with_group_stats(edges_df, ["id"], {"least": F.min("lead")})
    source = F.when(F.col("lead") == min_parent, F.col("id")).otherwise(F.col("lead"))
    return with_min_parent_df.select(source.alias("id"), min_parent.alias("lead"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root vertex appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("lead", "id")).alias("has_lead", "end")
    )
    is_unresolved = (F.max("has_lead") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
