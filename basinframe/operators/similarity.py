"""Find duplicate and near-duplicate monthly series.

Each function takes a long-format table with one row per key and month.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.components import connected_components
from basinframe.operators.correlation import correlate_tiles, pack_series
from basinframe.operators.hashing import (
    Likeness,
    verify_candidate_pairs,
    assign_candidate_cells,
)
from basinframe.operators.skew import lookup, with_group_stats
from basinframe.operators.tiles import (
    TILE_SIZE,
    split_into_tiles,
    explode_member_pairs,
    pair_tiles_between_groups,
    pair_tiles_within_groups,
)
from basinframe.runtime import materialize


def _digest(*array_cols: str) -> Column:
    return F.sha2(F.struct(*array_cols).cast("string"), 256)


def _packed_member() -> Column:
    return F.struct("id", "months", "values").alias("member")


def _id_columns(
    struct_col: str, keys: Sequence[str], alias_template: str
) -> list[Column]:
    return [F.col(struct_col)[key].alias(alias_template.format(key)) for key in keys]


def _pair_columns(keys: Sequence[str]) -> list[Column]:
    return [*_id_columns("a", keys, "{}_a"), *_id_columns("b", keys, "{}_b")]


def _group_by_content(
    df: DataFrame, keys: Sequence[str], month: str, measure: str
) -> DataFrame:
    """Group series by a digest of their ordered values to avoid pairwise comparisons."""
    content_key = F.struct(
        _digest("values").alias("digest"), F.size("values").alias("length")
    )
    packed = pack_series(df, keys, month, measure)
    return materialize(
        packed.select(content_key.alias("group"), F.struct("id").alias("member"))
    )


def identical_series(
    df: DataFrame,
    keys: Sequence[str],
    month: str,
    measure: str,
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs of series that match at every position, treating missing values as equal.

    A group of duplicates produces one row per pair; ``identical_series_groups`` returns the same
    information as one row per series.
    """
    tiles = split_into_tiles(
        _group_by_content(df, keys, month, measure), tile_size, singles=False
    )
    length = F.col("group.length").cast("long").alias("series_length")
    return explode_member_pairs(pair_tiles_within_groups(tiles)).select(
        *_pair_columns(keys), length
    )


def identical_series_groups(
    df: DataFrame, keys: Sequence[str], month: str, measure: str
) -> DataFrame:
    """Label each series with its duplicate group's lowest id (``lead_<key>``) and ``group_size``."""
    stats = {"lead": F.min("member.id"), "group_size": F.count("*")}
    return with_group_stats(
        _group_by_content(df, keys, month, measure), ["group"], stats
    ).select(
        *_id_columns("member.id", keys, "{}"),
        *_id_columns("lead", keys, "lead_{}"),
        "group_size",
    )


def _comparable_series(
    df: DataFrame, keys: Sequence[str], month: str, measure: str, criteria: Likeness
) -> DataFrame:
    """Pack each series without its missing values, dropping those that are too short or constant."""
    packed = pack_series(
        df.filter(fn.finite(fn.column(measure)).isNotNull()), keys, month, measure
    )
    has_variance = fn.varies(F.array_min("values"), F.array_max("values"))
    comparable = packed.filter((F.size("values") >= criteria.min_months) & has_variance)
    return comparable.withColumn("digest", _digest("months", "values"))


def near_identical_series(
    df: DataFrame,
    keys: Sequence[str],
    month: str,
    measure: str,
    criteria: Likeness,
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find similar pairs across all series, with their exact ``n`` and ``r``.

    Candidate pairs come from locality-sensitive hashing and are then verified, so false negatives
    are rare and there are no false positives. Exact duplicates are searched as one series.
    """
    series = materialize(_comparable_series(df, keys, month, measure, criteria))
    deduped = series.select(
        F.col("digest").alias("id"), "months", "values"
    ).dropDuplicates(["id"])
    matches = verify_candidate_pairs(
        assign_candidate_cells(deduped, criteria, tile_size), criteria
    )

    member = F.struct("id", F.size("months").alias("n")).alias("member")
    tiles = split_into_tiles(
        series.select(F.col("digest").alias("group"), member), tile_size
    )
    duplicate_stats = {"n": F.col("left")[0]["n"].cast("long"), "r": F.lit(1.0)}
    tile_pairs = pair_tiles_between_groups(tiles, matches).unionByName(
        pair_tiles_within_groups(tiles).withColumns(duplicate_stats)
    )
    return explode_member_pairs(tile_pairs).select(*_pair_columns(keys), "n", "r")


def redundant_series_groups(
    df: DataFrame,
    keys: Sequence[str],
    month: str,
    measure: str,
    criteria: Likeness,
    *,
    region: str,
    neighbours: DataFrame,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Label connected components of similar neighbours with ``lead_<key>`` and ``group_size``.

    Series are neighbours if they share a ``region``, which must be one of the keys, or if their
    regions appear as an ``a``, ``b`` row of ``neighbours``. The result is exact. Duplicates within
    a region are compared as one series, and each tile pair emits only a spanning forest of matches.
    """
    series = _comparable_series(df, keys, month, measure, criteria)
    series = materialize(series.withColumn("group", F.col("id")[region]))
    series = with_group_stats(series, ["group", "digest"], {"original": F.min("id")})
    is_duplicate = F.col("id") != F.col("original")
    duplicates = series.filter(is_duplicate).select(
        F.col("original").alias("a"), F.col("id").alias("b")
    )

    tiles = split_into_tiles(
        series.filter(~is_duplicate).select("group", _packed_member()), tile_size
    )
    tile_pairs = pair_tiles_within_groups(tiles).unionByName(
        pair_tiles_between_groups(tiles, neighbours)
    )
    edges = correlate_tiles(
        tile_pairs, lambda n, r, _: _spanning_forest_edges(criteria.holds(n, r))
    )

    components = connected_components(edges.select("a", "b").unionByName(duplicates))
    all_ids = df.select(*fn.columns(keys)).distinct().select(F.struct("*").alias("id"))
    grouped = all_ids.join(components, "id", "left").withColumn(
        "lead", F.coalesce("lead", "id")
    )
    non_root_counts = components.groupBy("lead").agg(F.count("*").alias("followers"))
    return lookup(grouped, non_root_counts, ["lead"]).select(
        "id.*",
        *_id_columns("lead", keys, "lead_{}"),
        (F.coalesce("followers", F.lit(0)) + 1).alias("group_size"),
    )


def _spanning_forest_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge indices of a bipartite spanning forest: fewer edges than rows plus columns."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    edges = []
    while unvisited_rows.any():
        frontier = [unvisited_rows.argmax()]
        unvisited_rows[frontier] = False
        while frontier:
            row = frontier.pop()
            for column in np.flatnonzero(adjacency[row] & unvisited_columns):
                reached = np.flatnonzero(adjacency[:, column] & unvisited_rows)
                unvisited_columns[column], unvisited_rows[reached] = False, False
                edges += [(edge_row, column) for edge_row in (row, *reached)]
                frontier.extend(reached)
    rows, columns = np.array(edges, dtype=int).reshape(-1, 2).T
    return rows, columns
