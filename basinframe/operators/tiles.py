"""Pair up the members of a group without processing the whole group in one task.

Pairwise computations, such as a correlation matrix, split each group into tiles of bounded size
and produce one row per tile pair. This distributes the work for a large group across the cluster
and avoids shuffling a row for each member pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.skew import Lookup, lookup
from basinframe.runtime import materialize, get_parallelism

TILE_SIZE = 256

_VISITOR = ["group", "tile"]
_HOST = ["host", "host_tile"]


def split_into_tiles(
    members: DataFrame, size: int = TILE_SIZE, *, singles: bool = True
) -> DataFrame:
    """Pack rows of ``group`` and ``member`` (a struct with an ``id``) into tiles of about ``size``.

    Returns ``group``, ``tiles`` (the group's tile count), ``tile`` (the index) and ``members``.
    Single-member groups are dropped unless ``singles`` is true.
    """
    large_groups = (
        members.groupBy("group")
        .agg(F.ceil(F.count("*") / size).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    tiles = (
        lookup(members, large_groups, ["group"])
        .fillna(1, ["tiles"])
        .groupBy(
            "group", "tiles", F.pmod(F.xxhash64("member.id"), "tiles").alias("tile")
        )
        .agg(F.collect_list("member").alias("members"))
    )
    if not singles:
        tiles = tiles.filter((F.col("tiles") > 1) | (F.size("members") > 1))
    return materialize(tiles)


def pair_tiles_within_groups(tiles: DataFrame) -> DataFrame:
    """Pair each tile with itself and with every later tile in its group.

    Each row has the ``group``, the ``left`` and ``right`` member arrays, and a ``same_tile`` flag.
    """
    sides = [F.col("members").alias(side) for side in ("left", "right")]
    self_pairs = tiles.select("group", *sides, F.lit(True).alias("same_tile"))
    later_tile = F.explode(F.sequence(F.col("tile") + 1, F.col("tiles") - 1)).alias(
        "host_tile"
    )
    pair_keys = tiles.filter(F.col("tile") + 1 < F.col("tiles")).select(
        "group", "tile", F.col("group").alias("host"), later_tile
    )
    return self_pairs.unionByName(_join_tile_members(pair_keys, tiles))


def pair_tiles_between_groups(tiles: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Pair each tile of group ``a`` with each tile of group ``b``, for every row of ``group_pairs``.

    Returns the columns of ``pair_tiles_within_groups``, plus any extra columns of ``group_pairs``.
    """
    large_groups = Lookup(
        tiles.filter(F.col("tiles") > 1).select("group", "tiles").distinct()
    )
    tile_index = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    pair_keys = materialize(group_pairs)
    for side, (group, tile) in {"b": _HOST, "a": _VISITOR}.items():
        joined = large_groups.join(
            pair_keys.withColumnRenamed(side, "group"), ["group"]
        )
        pair_keys = (
            joined.withColumn(tile, tile_index)
            .drop("tiles")
            .withColumnRenamed("group", group)
        )
    return _join_tile_members(pair_keys, tiles)


def _join_tile_members(pair_keys: DataFrame, tiles: DataFrame) -> DataFrame:
    """Replace the two tile keys of each pair with the members of those tiles.

    A tile can appear in any number of pairs, so each join is salted by the pair's other tile, and
    the members are replicated once per salt in use.
    """
    num_partitions = get_parallelism(tiles.sparkSession)
    tile_pairs = pair_keys
    for side, keys, other_keys in [
        ("left", _VISITOR, _HOST),
        ("right", _HOST, _VISITOR),
    ]:
        salt = F.pmod(F.xxhash64(*other_keys), F.lit(4 * num_partitions))
        join_keys = [*keys, "_salt"]
        used_salts = pair_keys.withColumn("_salt", salt).select(*join_keys).distinct()
        replicas = used_salts.join(
            tiles.select("group", "tile", "members").toDF(*keys, side), keys
        )
        # These rows are few but expensive to process, so partitions must not be coalesced by size.
        salted = tile_pairs.withColumn("_salt", salt).repartition(
            num_partitions, *join_keys
        )
        tile_pairs = salted.join(replicas.hint("merge"), join_keys)
    return tile_pairs.drop("tile", *_HOST, "_salt").withColumn(
        "same_tile", F.lit(False)
    )


def assign_join_cells(
    entries: DataFrame, bucket: str, is_left_col: str, entry_hash: Column, size: int
) -> DataFrame:
    """Add a ``cell`` join key so that each left/right pair in a bucket shares exactly one cell.

    ``is_left_col`` names a boolean column. A bucket side with more than ``size`` entries is split
    into tiles by ``entry_hash``, and each entry is replicated once per tile on the opposite side.
    """
    is_left = fn.column(is_left_col)
    tile_counts = entries.groupBy(bucket).agg(
        F.ceil(F.count_if(is_left) / size).alias("_rows"),
        F.ceil(F.count_if(~is_left) / size).alias("_columns"),
    )
    with_counts = lookup(
        entries, tile_counts.filter(F.greatest("_rows", "_columns") > 1), [bucket]
    )
    rows = F.greatest("_rows", F.lit(1))
    columns = F.greatest("_columns", F.lit(1))
    tile = F.pmod(entry_hash, F.when(is_left, rows).otherwise(columns))
    other_tile = F.col("_faced")
    other_tiles = F.sequence(F.lit(0), F.when(is_left, columns).otherwise(rows) - 1)
    cell = F.when(is_left, tile * columns + other_tile).otherwise(
        other_tile * columns + tile
    )
    replicas = with_counts.withColumn("_faced", F.explode(other_tiles))
    return replicas.select(
        *fn.columns(entries.columns), F.xxhash64(bucket, cell).alias("cell")
    )


def explode_member_pairs(tile_pairs: DataFrame) -> DataFrame:
    """Explode tile pairs into one row per pair of member ids, with ``a < b``."""
    left_id, right_id = F.col("_one"), F.col("_other")
    return (
        tile_pairs.withColumn("_one", F.explode("left.id"))
        .withColumn("_other", F.explode("right.id"))
        .filter(~F.col("same_tile") | (left_id < right_id))
        .withColumns(
            {"a": F.least(left_id, right_id), "b": F.greatest(left_id, right_id)}
        )
        .drop("left", "right", "same_tile", "_one", "_other")
    )
