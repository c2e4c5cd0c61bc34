"""Locality-sensitive hashing (LSH) for finding strongly correlated monthly series.

Series are hashed with random hyperplanes (Charikar, 2002). Seasonality is damped so that unrelated
series do not collide, and gaps are zero-filled. Because gaps widen the angle between similar
series, each series is assigned an angle class: the maximum angle its gaps allow to a similar series
that is at least as complete. Each class is searched with as many bands as its angle requires, so
recall for a pair depends on that pair's gaps, while table size affects only the cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from basinframe.operators.correlation import (
    align_to_common_calendar,
    pair_schema,
    pairwise_pearson,
    unpack_series,
)
from basinframe.operators.tiles import assign_join_cells
from basinframe.runtime import materialize, materialize_with_metrics, get_parallelism

# False negative probability for a pair at the maximum angle of its class.
MISS_PROBABILITY = 0.03

_CLASS_DEGREES = 10
# Seasonality is damped rather than removed, since it may be the only reason two series correlate.
_SEASON_WEIGHT = 0.25
# Approximate fraction of matching hash bits for unrelated series with the same seasonality.
_UNRELATED_AGREEMENT = 0.55
# Shuffling a series to a bucket costs about as much as correlating this many pairs.
_SHUFFLE_COST = 100


@dataclass(frozen=True)
class Likeness:
    """Similarity thresholds: the minimum correlation and minimum number of overlapping months."""

    min_r: float
    min_months: int

    def holds(
        self, n: Column | np.ndarray, r: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (n >= self.min_months) & (r >= self.min_r)


@dataclass(frozen=True)
class SignHash:
    """Computes angle classes and hash codes for packed series within a ``span``-month range."""

    likeness: Likeness
    span: int

    def classes(self, packed: pa.StructArray) -> np.ndarray:
        """Return each series' maximum angle in degrees, rounded up to a class boundary."""
        _, vectors = _normalize_and_damp(packed)
        sizes, size_idx = np.unique(
            packed.field("months").value_lengths(), return_inverse=True
        )
        gap_cosine = np.array([self._least_shared(size) for size in sizes])[size_idx]
        noise_cosine = 1 - (1 - self.likeness.min_r) / (vectors**2).sum(axis=1)
        degrees = np.degrees(np.arccos(np.clip(gap_cosine * noise_cosine, 0, 1)))
        return np.ceil(degrees / _CLASS_DEGREES).astype(np.int32) * _CLASS_DEGREES

    def _least_shared(self, size: int) -> float:
        """Return the worst-case cosine similarity between copies of a series with different gaps.

        Seasonal means consume one degree of freedom per calendar month.
        """
        others = np.arange(size, self.span + 1)
        ddof = min(12, self.likeness.min_months // 2)
        overlap = np.maximum(size + others - self.span, self.likeness.min_months)
        return ((overlap - ddof) / np.sqrt((size - ddof) * (others - ddof))).min()

    @staticmethod
    def codes(packed: pa.StructArray, bits: int, bands: int) -> np.ndarray:
        """Return each series' hash code per band. Hyperplane components are seeded by month."""
        calendar, vectors = _normalize_and_damp(packed)
        planes = [
            np.random.default_rng(month).standard_normal(bands * bits)
            for month in calendar
        ]
        signs = (vectors @ np.array(planes) > 0).reshape(len(packed), bands, bits)
        return signs @ (1 << np.arange(bits))


def choose_bits_and_bands(degrees: int, num_series: int) -> tuple[int, int]:
    """Return the lowest-cost ``(bits, bands)`` for an angle class. Zero bits compares all pairs."""

    def num_bands(bits: int) -> int:
        p_collide = (1 - degrees / 180) ** bits
        return (
            1
            if p_collide == 1
            else math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-p_collide))
        )

    def estimate_cost(bits: int) -> float:
        return num_bands(bits) * (
            _SHUFFLE_COST + num_series * _UNRELATED_AGREEMENT**bits
        )

    bits = min(range(63), key=estimate_cost)
    return bits, num_bands(bits)


def assign_candidate_cells(
    series_df: DataFrame, thresholds: Likeness, tile_size: int
) -> DataFrame:
    """Assign series to join cells, pairing each class (``is_left``) with itself and lower classes.

    ``series_df`` holds packed series without nulls. Each oversized bucket is tiled independently.
    """
    month_span = F.max(F.array_max("months")) - F.min(F.array_min("months")) + 1
    materialized_df, metrics = materialize_with_metrics(series_df, {"span": month_span})
    hasher = SignHash(thresholds, metrics["span"])
    points = F.struct("months", "values")

    @F.arrow_udf("int")
    def compute_angle_class(packed: pa.Array) -> pa.Array:
        return pa.array(hasher.classes(packed))

    classified = materialized_df.withColumn("degrees", compute_angle_class(points))
    counts = classified.groupBy("degrees").count().collect()
    lsh_params = {
        degrees: choose_bits_and_bands(degrees, count) for degrees, count in counts
    }

    @F.arrow_udf("array<long>")
    def compute_hash_codes(packed: pa.Array, search_class: pa.Array) -> pa.Array:
        codes = [None] * len(packed)
        for degrees in search_class.unique().to_pylist():
            rows = np.flatnonzero(search_class.to_numpy() == degrees)
            for row, row_codes in zip(
                rows, hasher.codes(packed.take(rows), *lsh_params[degrees])
            ):
                codes[row] = row_codes
        return pa.array(codes, pa.list_(pa.int64()))

    angle = F.col("degrees")
    angles = F.lit(list(lsh_params)).cast("array<int>")
    probes = classified.withColumn(
        "search", F.explode_outer(F.filter(angles, lambda x: x >= angle))
    )
    hashed = materialize(
        probes.withColumn("codes", compute_hash_codes(points, "search"))
    )
    join_sides = F.when(F.col("search") == angle, F.lit([True, False])).otherwise(
        F.lit([False])
    )
    entries = hashed.select("*", F.posexplode("codes").alias("band", "code")).select(
        F.xxhash64("search", "band", "code").alias("bucket"),
        "band",
        F.explode(join_sides).alias("is_left"),
        F.struct("id", "months", "values", "degrees", "codes").alias("member"),
    )
    return assign_join_cells(
        entries, "bucket", "is_left", F.xxhash64("member.id"), tile_size
    )


def verify_candidate_pairs(cells_df: DataFrame, thresholds: Likeness) -> DataFrame:
    """Return the pairs ``a``, ``b`` from ``assign_candidate_cells`` that meet the thresholds.

    Each pair is emitted once, from the first band in which it collides.
    """
    schema = pair_schema(cells_df.schema["member"].dataType["id"].dataType)
    empty_table = to_arrow_schema(schema).empty_table()

    def verify_cell(cell: pa.Table) -> pa.Table:
        members = cell["member"].combine_chunks()
        is_left = cell["is_left"].to_numpy()
        left = members.filter(is_left)
        right = members.filter(~is_left)
        candidate_mask = _first_band_collisions(left, right, cell["band"][0].as_py())
        row_mask = candidate_mask.any(axis=1)
        col_mask = candidate_mask.any(axis=0)
        if not row_mask.any():
            return empty_table
        tiles = left.filter(row_mask), right.filter(col_mask)
        n, r = pairwise_pearson(*align_to_common_calendar(tiles))
        matches = np.nonzero(
            candidate_mask[row_mask][:, col_mask] & thresholds.holds(n, r)
        )
        ids = [tile.field("id").take(index) for tile, index in zip(tiles, matches)]
        return pa.table([*ids, n[matches], r[matches]], schema=empty_table.schema)

    partitioned_df = cells_df.repartition(
        get_parallelism(cells_df.sparkSession), "cell"
    )
    return partitioned_df.groupBy("cell").applyInArrow(verify_cell, schema)


def _first_band_collisions(
    left: pa.StructArray, right: pa.StructArray, band: int
) -> np.ndarray:
    """Return a mask of pairs that collided in no earlier band, counting same-class pairs once."""
    combined = pa.concat_arrays([left, right])
    rank = np.argsort(
        np.lexsort([np.array(combined.field(name)) for name in ("id", "degrees")])
    )
    mask = rank[: len(left), None] > rank[len(left) :]
    for codes in (
        combined.field("codes").flatten().to_numpy().reshape(len(combined), -1).T[:band]
    ):
        mask &= codes[: len(left), None] != codes[len(left) :]
    return mask


def _normalize_and_damp(packed: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct months and one vector per series, aligned to those months.

    Each vector is mean-centred and L2-normalized before its seasonality is damped.
    """
    series, months, values = unpack_series(packed)

    def group_mean(data: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return np.bincount(groups, data)[groups] / np.bincount(groups)[groups]

    centred = values - group_mean(values, series)
    unit = centred / np.sqrt(np.bincount(series, centred**2))[series]
    calendar, idx = np.unique(months, return_inverse=True)
    vectors = np.zeros((len(packed), len(calendar)))
    vectors[series, idx] = unit - (1 - _SEASON_WEIGHT) * group_mean(
        unit, series * 12 + months % 12
    )
    return calendar, vectors
