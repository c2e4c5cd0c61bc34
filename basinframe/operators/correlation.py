"""Pearson correlation over pairwise-complete observations (rows or periods).

Every result has the observation count ``n`` and the coefficient ``r``, which is null if ``n`` is
below 2 or either variable is constant over those observations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from basinframe import functions as fn
from basinframe.operators.ranking import sort_head
from basinframe.operators.resample import complete_periods
from basinframe.operators.reshape import melt
from basinframe.operators.skew import lookup, with_group_stats
from basinframe.operators.tiles import (
    TILE_SIZE,
    split_into_tiles,
    pair_tiles_within_groups,
)
from basinframe.runtime import materialize, get_parallelism

# Takes the n and r matrices of a tile pair and a same-tile flag; returns the indices to keep.
PairSelector = Callable[[np.ndarray, np.ndarray, bool], tuple[np.ndarray, np.ndarray]]

# A variance below this fraction of its sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-4


def correlate(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the correlation of two columns per key."""
    left = fn.finite(fn.column(x))
    right = fn.finite(fn.column(y))
    return df.groupBy(*fn.columns(keys)).agg(
        F.regr_count(left, right).alias("n"), fn.pearson(left, right).alias("r")
    )


def correlation_matrix(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Compute the correlation of every column pair ``column_a <= column_b`` per key.

    The default uses partial aggregation and handles groups of any size. Set ``bounded`` for small,
    calendar-bounded groups to use matrix products instead, which is much faster.
    """
    names = sorted(measures)
    values = F.array(*[fn.finite(value.cast("double")) for value in fn.columns(names)])
    values_df = df.select(*fn.columns(keys), values.alias("_values"))
    matrix_df = (_matrix_by_products if bounded else _matrix_by_aggregation)(
        values_df, keys, len(names)
    )
    labels = {
        "column_a": F.lit(names)[F.col("_a")],
        "column_b": F.lit(names)[F.col("_b")],
    }
    return matrix_df.select(*fn.columns(keys), *fn.named(labels), "n", "r")


def _matrix_by_aggregation(
    rows: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    row_indices, col_indices = zip(*combinations_with_replacement(range(width), 2))
    index_pairs = F.inline(
        F.arrays_zip(F.lit(list(row_indices)), F.lit(list(col_indices)))
    ).alias("_a", "_b")
    values = F.col("_values")
    pairs_df = rows.select("*", index_pairs).withColumns(
        {"_x": values[F.col("_a")], "_y": values[F.col("_b")]}
    )
    return correlate(pairs_df, "_x", "_y", [*keys, "_a", "_b"])


def _matrix_by_products(rows: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    row_indices, col_indices = np.triu_indices(width)

    def correlate_group(group: pa.Table) -> pa.Table:
        flat_values = (
            group["_values"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        values = flat_values.reshape(-1, width)
        n, r = pairwise_pearson(values, values)
        group_keys = group.select(list(keys)).take(
            np.zeros(len(row_indices), dtype=int)
        )
        result_cols = [
            row_indices,
            col_indices,
            n[row_indices, col_indices],
            pa.array(r[row_indices, col_indices], from_pandas=True),
        ]
        return pa.table(
            [*group_keys.columns, *result_cols], names=[*keys, "_a", "_b", "n", "r"]
        )

    cell_schema = StructType.fromDDL("_a long, _b long, n long, r double")
    schema = StructType([*[rows.schema[key] for key in keys], *cell_schema])
    partitioned_df = rows.repartition(
        get_parallelism(rows.sparkSession), *fn.columns(keys)
    )
    return partitioned_df.groupBy(*fn.columns(keys)).applyInArrow(
        correlate_group, schema
    )


def target_correlations(
    df: DataFrame, measures: Sequence[str], target: str, *, top: int, bottom: int
) -> DataFrame:
    """Rank columns by correlation with the target and return the ``top`` and ``bottom`` entries.

    Undefined correlations are excluded. Ties at nine decimal places are broken by column name.
    """
    with_target_df = df.withColumn("_target", fn.column(target))
    long_df = melt(with_target_df, ["_target"], measures, "variable_name", "_value")
    correlations_df = correlate(long_df, "_value", "_target", ["variable_name"]).where(
        F.col("r").isNotNull()
    )
    sort_order = [F.round("r", 9).desc(), "variable_name"]
    ranked_df = sort_head(correlations_df, sort_order, len(measures), rank="ranking")
    with_count_df = with_group_stats(
        ranked_df, [], {"_ranked": F.count("*")}, bounded=True
    )
    ranking = F.col("ranking")
    sides = F.array(
        F.when(ranking <= top, "top"),
        F.when(ranking > F.col("_ranked") - bottom, "bottom"),
    )
    side = F.explode(F.array_compact(sides)).alias("side")
    return with_count_df.select(side, "ranking", "variable_name", "r")


def lagged_correlation(
    cause_df: DataFrame,
    effect_df: DataFrame,
    cause_col: str,
    effect_col: str,
    *,
    cause_keys: Sequence[str],
    effect_keys: Sequence[str],
    month: str,
    max_lag: int,
) -> DataFrame:
    """Correlate each cause series with its effect series ``lag_months`` later, up to ``max_lag``.

    Both inputs must have one row per key and month, and ``effect_keys`` must be a subset of
    ``cause_keys``. Each effect series is packed into an array, so a single join covers all lags.
    """
    month_number = fn.month_number(fn.column(month))
    packed_df = pack_series(
        complete_periods(effect_df, effect_keys, month), effect_keys, month, effect_col
    )
    effect_arrays_df = packed_df.select(
        "id.*", F.col("months")[0].alias("_start"), F.col("values").alias("_effects")
    )
    lagged_df = (
        lookup(cause_df, effect_arrays_df, effect_keys, "inner")
        .withColumn("_offset", month_number - F.col("_start"))
        .withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn(
            "_effect", F.get("_effects", F.col("_offset") + F.col("lag_months"))
        )
    )
    return correlate(lagged_df, cause_col, "_effect", [*cause_keys, "lag_months"])


def pack_series(
    df: DataFrame, keys: Sequence[str], month: str, measure: str
) -> DataFrame:
    """Collect each monthly series into one row: key struct ``id``, ``months`` and ``values``.

    The arrays are sorted by month. ``df`` must have one row per key and month, so their length is
    bounded by the number of months.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal series have identical representations.
    value = fn.finite(fn.column(measure)) + 0.0
    point = F.struct(
        fn.month_number(fn.column(month)).alias("month"), value.alias("value")
    )
    return (
        df.groupBy(*fn.columns(keys))
        .agg(F.sort_array(F.collect_list(point)).alias("_points"))
        .select(
            F.struct(*fn.columns(keys)).alias("id"),
            F.col("_points.month").alias("months"),
            F.col("_points.value").alias("values"),
        )
    )


def series_correlations(
    df: DataFrame,
    keys: Sequence[str],
    series_col: str,
    month: str,
    measure: str,
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Correlate every pair of monthly series ``<series_col>_a <= <series_col>_b`` per key.

    Unlike ``correlation_matrix``, this takes long-format data with any number of series per key.
    """
    packed_df = pack_series(df, [*keys, series_col], month, measure)
    group_key = F.struct(*[F.col("id")[key].alias(key) for key in keys])
    members_df = materialize(
        packed_df.select(group_key.alias("group"), F.struct("*").alias("member"))
    )
    pairs_df = correlate_tiles(
        pair_tiles_within_groups(split_into_tiles(members_df, tile_size)),
        _select_all_pairs,
    )
    series_a = F.col("a")[series_col]
    series_b = F.col("b")[series_col]
    return pairs_df.select(
        *[F.col("a")[key].alias(key) for key in keys],
        F.least(series_a, series_b).alias(f"{series_col}_a"),
        F.greatest(series_a, series_b).alias(f"{series_col}_b"),
        "n",
        "r",
    )


def _select_all_pairs(
    n: np.ndarray, r: np.ndarray, same_tile: bool
) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices_from(r) if same_tile else np.nonzero(np.ones_like(n))


def correlate_tiles(tile_pairs_df: DataFrame, select_pairs: PairSelector) -> DataFrame:
    """Correlate tiles of packed series and return the selected pairs with ids ``a`` and ``b``."""

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same_tile in zip(*batch.columns):
                tiles = left.values, right.values
                n, r = pairwise_pearson(*align_to_common_calendar(tiles))
                pair_indices = select_pairs(n, r, same_tile.as_py())
                if len(pair_indices[0]):
                    ids = [
                        tile.field("id").take(indices)
                        for tile, indices in zip(tiles, pair_indices)
                    ]
                    result_cols = [
                        *ids,
                        n[pair_indices],
                        pa.array(r[pair_indices], from_pandas=True),
                    ]
                    yield pa.record_batch(result_cols, names=["a", "b", "n", "r"])

    id_type = tile_pairs_df.schema["left"].dataType.elementType["id"].dataType
    return tile_pairs_df.select("left", "right", "same_tile").mapInArrow(
        correlate_batches, pair_schema(id_type)
    )


def pair_schema(id_type: DataType) -> StructType:
    return (
        StructType()
        .add("a", id_type)
        .add("b", id_type)
        .add("n", "long")
        .add("r", "double")
    )


def unpack_series(packed: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack series into flat arrays of each point's series index, month and value."""
    months = packed.field("months")
    series_indices = np.repeat(
        np.arange(len(packed)), months.value_lengths().to_numpy()
    )
    values = packed.field("values").flatten().to_numpy(zero_copy_only=False)
    return series_indices, months.flatten().to_numpy(), values


def align_to_common_calendar(tiles: Sequence[pa.StructArray]) -> Iterator[np.ndarray]:
    points = [unpack_series(tile) for tile in tiles]
    calendar = np.unique(np.concatenate([months for _, months, _ in points]))
    for tile, (series_indices, months, values) in zip(tiles, points):
        matrix = np.full((len(calendar), len(tile)), np.nan)
        matrix[np.searchsorted(calendar, months), series_indices] = values
        yield matrix


def pairwise_pearson(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``n`` and ``r`` for each ``left``/``right`` column pair, treating NaN as missing."""
    (x, mask_x), (y, mask_y) = _shift_by_first_value(left), _shift_by_first_value(right)
    n = mask_x.T @ mask_y
    sum_x, sum_y = x.T @ mask_y, mask_x.T @ y
    sum_sq_x = (x * x).T @ mask_y
    sum_sq_y = mask_x.T @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        r = (x.T @ y - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    is_defined = (n > 1) & (sum_sq_x > 0) & (sum_sq_y > 0)
    r[~is_defined] = np.nan
    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for i, j in np.argwhere(is_defined & is_unstable):
        complete_pairs = np.stack([left[:, i], right[:, j]])[
            :, mask_x[:, i] * mask_y[:, j] > 0
        ]
        r[i, j] = (
            np.corrcoef(complete_pairs)[0, 1]
            if np.ptp(complete_pairs, axis=1).all()
            else np.nan
        )
    return n.astype(np.int64), np.clip(r, -1.0, 1.0)


def _shift_by_first_value(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subtract each column's first non-NaN value, so constant columns become exactly 0.

    Returns the shifted matrix, with NaN replaced by 0, and a validity mask.
    """
    is_valid = ~np.isnan(matrix)
    first_values = matrix[is_valid.argmax(axis=0), np.arange(matrix.shape[1])]
    return np.where(is_valid, matrix - first_values, 0.0), is_valid.astype(float)
