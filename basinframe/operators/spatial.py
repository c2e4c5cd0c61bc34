"""Spatial joins of points and bounding boxes, run as equi-joins on a grid index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.skew import Lookup
from basinframe.runtime import materialize

BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")

# Coordinates are clamped to this limit so extreme or infinite values map to the outermost cell.
_MAX_GRID_COORDINATE = 1e9
_MIN_SIDE_DEGREES = 1e-6


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    lat_min: float | Column
    lat_max: float | Column
    lon_min: float | Column
    lon_max: float | Column

    def contains(self, latitude: Column, longitude: Column) -> Column:
        in_lat_range = latitude.between(self.lat_min, self.lat_max)
        return in_lat_range & longitude.between(self.lon_min, self.lon_max)

    def touches(self, other: Box) -> Column:
        lat_overlaps = (self.lat_min <= other.lat_max) & (other.lat_min <= self.lat_max)
        return (
            lat_overlaps
            & (self.lon_min <= other.lon_max)
            & (other.lon_min <= self.lon_max)
        )


def assign_boxes(
    points: DataFrame, boxes: DataFrame, key: str, latitude: str, longitude: str
) -> DataFrame:
    """Join each point to every box that contains it, adding that box's ``key``.

    ``boxes`` has the key and a column for each field of ``Box``. ``points`` may be a stream.
    """
    grid, cell_sizes = _build_grid_index(_with_cell_sizes(boxes, key))
    if not (grid.is_small or points.isStreaming):
        points = materialize(points)
    lat = fn.column(latitude)
    lon = fn.column(longitude)
    probes = points.withColumn("_size", F.explode(cell_sizes))
    probes = probes.withColumn(
        "_cell", F.xxhash64("_size", _cell_index(lat), _cell_index(lon))
    )
    candidates = grid.join(probes.drop("_size"), ["_cell"], "inner")
    return candidates.filter(_box_from_struct("_box").contains(lat, lon)).drop(
        "_box", "_size", "_cell"
    )


def distinct_boxes(boxes: DataFrame, key: str) -> DataFrame:
    """Drop empty boxes and deduplicate the rest by their bounds, keeping the smallest key."""
    return (
        _filter_nonempty_boxes(boxes)
        .groupBy(*BOUNDS)
        .agg(F.min(fn.column(key)).alias(key))
    )


def touching_boxes(boxes: DataFrame, key: str) -> DataFrame:
    """Return the key pairs ``a < b`` of all boxes that intersect, including at their boundaries.

    Duplicate boxes all intersect each other, so deduplicate with ``distinct_boxes`` first.
    """
    sized_boxes = _with_cell_sizes(boxes, key)
    grid, cell_sizes = _build_grid_index(
        sized_boxes.withColumnRenamed(key, "_other_key")
    )
    # A pair is matched on the larger box's grid, so each box probes its own and all coarser grids.
    probe_sizes = F.filter(cell_sizes, lambda size: size >= F.col("_size"))
    cells = _explode_covered_cells(
        sized_boxes.withColumn("_size", F.explode(probe_sizes))
    )
    left_key = fn.column(key)
    right_key = F.col("_other_key")
    return (
        grid.join(
            cells.select(left_key, F.col("_box").alias("_own"), "_cell"),
            ["_cell"],
            "inner",
        )
        .filter(
            (left_key != right_key)
            & _box_from_struct("_own").touches(_box_from_struct("_box"))
        )
        .select(
            F.least(left_key, right_key).alias("a"),
            F.greatest(left_key, right_key).alias("b"),
        )
        .distinct()
    )


def _box_from_struct(name: str) -> Box:
    return Box(*[F.col(name)[bound] for bound in BOUNDS])


def _filter_nonempty_boxes(boxes: DataFrame) -> DataFrame:
    box = Box(*fn.columns(BOUNDS))
    bounds_ordered = (box.lat_min <= box.lat_max) & (box.lon_min <= box.lon_max)
    return boxes.filter(bounds_ordered & ~F.isnan(box.lat_max) & ~F.isnan(box.lon_max))


def _with_cell_sizes(boxes: DataFrame, key: str) -> DataFrame:
    """Assign each box a cell size at which it spans at most five cells per side.

    Cell sizes grow by factors of eight, so there are fewer than twenty in total, and usually one.
    """
    height = _clamp_to_grid(F.col("lat_max")) - _clamp_to_grid(F.col("lat_min"))
    width = _clamp_to_grid(F.col("lon_max")) - _clamp_to_grid(F.col("lon_min"))
    longest_side = F.greatest(height, width, F.lit(_MIN_SIDE_DEGREES))
    size = F.pow(2, 3 * F.ceil((F.log2(longest_side) - 1) / 3) - 1).alias("_size")
    return _filter_nonempty_boxes(boxes).select(
        fn.column(key), F.struct(*BOUNDS).alias("_box"), size
    )


def _build_grid_index(sized_boxes: DataFrame) -> tuple[Lookup, Column]:
    """Return a lookup of boxes by grid cell and the array of cell sizes in use."""
    grid = Lookup(
        _explode_covered_cells(sized_boxes), {"sizes": F.collect_set("_size")}
    )
    return grid, F.lit(sorted(grid.measured["sizes"])).cast("array<double>")


def _explode_covered_cells(sized_boxes: DataFrame) -> DataFrame:
    box = _box_from_struct("_box")
    rows = F.sequence(_cell_index(box.lat_min), _cell_index(box.lat_max))
    columns = F.sequence(_cell_index(box.lon_min), _cell_index(box.lon_max))

    def hash_row_cells(row: Column) -> Column:
        return F.transform(columns, lambda column: F.xxhash64("_size", row, column))

    cells = F.array_distinct(F.flatten(F.transform(rows, hash_row_cells)))
    return sized_boxes.withColumn("_cell", F.explode(cells))


def _clamp_to_grid(degrees: Column) -> Column:
    return F.least(
        F.greatest(degrees, F.lit(-_MAX_GRID_COORDINATE)), F.lit(_MAX_GRID_COORDINATE)
    )


def _cell_index(degrees: Column) -> Column:
    return F.floor(_clamp_to_grid(degrees) / F.col("_size"))
