import random
from datetime import date
from itertools import combinations, permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basinframe import operators as ops
from tests.support import INF, NAN, assert_rows, physical_plan, table

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def test_fuse_monthly_outer_joins_layers_and_left_joins_extras(spark):
    rain = table(spark, "start date, rain int", [(JAN, 1), (FEB, 2)])
    level = table(
        spark, "end date, level int", [(date(2024, 2, 29), 3), (date(2024, 4, 30), 4)]
    )
    extra = table(spark, "t date, volume int", [(JAN, 5), (MAR, 6)])
    joined = ops.fuse_monthly(
        [(rain, "start"), (level, "end")], "m", extras=[(extra, "t")]
    )
    assert_rows(joined, [(JAN, 1, None, 5), (FEB, 2, 3, None), (APR, None, 4, None)])


def test_fuse_monthly_rejects_invalid_layers(spark):
    duplicate_months = table(spark, "t date, x int", [(JAN, 1), (date(2024, 1, 8), 2)])
    with pytest.raises(PySparkException, match="two rows"):
        ops.fuse_monthly([(duplicate_months, "t")], "m").collect()
    with pytest.raises(TypeError, match="date or time"):
        ops.fuse_monthly([(duplicate_months, "x")], "m")
    with pytest.raises(ValueError, match="more than one layer"):
        ops.fuse_monthly([(duplicate_months, "t"), (duplicate_months, "t")], "m")


def test_imputes_missing_index_values_with_global_mean(spark):
    months = table(spark, "m date", [(JAN,), (FEB,)])
    index = table(spark, "t date, x double", [(JAN, 1.0), (MAR, 5.0)])
    assert_rows(
        ops.enrich_mean_fill(months, "m", index, "t", "x"), [(JAN, 1.0), (FEB, 3.0)]
    )


@pytest.mark.usefixtures("either_plan")
def test_monthly_means_join_by_key_and_are_null_when_unmatched(spark):
    months = table(spark, "k string, m date", [("a", JAN), ("a", FEB), ("b", JAN)])
    days = table(
        spark,
        "k string, t date, x double",
        [("a", JAN, 1.0), ("a", date(2024, 1, 9), 3.0)],
    )
    enriched = ops.enrich_monthly_mean(months, "m", days, "t", ["x"], ["k"])
    assert_rows(enriched, [("a", JAN, 2.0), ("a", FEB, None), ("b", JAN, None)])


def test_yearly_mean_join_preserves_all_rows(spark):
    years = table(spark, "y long", [(2024,), (2024,), (2023,), (None,)])
    readings = table(
        spark, "t date, x double", [(JAN, 6.0), (MAR, 8.0), (MAR, NAN), (None, 99.0)]
    )
    expected = [(2024, 7.0), (2024, 7.0), (2023, None), (None, None)]
    assert_rows(ops.enrich_yearly_mean(years, "y", readings, "t", ["x"]), expected)


@pytest.mark.usefixtures("either_plan")
def test_lookup_returns_same_rows_for_each_join_strategy(spark):
    df = table(spark, "k long", [(1,)] * 50 + [(None,)] * 5 + [(2,), (3,)] + [(4,)] * 5)
    names = table(
        spark,
        "k int, name string",
        [(1, "hot"), (None, "null"), (2, "cold"), (9, "unused")],
    )
    matched = [(1, "hot")] * 50 + [(None, "null")] * 5 + [(2, "cold")]
    assert_rows(ops.lookup(df, names, ["k"], "inner"), matched)
    assert_rows(ops.lookup(df, names, ["k"]), matched + [(3, None)] + [(4, None)] * 5)


@pytest.mark.usefixtures("large_data_plans")
def test_table_over_size_limit_is_not_broadcast(spark):
    ids = spark.range(100)
    assert "Broadcast" not in physical_plan(
        ops.lookup(ids, ids.withColumn("x", F.lit(1)), ["id"])
    )


def test_lookup_size_estimate_includes_nested_strings(spark):
    nested = spark.range(10).select(
        "id", F.create_map("id", F.array(F.repeat(F.lit("x"), 1000)))
    )
    assert 10_000 < ops.Lookup(nested).measured["bytes"] < 12_000


def test_revision_upserts_are_commutative_and_idempotent(spark):
    original = ops.unrevised(
        table(spark, "k int, x int", [(1, 10), (2, 20)]), {"at": "int"}
    )
    batches = [[(2, 21, 1), (3, 31, 2)], [(2, None, 2), (3, 30, 1), (3, 29, 0)]]
    for first, second in permutations(batches):
        revised = original
        for batch in (first, second, first):
            revised = ops.apply_revisions(
                revised, table(spark, "k int, x int, at int", batch), ["k"], ["at"]
            )
        assert_rows(
            revised,
            [(1, 10, None, "kept"), (2, None, 2, "updated"), (3, 31, 2, "inserted")],
        )


BOX_SCHEMA = "box int, lat_min double, lat_max double, lon_min double, lon_max double"


@pytest.fixture(scope="module")
def boxes():
    """Return bounding boxes with widely varying sizes, shared edges and some invalid bounds."""
    rng = random.Random(1)
    bounds = [(-INF, INF, 0.0, 0.25), (1.0, 0.0, 0.0, 1.0), (0.0, NAN, 0.0, 1.0)]
    for _ in range(40):
        lat = rng.randint(-8, 8) / 4
        lon = rng.randint(-8, 8) / 4
        height, width = rng.choices([0, 0.25, 0.5, 3, 500], k=2)
        bounds.append((lat, lat + height, lon, lon + width))
    return [(box_id, *box) for box_id, box in enumerate(bounds)]


@pytest.mark.usefixtures("either_plan")
def test_assigns_points_to_all_containing_boxes(spark, boxes):
    points = [(lat / 4, lon / 4) for lat in range(-9, 10) for lon in range(-9, 10)] + [
        (1e300, 0.1)
    ]
    df = table(spark, "lat double, lon double", [*points, (None, 0.0)])
    expected = [
        (lat, lon, box_id)
        for lat, lon in points
        for box_id, south, north, west, east in boxes
        if south <= lat <= north and west <= lon <= east
    ]
    assert_rows(
        ops.assign_boxes(df, table(spark, BOX_SCHEMA, boxes), "box", "lat", "lon"),
        expected,
    )


def test_touching_boxes_returns_intersecting_pairs(spark, boxes):
    valid_boxes = [box for box in boxes if box[1] <= box[2]]
    expected = [
        (a[0], b[0])
        for a, b in combinations(valid_boxes, 2)
        if max(a[1], b[1]) <= min(a[2], b[2]) and max(a[3], b[3]) <= min(a[4], b[4])
    ]
    assert_rows(ops.touching_boxes(table(spark, BOX_SCHEMA, boxes), "box"), expected)
