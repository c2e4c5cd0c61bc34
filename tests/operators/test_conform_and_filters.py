from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from basinframe import operators as ops
from tests.support import INF, NAN, assert_rows, table


def test_coercion_preserves_rows_and_column_order(spark):
    raw = table(
        spark,
        "`a.b` string, id int, t string, x double",
        [("1.5", 1, "2024-01-01", NAN), ("x", 2, "never", INF), (None, 3, None, 2.0)],
    )
    typed = ops.coerce_types(raw, numbers=["a.b", "x"], times=["t"])
    assert typed.columns == raw.columns
    assert_rows(
        typed,
        [
            (1.5, 1, datetime(2024, 1, 1), None),
            (None, 2, None, None),
            (None, 3, None, 2.0),
        ],
    )


def test_strict_coercion_reports_invalid_value(spark):
    assert_rows(
        ops.coerce_types(table(spark, "t string", [(None,)]), times=["t"], strict=True),
        [(None,)],
    )
    with pytest.raises(PySparkException, match="Cannot read t as timestamp_ntz: never"):
        ops.coerce_types(
            table(spark, "t string", [("never",)]), times=["t"], strict=True
        ).collect()


def test_conform_columns_uses_first_matching_header(spark):
    raw = table(spark, "` n. corriente ` int, prop_obse int, para int", [(1, 2, 3)])
    conformed = ops.conform_columns(
        raw, {"name": ["para", "obse"], "river": ["corriente"]}
    )
    assert conformed.columns == ["name", "river"]
    assert_rows(conformed, [(2, 1)])
    with pytest.raises(ValueError, match="town"):
        ops.conform_columns(raw, {"town": ["municipio"]})


def test_stack_series_unions_by_name(spark):
    tables = {
        "a": table(spark, "x int, y int", [(1, 2)]),
        "b": table(spark, "y int", [(3,), (3,)]),
    }
    assert_rows(
        ops.stack_series(tables, "node"), [("a", 1, 2), ("b", None, 3), ("b", None, 3)]
    )


def test_year_month_filter_drops_invalid_keys(spark):
    keys = table(
        spark, "k long", [(201501,), (201512,), (201513,), (201500,), (7,), (None,)]
    )
    assert_rows(ops.filter_valid_year_month(keys, "k"), [(201501,), (201512,)])


def test_bbox_filter_includes_boundaries(spark):
    inside = [(4.0, -74.5), (5.5, -73.5)]
    points = table(
        spark,
        "lat double, lon double",
        [*inside, (4.96, -73.0), (None, -74.0), (NAN, -74.0)],
    )
    assert_rows(
        ops.filter_bbox(points, ops.Box(4.0, 5.5, -74.5, -73.5), "lat", "lon"), inside
    )


def test_max_threshold_is_inclusive_and_keeps_negatives(spark):
    valid_rows = [(0.5,), (1.2,), (5.0,), (-1.0,)]
    levels = table(spark, "x double", [*valid_rows, (248.0,), (None,), (NAN,)])
    assert_rows(ops.filter_max_threshold(levels, "x", 5.0), valid_rows)


def test_contains_folds_accents_only_when_enabled(spark):
    names = table(
        spark, "x string", [("rio bogota",), ("Río Bogotá",), ("Teusacá",), (None,)]
    )
    assert_rows(ops.filter_contains(names, "x", ["BOGOTA", "."]), [("rio bogota",)])
    assert_rows(
        ops.filter_contains(names, "x", ["BOGOTA"], fold=True),
        [("rio bogota",), ("Río Bogotá",)],
    )


def test_contains_compares_code_points(spark):
    decomposed = [("Bogota\u0301",)]
    assert_rows(
        ops.filter_contains(table(spark, "x string", decomposed), "x", ["TA"]),
        decomposed,
    )


def test_filter_values_requires_exact_match(spark):
    names = table(spark, "x string", [("Sopó",), ("\tSopó ",), ("SOPÓ",), (None,)])
    assert_rows(ops.filter_values(names, "x", ["Sopó"]), [("Sopó",)])
    assert_rows(
        ops.filter_values(names, "x", ["Sopó"], strip=True), [("Sopó",), ("\tSopó ",)]
    )


def test_time_range_bounds_are_inclusive(spark):
    days = [(date(2024, 1, day),) for day in (1, 2, 3, 4)]
    df = table(spark, "d date", [*days, (None,)])
    assert_rows(ops.filter_time_range(df, "d"), days)
    assert_rows(
        ops.filter_time_range(df, "d", date(2024, 1, 2), date(2024, 1, 3)), days[1:3]
    )
