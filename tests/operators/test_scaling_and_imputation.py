from datetime import date

import numpy as np
import pytest

from basinframe import operators as ops
from tests.support import INF, NAN, assert_rows, collect_rows, table


def make_indexed_table(spark, values):
    return table(spark, "t int, `x.y` double", enumerate(values))


def collect_ordered_values(df, column_index=1):
    return [row[column_index] for row in sorted(collect_rows(df))]


@pytest.mark.parametrize("bounded", [False, True])
@pytest.mark.parametrize(
    ("values", "nulls", "expected"),
    [
        ([None, 10.0, 20.0, INF], "zero", [0, 0.5, 1, 0]),
        ([NAN, 10.0, 20.0], "keep", [None, 0, 1]),
        ([7.0, 7.0], "zero", [0, 0]),
        ([0.1 + 0.2, 0.3], "zero", [0, 0]),
        ([None, None], "keep", [None, None]),
        ([], "zero", []),
    ],
)
def test_minmax_scale(spark, values, nulls, expected, bounded):
    scaled_df = ops.minmax_scale(
        make_indexed_table(spark, values), ["x.y"], nulls=nulls, bounded=bounded
    )
    assert collect_ordered_values(scaled_df) == expected


@pytest.mark.usefixtures("either_plan")
def test_minmax_scales_each_key_independently(spark):
    df = table(
        spark,
        "k string, x int",
        [("a", 0), ("a", 1), ("a", 4), (None, 100), (None, 200)],
    )
    expected = [("a", 0.0), ("a", 0.25), ("a", 1.0), (None, 0.0), (None, 1.0)]
    assert_rows(ops.minmax_scale(df, ["x"], ["k"]), expected)


def test_scale_numeric_columns_skips_key_and_string_columns(spark):
    df = table(
        spark,
        "`Año_Mes` long, name string, x int",
        [(201501, "a", 2), (201502, "b", 4)],
    )
    assert_rows(
        ops.scale_numeric_columns(df, ["año_mes"]),
        [(201501, "a", 0.0), (201502, "b", 1.0)],
    )
    assert_rows(ops.scale_numeric_columns(df.select("name")), [("a",), ("b",)])


def test_fitted_minmax_bounds_apply_to_new_rows(spark):
    bounds_df = ops.fit_minmax(
        table(spark, "k int, x double", [(1, 0.0), (1, 2.0)]), ["x"], ["k"]
    )
    new_df = table(spark, "k int, x double", [(1, 2.0), (1, 3.0), (2, 1.0)])
    expected = [(1, 2.0, 1.0, False), (1, 3.0, 1.5, True), (2, 1.0, None, None)]
    assert_rows(ops.apply_minmax(new_df, bounds_df, ["x"], ["k"]), expected)


def test_keys_must_be_a_list(spark):
    with pytest.raises(TypeError, match="list of column names"):
        ops.minmax_scale(make_indexed_table(spark, [1.0]), ["x.y"], "t")


def test_scaling_is_fitted_on_training_rows_only(spark):
    split_df = ops.train_validation_split(
        make_indexed_table(spark, [0.0, 2.0, 8.0]), "t", 2, ["x.y"]
    )
    assert_rows(
        split_df, [(0, 0.0, "train"), (1, 1.0, "train"), (2, 4.0, "validation")]
    )


@pytest.mark.parametrize("bounded", [False, True])
def test_zscore_scale(spark, bounded):
    for values, expected in [([1.0, None, 3.0], [-1, None, 1]), ([0.1] * 9, [0] * 9)]:
        scaled_df = ops.zscore_scale(
            make_indexed_table(spark, values), ["x.y"], bounded=bounded
        )
        assert collect_ordered_values(scaled_df) == expected


def test_outliers_are_capped_or_dropped(spark):
    df = make_indexed_table(spark, [1.0, None, 3.0, 101.0])
    assert collect_ordered_values(ops.cap_outliers(df, "x.y", quantile=0.75)) == [
        1,
        None,
        3,
        52,
    ]
    assert collect_ordered_values(ops.cap_outliers(df, "x.y", limit=2)) == [
        1,
        None,
        2,
        2,
    ]
    assert collect_ordered_values(
        ops.cap_outliers(df, "x.y", limit=3, mode="drop")
    ) == [1, None, 3]


@pytest.mark.parametrize("bounded", [False, True])
def test_overall_mean_includes_seasonally_imputed_values(spark, bounded):
    months = [date(2024, 1, 1), date(2025, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
    df = table(
        spark, "i int, x double, t date", zip(range(4), [10.0, None, 40.0, NAN], months)
    )
    seasonal_df = ops.impute_seasonal_mean(df, "t", "x", bounded=bounded)
    assert collect_ordered_values(seasonal_df) == [10, 10, 40, None]
    assert collect_ordered_values(
        ops.impute_mean(seasonal_df, "x", bounded=bounded)
    ) == [10, 10, 40, 20]


def test_seasonal_imputation_skips_null_dates(spark):
    rows = [(None, 5.0), (None, None)]
    assert_rows(
        ops.impute_seasonal_mean(table(spark, "t date, x double", rows), "t", "x"), rows
    )


def test_nearest_neighbour_imputation_breaks_ties_by_time(spark):
    donors = [
        ("a", 1, 0.1, 10.0),
        ("a", 2, 0.3, 30.0),
        ("a", 3, 0.2, 50.0),
        ("b", 1, 9.0, 1.0),
    ]
    recipients = [("a", 4, 0.2), ("b", 2, 0.0), ("c", 1, 0.0)]
    df = table(
        spark,
        "k string, t int, p double, x double",
        donors + [(*row, None) for row in recipients],
    )
    expected = donors + [(*row, x) for row, x in zip(recipients, [30.0, 1.0, None])]
    assert_rows(ops.impute_nearest(df, ["k"], "t", "x", ["p"], 2), expected)


def test_chained_imputation_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(40, 3)).cumsum(axis=1)
    missing = np.column_stack([np.zeros(40, bool), rng.random((40, 2)) < 0.3])
    rows = [
        ("a", t, *row)
        for t, row in enumerate(np.where(missing, np.nan, values).tolist())
    ]
    df = table(spark, "k string, t int, p double, x double, y double", rows)

    values = np.where(missing, np.average(values, axis=0, weights=~missing), values)
    for target in [1, 2] * 10:
        design = np.column_stack([np.ones(40), np.delete(values, target, 1)])
        mask = missing[:, target]
        values[mask, target] = (
            design[mask] @ np.linalg.lstsq(design[~mask], values[~mask, target])[0]
        )
    expected = [("a", t, *row) for t, row in enumerate(values.tolist())]
    assert_rows(ops.impute_chained(df, ["k"], "t", ["x", "y"], ["p"], 10), expected)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ([1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 6.0, 100.0], 40.0),
        ([0.3, 0.1 + 0.2, 0.3, 9.0], [2.0, 4.0, 6.0, 100.0], 500.0),
        ([0.1, 0.1, 0.1, 9.0], [None] * 4, 20.0),
    ],
    ids=["collinear", "constant", "empty"],
)
def test_chained_imputation_skips_degenerate_predictors(spark, first, second, expected):
    rows = zip("aaaa", range(4), first, [10.0, 20.0, 30.0, None], second)
    df = table(spark, "k string, t int, p double, x double, y double", rows)
    imputed_df = ops.impute_chained(df, ["k"], "t", ["x", "y"], ["p"], 2)
    assert collect_ordered_values(imputed_df, 3) == pytest.approx(
        [10, 20, 30, expected]
    )
