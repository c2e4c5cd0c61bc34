from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basinframe import operators as ops
from tests.support import NAN, assert_rows, table

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
JAN_END = date(2024, 1, 31)
FEB_END = date(2024, 2, 29)
MAR_END = date(2024, 3, 31)


@pytest.fixture
def readings(spark):
    rows = [(1, 1, 1.0), (1, 15, 3.0), (1, 20, NAN), (3, 5, 5.0)]
    timestamped_rows = [(datetime(2024, month, day), x) for month, day, x in rows]
    return table(spark, "t timestamp_ntz, x double", [*timestamped_rows, (None, 9.0)])


def test_period_mean_is_sparse_and_labelled_by_month_start(readings):
    assert_rows(ops.period_mean(readings, "t", ["x"]), [(JAN, 2.0), (MAR, 5.0)])


def test_resampling_is_dense_and_labelled_by_month_end(readings):
    expected = [(JAN_END, 3, 2.0), (FEB_END, 0, None), (MAR_END, 1, 5.0)]
    assert_rows(ops.resample_monthly(readings, "t", ["x"], count="n"), expected)
    assert_rows(ops.resample_monthly(readings.limit(0), "t", ["x"]), [])


def test_complete_periods_interpolates_forward_fills_or_leaves_null(spark):
    yearly_df = table(
        spark,
        "y int, line double, held int, other int",
        [(2, 1.0, 1, 1), (5, 7.0, 2, 2)],
    )
    span = (F.lit(1), F.lit(6))
    completed_df = ops.complete_periods(
        yearly_df,
        [],
        "y",
        grain="year",
        interpolate=["line"],
        carry=["held"],
        span=span,
    )
    interpolated = [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]
    filled = [1, 1, 1, 1, 2, 2]
    assert_rows(
        completed_df,
        zip(range(1, 7), interpolated, filled, [None, 1, None, None, 2, None]),
    )


def test_previous_period_is_null_after_a_gap(spark):
    yearly_df = table(spark, "y int, x int", [(1, 10), (2, 20), (4, 40)])
    lagged_df = ops.add_previous_period(
        yearly_df, [], "y", {"before": "x"}, grain="year"
    )
    assert_rows(lagged_df, [(1, 10, None), (2, 20, 10), (4, 40, None)])


def test_missing_periods_uses_global_period_range(spark):
    df = table(
        spark,
        "k string, y long",
        [("A", 2020), ("A", 2022), ("B", 2021), ("B", 2021), ("C", None)],
    )
    assert_rows(
        ops.missing_periods(df, ["k"], "y"), [("A", 2021), ("B", 2020), ("B", 2022)]
    )


def test_pivot_and_align_series(spark):
    rows = [
        (1, "a", 1.0, 2.0),
        (1, "b", None, None),
        (2, "a", 3.0, 4.0),
        (3, "other", 5.0, 6.0),
    ]
    panel_df = table(spark, "t int, node string, x double, y double", rows)
    wide_df = ops.pivot_series(panel_df, ["t"], "node", ["a", "b"], ["x", "y"])
    assert wide_df.columns == ["t", "x_a", "x_b", "y_a", "y_b"]
    assert_rows(
        wide_df,
        [(1, 1.0, None, 2.0, None), (2, 3.0, None, 4.0, None), (3, *[None] * 4)],
    )
    aligned_df = ops.align_series(panel_df, ["t"], "node", ["a", "b"], ["x", "y"])
    assert aligned_df.columns == ["t", "x_a", "y_a", "x_b", "y_b"]
    assert_rows(aligned_df, [(1, 1.0, 2.0, None, None)])


def test_pivot_rejects_duplicate_keys(spark):
    panel_df = table(
        spark, "t int, node string, x double", [(1, "a", 1.0), (1, "a", 2.0)]
    )
    with pytest.raises(PySparkException, match="occurs twice"):
        ops.pivot_series(panel_df, ["t"], "node", ["a"], ["x"]).collect()


def test_monthly_pivot_weights_timestamps_equally(spark):
    name = "N.T.K. (mg/L)"
    rows = [(JAN, name, 1.0), (JAN, name, 3.0), (JAN_END, name, 8.0), (MAR, "pH", 7.0)]
    samples_df = table(
        spark, "t date, p string, x double", [*rows, (date(2025, 1, 1), "pH", None)]
    )
    wide_df = ops.pivot_monthly_mean(samples_df, "t", "p", [name, "pH"], "x")
    assert wide_df.columns == ["t", name, "pH"]
    assert_rows(
        wide_df, [(JAN_END, 5.0, None), (FEB_END, None, None), (MAR_END, None, 7.0)]
    )


def test_unpivot_assigns_months_by_column_position(spark):
    yearly_df = table(
        spark, "f string, y int, dec double, jan double", [("a", 2024, 1.0, None)]
    )
    monthly_df = ops.unpivot_months(yearly_df, "y", ["dec", "jan"], "t", "x")
    assert_rows(monthly_df, [("a", JAN, 1.0), ("a", FEB, None)])
