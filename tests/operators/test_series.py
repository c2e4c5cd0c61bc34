from collections import Counter
from datetime import date

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe.runtime import session_settings
from tests.support import NAN, assert_rows, collect_rows, table

SCHEMA = "k string, t int, `x.y` double"


def make_series(spark, values):
    return table(spark, SCHEMA, [("a", t, x) for t, x in enumerate(values)])


def collect_values(df):
    return [row[2] for row in sorted(collect_rows(df))]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("keys", [["k"], []])
def test_gap_filling(spark, keys):
    df = make_series(spark, [None, 1.0, NAN, None, 7.0, None])
    series = ops.Series(keys, ["t"]).split_long(df)
    assert collect_values(ops.interpolate_linear(df, series, ["x.y"])) == [
        1,
        1,
        3,
        5,
        7,
        7,
    ]
    assert collect_values(ops.fill_forward_backward(df, series, ["x.y"])) == [
        1,
        1,
        1,
        1,
        7,
        7,
    ]


@pytest.mark.usefixtures("large_data_plans")
@given(
    points=st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "b", None]),
            st.none() | st.integers(-9, 9).map(float),
        ),
        min_size=10,
        max_size=60,
    )
)
def test_interpolation_with_skewed_keys_matches_pandas(spark, points):
    rows = [(k, t, x) for t, (k, x) in enumerate(points)] + [("short", 0, None)]
    df = table(spark, SCHEMA, rows)
    series = ops.Series(["k"], ["t"]).split_long(df)
    assert series.heavy

    pdf = pd.DataFrame(rows, columns=["k", "t", "x"]).astype({"x": float})
    filled = pdf.groupby("k", dropna=False).x.transform(
        lambda x: x.interpolate().bfill()
    )
    expected = [(k, t, None if pd.isna(x) else x) for (k, t, _), x in zip(rows, filled)]
    assert_rows(ops.interpolate_linear(df, series, ["x.y"]), expected)


@pytest.mark.usefixtures("either_plan")
def test_lags_and_diffs_use_previous_row_in_each_series(spark):
    rows = [
        ("a", 1, 10.0),
        ("b", 2, 99.0),
        ("a", 3, 14.0),
        ("a", 4, None),
        ("a", None, 1.0),
    ]
    df = table(spark, SCHEMA, rows)
    series = ops.Series(["k"], ["t"]).split_long(df)
    lags = [(None, 1), (None, 1), (10.0, 2), (14.0, 3), (None, 4)]
    lagged_df = ops.add_lags(df, series, {"lag": "x.y"}, row_number="n")
    assert_rows(lagged_df, [row + lag for row, lag in zip(rows, lags)])
    diffs = [None, None, 4.0, None, None]
    assert_rows(
        ops.add_diffs(df, series, ["x.y"]), [(*row, d) for row, d in zip(rows, diffs)]
    )


@pytest.mark.usefixtures("large_data_plans")
def test_duplicate_rows_are_numbered_consecutively_across_partitions(spark):
    duplicates_df = spark.range(20_000).select(
        F.lit("a").alias("k"), F.lit(1.0).alias("x")
    )
    series = ops.Series(["k"], ["x"]).split_long(duplicates_df)
    numbered_df = ops.add_lags(duplicates_df, series, {"lag": "x"}, row_number="n")
    actual_pdf = (
        numbered_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert sorted(actual_pdf.n) == list(range(1, 20_001))
    assert list(actual_pdf[actual_pdf.lag.isna()].n) == [1]
    assert actual_pdf.task.value_counts().max() < 10_000


def test_sort_evenly_distributes_ties_across_partitions(spark):
    df = spark.range(9_000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("x"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_rows(
            ops.sort_evenly(df, ["x"]).withColumn("task", F.spark_partition_id())
        )
    assert [x for x, _ in actual] == [*range(0, 9_000, 2), *[None] * 4_500]
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 3_000


def test_calendar_dates_are_assigned_by_row_position(spark):
    df = spark.range(132)
    series = ops.Series([], ["id"])
    dated_rows = sorted(
        collect_rows(
            ops.assign_calendar(
                df, series, date(2015, 1, 1), {"w": "week", "m": "month"}
            )
        )
    )
    assert dated_rows[0] == (0, date(2015, 1, 4), date(2015, 1, 1))
    assert dated_rows[-1] == (131, date(2017, 7, 9), date(2025, 12, 1))
    sunday_start_df = ops.assign_calendar(df, series, date(2015, 1, 4), {"w": "week"})
    assert min(collect_rows(sunday_start_df)) == (0, date(2015, 1, 4))


def test_sliding_windows_end_before_the_label_row(spark):
    df = table(
        spark,
        SCHEMA,
        [("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0), ("a", 9, 4.0), ("b", 5, 5.0)],
    )
    samples_df = ops.sliding_windows(df, ["k"], "t", F.array("`x.y`"), "x.y", 2)
    expected = [(3, [[1.0], [None]], 3.0), (9, [[None], [3.0]], 4.0)]
    assert_rows(samples_df.select("t", "features", "label"), expected)
