from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basinframe import operators as ops
from tests.support import INF, NAN, assert_rows, collect_rows, table


@pytest.mark.parametrize("bounded", [False, True])
def test_describe(spark, bounded):
    rows = [("a", x) for x in (1.0, 2.0, 3.0, 4.0, NAN, INF)] + [
        ("b", 5.0),
        ("c", None),
    ]
    df = table(spark, "k string, `x.y` double", rows + [("d", 0.1)] * 3)
    expected = [
        ("a", "x.y", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
        ("b", "x.y", 1, 5.0, None, *[5.0] * 5),
        ("c", "x.y", 0, *[None] * 7),
        ("d", "x.y", 3, 0.1, 0.0, *[0.1] * 5),
    ]
    assert_rows(ops.describe(df, ["x.y"], ["k"], bounded=bounded), expected)
    assert_rows(
        ops.describe(df.limit(0), ["x.y"], bounded=bounded), [("x.y", 0, *[None] * 7)]
    )


@pytest.mark.usefixtures("either_plan")
def test_exact_quantiles_match_numpy(spark):
    values = (
        np.random.default_rng(0).gamma(2, size=3000).round(2).tolist() + [1.0] * 1500
    )
    df = table(spark, "x double", [(x,) for x in [*values, None]])
    probabilities = {"min": 0.0, "third": 1 / 3, "high": 0.99, "max": 1.0}
    expected = np.quantile(values, list(probabilities.values())).tolist()
    assert_rows(ops.exact_quantiles(df, "x", probabilities), [expected])


def test_approx_quantiles_are_within_rank_error_bound(spark):
    permuted_df = spark.range(100_003, numPartitions=7).select(
        (F.col("id") * 7919 % 100_003).alias("x")
    )
    [(count, minimum, median, p99, maximum)] = collect_rows(
        ops.describe_approx(permuted_df, "x", {"a": 0.5, "b": 0.99})
    )
    assert (count, minimum, maximum) == (100_003, 0, 100_002)
    assert abs(median - 50_001) <= 101 and abs(p99 - 99_002) <= 101


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(200_000).select(
        "id", (F.col("id") % 2).alias("g"), (F.col("id") % 9).alias("few")
    )
    column_sets = {"many": ["id", "g"], "few": ["few"]}
    baseline = {
        g: rest
        for g, *rest in collect_rows(ops.distinct_counts_approx(df, "g", column_sets))
    }
    duplicated = collect_rows(
        ops.distinct_counts_approx(df.union(df).repartition(3), "g", column_sets)
    )
    assert set(baseline) == {0, 1, None}
    for group, row_count, high_cardinality, low_cardinality in duplicated:
        assert [row_count / 2, high_cardinality, low_cardinality] == baseline[group]
        assert (
            high_cardinality == pytest.approx(row_count / 2, rel=0.03)
            and low_cardinality == 9
        )


def test_frequent_items_excludes_rare_values(spark):
    item = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") >= 29_550, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(30_000, numPartitions=5).select(
        item.alias("a"), F.lit("x").alias("b")
    )
    assert_rows(
        ops.frequent_items(df, ["a", "b"], 0.01), [(-1, "x", 10_000), (-2, "x", 300)]
    )


def test_top_categories_break_ties_by_value(spark):
    df = table(
        spark, "c string", [(c,) for c in ["z", "z", "b", "a", None, None, None]]
    )
    assert_rows(ops.top_categories(df, "c", 2), [("z", 2, 1), ("a", 1, 2)])
    assert_rows(ops.keep_top_categories(df, "c", 2), [("z",), ("z",), ("a",)])


def test_sort_head_orders_nulls_last_and_keeps_duplicates(spark):
    df = table(spark, "k int, x int", [(1, None), (1, 2), (1, 2), (1, 3), (2, None)])
    assert_rows(
        ops.sort_head(df, ["x"], 2, ["k"]), [(1, 2, 1), (1, 2, 2), (2, None, 1)]
    )


def test_counts_ranges_distinct_values_and_completeness(spark):
    rows = [
        ("a", 2020, 1.0),
        ("a", 2020, NAN),
        ("b", 2022, 3.0),
        ("b", None, 9.0),
        (None, None, 0.0),
    ]
    df = table(spark, "k string, y int, x double", rows)
    assert_rows(ops.count_by(df, ["k", "y"]), [("a", 2020, 2), ("b", 2022, 1)])
    assert_rows(ops.value_range(df, ["y", "x"]), [(2020, 2022, 0.0, 9.0)])
    assert_rows(ops.distinct_values(df, ["k"]), [("k", "a"), ("k", "b")])
    completeness_df = ops.completeness_matrix(df, ["k"], "y", "x", count="n")
    assert_rows(
        completeness_df,
        [("a", 2020, 1), ("a", 2022, 0), ("b", 2020, 0), ("b", 2022, 1)],
    )


@pytest.fixture(scope="module")
def awkward_columns():
    """Return a pandas DataFrame of correlation edge cases.

    Covers missing values, a large offset, an outlier, and a column that is constant wherever
    another is non-null.
    """
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(12, 4)), columns=["a", "b.c", "offset", "spike"]
    )
    pdf.loc[0, ["a", "spike"]] = [np.nan, -999_999.0]
    pdf.loc[3:5, "b.c"] = np.nan
    pdf["offset"] += 1e6
    return pdf.assign(flat=0.1, nearly_flat=[5.0] + [0.1] * 11, void=np.nan)


def expected_correlations(pdf):
    for a, b in combinations_with_replacement(sorted(pdf.columns), 2):
        paired = pdf[[a, b]].dropna().to_numpy().T
        is_defined = paired.size and np.ptp(paired, axis=1).all()
        yield "k", a, b, paired.shape[1], (
            float(np.corrcoef(paired)[0, 1]) if is_defined else None
        )


@pytest.mark.parametrize("bounded", [False, True])
def test_correlation_matrix(spark, awkward_columns, bounded):
    columns = list(awkward_columns.columns)
    df = table(
        spark,
        ", ".join(f"`{name}` double" for name in columns),
        awkward_columns.to_numpy(),
    )
    expected = list(expected_correlations(awkward_columns))
    keyed_df = df.withColumn("key", F.lit("k"))
    assert_rows(
        ops.correlation_matrix(keyed_df, columns, ["key"], bounded=bounded), expected
    )
    assert_rows(
        ops.correlation_matrix(df, columns, bounded=bounded),
        [row[1:] for row in expected],
    )


@pytest.mark.parametrize("tile_size", [2, 100])
def test_series_correlations_do_not_depend_on_tiling(spark, awkward_columns, tile_size):
    rows = [
        ("k", name, date(2024, index + 1, 1), value)
        for name, values in awkward_columns.items()
        for index, value in values.items()
    ]
    df = table(spark, "key string, name string, m date, x double", rows)
    correlations_df = ops.series_correlations(
        df, ["key"], "name", "m", "x", tile_size=tile_size
    )
    assert_rows(correlations_df, expected_correlations(awkward_columns))


def test_target_ranking_excludes_undefined_correlations(spark):
    rows = [(1.0, 2.0, 3.0, 7.0), (2.0, 4.0, 2.0, 7.0), (3.0, 6.0, 1.0, 7.0)]
    df = table(spark, "y double, twin double, mirror double, flat double", rows)
    expected = [
        ("top", 1, "twin", 1.0),
        ("top", 2, "y", 1.0),
        ("bottom", 2, "y", 1.0),
        ("bottom", 3, "mirror", -1.0),
    ]
    assert_rows(ops.target_correlations(df, df.columns, "y", top=2, bottom=2), expected)
