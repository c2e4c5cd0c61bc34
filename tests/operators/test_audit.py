import re

import pytest
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe.runtime import session_settings
from tests.support import NAN, assert_rows, physical_plan, table


@pytest.fixture
def flawed(spark):
    return table(spark, "k int, `x.y` double", [(1, None), (1, NAN), (2, 2.0)])


def test_duplicate_count_treats_null_and_nan_as_equal(flawed):
    assert_rows(ops.audit_table(flawed), [(3, 2, 2, 1)])
    assert_rows(ops.audit_table(flawed, ["k"]), [(1, 2, 2, 2, 1), (2, 1, 2, 0, 0)])
    assert_rows(ops.audit_table(flawed.limit(0)), [(0, 2, 0, 0)])


def test_null_profile(flawed):
    assert_rows(ops.null_profile(flawed), [("k", 0, 3), ("x.y", 2, 3)])
    assert_rows(ops.null_profile(flawed, only_incomplete=True), [("x.y", 2, 3)])


def test_range_check_tolerates_rounding_error_and_missing_values(spark):
    values = [0.0, 1.0, 1 + 1e-12, -1e-12, 1.001, -0.001, None, NAN]
    matrix = table(spark, "t int, x double", enumerate(values))
    assert_rows(ops.audit_feature_matrix(matrix, ["x"], expected=8), [(8, 1, 8, 2, 2)])


def test_quality_gate_fails_rule_with_null_metric(spark):
    df = table(spark, "k int, x double", [(1, None), (2, 2.0)])
    rules = [
        ops.Rule.at_most("top", F.max("x"), 5),
        ops.Rule.no_nulls(df),
        ops.Rule.unit_range(["x"]),
    ]
    expected = [
        (1, "top", None, False),
        (1, "no_nulls", 1.0, False),
        (1, "unit_range", 0.0, True),
        (2, "top", 2.0, True),
        (2, "no_nulls", 0.0, True),
        (2, "unit_range", 1.0, False),
    ]
    assert_rows(ops.quality_gate(df, rules, ["k"]), expected)


def test_reconciliation_uses_previous_stage_output_as_input(spark):
    df = table(spark, "k int, x int", [(1, 1), (2, None), (3, 3), (None, 4)])
    stages = [
        ops.Stage("a", F.col("k") > 1, F.col("x")),
        ops.Stage("b", F.col("x") > 0, F.col("k")),
    ]
    assert_rows(ops.reconcile_counts(df, stages), [("a", 4, 2, 1), ("b", 2, 1, 0)])
    assert_rows(ops.reconcile_merge("join", df, df.union(df), "x"), [("join", 4, 8, 2)])


def test_audit_partition_count_scales_with_table_size(spark):
    def count_partitions(n_rows):
        key = F.col("id") % (n_rows - 10)
        df = spark.range(n_rows).select(
            key.alias("k"), F.when(key > 0, 1.0).alias("x.y")
        )
        with session_settings(spark, {"spark.basinframe.taskBytes": "800"}):
            audit = ops.audit_table(df)
        plan = physical_plan(audit)
        assert_rows(audit, [(n_rows, 2, 2, 10)])
        assert plan.index(") Exchange") < plan.index(") HashAggregate")
        return int(re.search(r"hashpartitioning\(.*?, (\d+)\)", plan)[1])

    cores = spark.sparkContext.defaultParallelism
    assert (count_partitions(800 * cores), count_partitions(1600 * cores)) == (
        8 * cores,
        16 * cores,
    )
