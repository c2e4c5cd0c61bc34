"""Tests that layers are shuffled by basin once and stay partitioned. Rows here are synthetic."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from basinframe import operators as ops
from basinframe.plans import master
from basinframe.plans.climate.panel import build_master, read_panel
from basinframe.plans.hydrology.monthly import SCALED_LEVEL, basin_hydrology_monthly
from basinframe.plans.master.causal import causal_layers
from basinframe.plans.master.layers import basin_layers, find_skewed_basins
from basinframe.plans.master.matrix import BASIN_KEYS, merge_layers
from basinframe.plans.quality.monthly import aggregate_monthly_means
from basinframe.runtime import materialize_by, get_parallelism
from tests.jobs.test_plans import steps
from tests.support import NAN, assert_rows, write_raw_tables, table

JAN, FEB, MAR = (date(2020, month, 1) for month in (1, 2, 3))
RECEIVED_AT = datetime(2026, 1, 1)
BASINS = [("A", 0.0, 1.0, 0.0, 1.0, None)]
MATRIX_JOBS = [master.basin_training_matrix_causal, master.basin_training_matrix]


def sample(day, basin, result, parameter="pH"):
    return (1, day, basin, None, None, parameter, result, None, None)


@pytest.fixture
def results(spark):
    first_day = datetime(2020, 1, 5)
    second_day = datetime(2020, 1, 6)
    rows = [
        *[(basin, 1, first_day, 1.0) for basin in ("BUSY", None)] * 3,
        *[(basin, 1, second_day, 3.0) for basin in ("BUSY", None, "QUIET", "")],
        ("QUIET", 1, None, 9.0),
        ("BLANK", 1, first_day, NAN),
    ]
    return table(
        spark, "cuenca string, slot int, fecha timestamp_ntz, valor double", rows
    )


@pytest.mark.usefixtures("either_plan")
def test_skew_aware_aggregation_matches_plain_aggregation(results):
    for df in (results, results.limit(0)):
        assert_rows(
            aggregate_monthly_means(df, ops.heavy_keys(df, BASIN_KEYS)),
            aggregate_monthly_means(df),
        )
    counts_df = ops.reduce_per_key(
        results,
        BASIN_KEYS,
        lambda df: df.groupBy(*BASIN_KEYS).count(),
        ops.heavy_keys(results, BASIN_KEYS),
    )
    assert_rows(
        counts_df, [("BUSY", 4), (None, 4), ("QUIET", 2), ("", 1), ("BLANK", 1)]
    )


def test_climate_matrix_uses_one_shuffle(spark, data_dir, monkeypatch):
    panel_df = read_panel(spark, data_dir)
    monkeypatch.setattr(type(panel_df), "checkpoint", lambda df: df)
    climate_df = ops.reduce_per_key(panel_df, BASIN_KEYS, build_master, ops.HeavyKeys())
    assert steps(climate_df).count("Exchange") == 1


@pytest.mark.usefixtures("large_data_plans")
def test_skewed_basin_is_preaggregated_before_shuffle(results):
    plans_by_basin = {}

    def aggregate_and_record_plan(df):
        means_df = aggregate_monthly_means(df)
        plans_by_basin.update({row.cuenca: steps(means_df) for row in df.collect()})
        return means_df

    ops.reduce_per_key(
        results,
        BASIN_KEYS,
        aggregate_and_record_plan,
        ops.heavy_keys(results, BASIN_KEYS),
    )
    assert plans_by_basin["BUSY"].index("HashAggregate") < plans_by_basin["BUSY"].index(
        "Exchange"
    )
    assert plans_by_basin["QUIET"].count("Exchange") == 1


def test_basin_exceeding_average_rows_per_task_is_skewed(spark):
    small_basins = [(f"quiet {n}",) for n in range(4 * get_parallelism(spark))]
    df = table(
        spark, "cuenca string", [*small_basins, *[("BUSY",)] * get_parallelism(spark)]
    )
    assert_rows(
        df.filter(find_skewed_basins(df).match(BASIN_KEYS)).distinct(), [("BUSY",)]
    )
    assert not find_skewed_basins(df.limit(0)) and not ops.heavy_keys(df, BASIN_KEYS)


def test_materialized_table_preserves_partitioning(spark, results):
    counts_df = materialize_by(results, BASIN_KEYS).groupBy(*BASIN_KEYS).count()
    assert "Exchange" not in steps(counts_df)
    assert_rows(counts_df, results.groupBy(*BASIN_KEYS).count())
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("build_layers", [causal_layers, basin_layers])
def test_layers_are_merged_without_a_shuffle(spark, damaged_dir, build_layers):
    merged_df = merge_layers(build_layers(spark, damaged_dir))
    assert "Exchange" not in steps(merged_df)
    basin_months = [(row.cuenca, row.fecha) for row in merged_df.collect()]
    assert len(basin_months) == len(set(basin_months)) > 0


def test_filled_levels_are_checkpointed_without_extra_shuffle(
    spark, damaged_dir, monkeypatch
):
    expected_df = basin_hydrology_monthly(spark, damaged_dir)
    original_checkpoint = type(expected_df).checkpoint
    operators = []

    def checkpoint_spy(df):
        if SCALED_LEVEL in df.columns:
            operators.extend(steps(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(expected_df), "checkpoint", checkpoint_spy)
    level_df = basin_layers(spark, damaged_dir).level
    # Expect three shuffles: by location and month, by basin and month, and by basin.
    assert operators.count("Exchange") == 3
    assert_rows(level_df, expected_df)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("job", MATRIX_JOBS)
def test_invalid_rows_are_dropped_and_replicates_count_once(spark, tmp_path, job):
    levels = [
        ("01", "1"),
        ("02", "1"),
        ("02", "1"),
        ("02", "4"),
        ("02", None),
        ("03", "5"),
    ]
    # With this many other basins, A counts as skewed only under the large-data settings.
    ungauged = [f"ungauged {n}" for n in range(20 * get_parallelism(spark))]
    data_dir = write_raw_tables(
        tmp_path,
        basins=BASINS,
        river_levels=[
            (1, f"2020-{m}-15", x, "0.5", "0.5", RECEIVED_AT) for m, x in levels
        ],
        node_climate=[
            *[
                ("A", "Alta", 202001 + n, x, None, None)
                for n, x in enumerate([2.0, None, 4.0])
            ],
            ("A", "Other", 202001, 8.0, None, None),
            ("A", "Alta", 202013, 99.0, None, None),
            *[(basin, "Alta", 202001, 99.0, None, None) for basin in ungauged],
        ],
        lab_samples=[
            sample("2020-01-15", "A", "2"),
            *[sample("2020-02-10", "A", "3")] * 3,
            sample("2020-02-20", "A", "5"),
            sample("2020-03-15", "A", "10"),
            *[sample("2020-02-10", None, "99")] * 3,
            *[sample("2020-02-11", "A", result) for result in (None, "", "junk")],
            sample(None, "A", "99"),
            sample("2020-02-10", "A", "99", parameter=None),
            *[sample("2020-02-10", basin, "99") for basin in ungauged],
        ],
    )
    variables = {
        "precipitacion_mm_alta": [0.5, 0.0, 1.0],
        "valorobservado": [0.0, 0.25, 1.0],
        "lab:pH": [0.0, 0.25, 1.0],
    }
    matrix_df = job(spark, data_dir).drop("side")
    assert_rows(
        ops.filter_values(matrix_df, "variable_name", list(variables)),
        [
            ("A", m, name, x)
            for name, xs in variables.items()
            for m, x in zip((JAN, FEB, MAR), xs)
        ],
    )


@pytest.mark.parametrize("job", MATRIX_JOBS)
def test_job_fails_on_duplicate_node_month(spark, tmp_path, job):
    duplicates = [("A", "Other", 202001, 1.0, None, None)] * 2
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="A/Other has month 202001 twice"
    ):
        job(spark, write_raw_tables(tmp_path, basins=BASINS, node_climate=duplicates))
