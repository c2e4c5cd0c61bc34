"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from basinframe.operators.skew import heavy_keys
from basinframe.plans import climate, context, hydrology, quality
from basinframe.plans.climate.panel import build_master, read_panel
from basinframe.plans.context.ocean_index import read_study_index
from basinframe.plans.hydrology.monthly import aggregate_study_levels
from basinframe.plans.hydrology.readings import read_levels
from tests.support import physical_plan


def steps(df):
    """Return the operator names in the physical plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (quality.parse_measurements, 0),
        (context.climate_index_wide, 0),
        (climate.align_series, 1),
        (climate.seasonal_anomalies, 1),
        (hydrology.reading_diffs_lags, 1),
        (hydrology.resample_monthly, 2),
        (context.fill_forward_backward, 2),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(spark, data_dir, job, shuffles):
    plan = steps(job(spark, data_dir))
    assert (plan.count("Scan"), plan.count("Exchange")) == (1, shuffles)


def test_climate_master_has_one_scan_and_no_joins(spark, data_dir):
    plan = steps(build_master(read_panel(spark, data_dir)))
    assert plan.count("Scan") == 1 and not any("Join" in operator for operator in plan)


@pytest.mark.parametrize(
    ("job", "reduction"),
    [
        (hydrology.sort_head, "WindowGroupLimit"),
        (hydrology.resample_monthly, "HashAggregate"),
        (hydrology.station_audit, "HashAggregate"),
        (context.fill_forward_backward, "HashAggregate"),
    ],
)
def test_raw_rows_are_reduced_before_shuffle(spark, data_dir, job, reduction):
    plan = steps(job(spark, data_dir))
    assert plan.index(reduction) < plan.index("Exchange")


def test_unused_columns_are_pruned(spark, data_dir):
    plan = physical_plan(hydrology.describe_approx(spark, data_dir))
    assert "ReadSchema: struct<codigoestacion:bigint,valorobservado:string>" in plan


def test_filters_on_source_columns_are_pushed_down(spark, data_dir):
    [pushed] = re.findall(
        "PushedFilters.*", physical_plan(read_study_index(spark, data_dir))
    )
    assert "EqualTo(archivo,oni.txt)" in pushed and "EqualTo(formato,long)" in pushed


def test_each_field_is_parsed_once(spark, data_dir):
    assert (
        physical_plan(aggregate_study_levels(read_levels(spark, data_dir))).count(
            "RLIKE"
        )
        == 4
    )


@pytest.mark.usefixtures("large_data_plans")
def test_skewed_key_filter_is_pushed_down(spark, data_dir):
    levels_df = read_levels(spark, data_dir)
    station_keys = ["codigoestacion"]
    skewed_df = levels_df.filter(
        heavy_keys(levels_df, station_keys).match(station_keys)
    )
    assert re.search(r"PushedFilters.*In\(codigoestacion", physical_plan(skewed_df))
