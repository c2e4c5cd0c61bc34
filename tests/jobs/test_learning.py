"""Tests for the ML jobs on a small, fully synthetic dataset with known relationships."""

import re
import shutil
from datetime import date, datetime
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from basinframe.models import Schedule
from basinframe.plans import forecast
from basinframe.plans.forecast.recurrent import (
    SEASONAL_FEATURES,
    build_monthly_features,
    basin_series,
)
from basinframe.plans.master.causal import causal_layers
from tests.support import (
    INF,
    NAN,
    append_raw_rows,
    physical_plan,
    write_raw_tables,
    report,
    collect_rows,
    table,
)

MONTHS = [date(year, month, 1) for year in range(2015, 2026) for month in range(1, 13)]
RECEIVED_AT = datetime(2026, 1, 1)
BASIN_COUNT = 6
# Index of a month with no valid gauge readings. Reservoir volumes are missing before it.
SILENT = 50


def generate_rain(basin):
    return np.random.default_rng(basin).uniform(0, 10, len(MONTHS)).tolist()


def level_from_rain(basin, rain):
    """Return a month's river level as a linear function of the previous month's rainfall."""
    return 1 + 0.05 * (basin + 1) * rain


def volume_from_rain(rain):
    return 1e8 + 1e6 * rain


@pytest.fixture(scope="module")
def world_dir(spark, tmp_path_factory):
    basins, climate, levels, volumes = [], [], [], []
    for basin in range(BASIN_COUNT):
        name, rain, metadata = (
            str(basin),
            generate_rain(basin),
            (f"{basin}.2", "0.2", RECEIVED_AT),
        )
        basins.append((name, basin + 0.0, basin + 0.5, 0.0, 0.5, name))
        climate += [
            (name, "Alta", 201513, 99.0, None, None),
            (name, "Sur", 201506, -999.0, NAN, INF),
        ]
        for index, month in enumerate(MONTHS):
            day = month.isoformat()
            climate.append(
                (name, "Alta", month.year * 100 + month.month, rain[index], None, None)
            )
            levels += [
                (basin, day, invalid, *metadata) for invalid in ("248.0", "1,5", None)
            ]
            volumes.append(
                (day, name, volume_from_rain(rain[index]) if index >= SILENT else NAN)
            )
            if index not in (0, SILENT):
                levels += [
                    (
                        basin,
                        day,
                        str(level_from_rain(basin, rain[index - 1])),
                        *metadata,
                    )
                ] * 2

    # Each town's risk score is a random walk with small yearly steps and determines its class.
    risk = [(None, None, "#TODOS", 2022, 99.0, "Total", None, None), (None,) * 8]
    for town in range(60):
        steps = np.random.default_rng(town).normal(0, 2, 18)
        for year, score in zip(range(2007, 2025), abs(town + steps.cumsum()).tolist()):
            risk_class = "Alto" if score > 35 else "Medio" if score > 14 else "Bajo"
            risk += [
                (None, town, None, year, x, risk_class, None, None)
                for x in (score, NAN)
            ]
    tap_samples = [
        ("2019-01-01", None, 7.0, 1.0),
        ("2020-01-01", None, 7.1, NAN),
        ("2021-01-01", None, 71.0, 1.0),
    ]
    return write_raw_tables(
        tmp_path_factory.mktemp("world"),
        basins=basins,
        node_climate=climate,
        river_levels=levels,
        reservoir_volumes=volumes,
        water_risk=risk,
        tap_samples=tap_samples,
    )


@pytest.mark.parametrize(
    ("job", "variants"),
    [(forecast.level_forecast, 1), (forecast.imputation_sensitivity, 2)],
)
def test_linear_forecasts_recover_rain_level_relationship(
    spark, world_dir, job, variants
):
    pdf = job(spark, world_dir).toArrow().to_pandas()
    assert len(pdf) == variants * BASIN_COUNT * 24
    assert list(pdf.predicted) == pytest.approx(list(pdf.actual), abs=0.1)


def test_chained_imputation_recovers_missing_volumes(spark, world_dir):
    imputed = collect_rows(forecast.chained_imputation(spark, world_dir))
    assert len(imputed) == BASIN_COUNT * len(MONTHS)
    for basin, month, _, volume, level_imputed, volume_imputed in imputed:
        index = MONTHS.index(month)
        assert (level_imputed, volume_imputed) == (index in (0, SILENT), index < SILENT)
        assert volume == pytest.approx(
            volume_from_rain(generate_rain(int(basin))[index])
        )


def test_nearest_rain_has_lowest_holdout_rmse_when_volume_depends_on_rain(
    spark, world_dir
):
    errors = forecast.imputation_holdout(spark, world_dir).toArrow().to_pandas()
    best = errors.pivot(index="cuenca", columns="method", values="rmse").idxmin(
        axis="columns"
    )
    assert list(best) == ["nearest_rain"] * BASIN_COUNT


def test_saved_lstm_forecasts_next_month(spark, world_dir, tmp_path):
    noiseless_schedule = Schedule(ridge=1.0, tolerance=0.05)
    history_df = forecast.lstm_level_training(
        spark, world_dir, str(tmp_path), schedule=noiseless_schedule
    )
    final_losses = max(history_df.collect())
    assert final_losses.validation_loss < final_losses.persistence_loss / 20

    weight_files = set((tmp_path / "lstm_weights").iterdir())
    outlook = collect_rows(forecast.lstm_level_outlook(spark, world_dir, str(tmp_path)))
    assert (
        len(outlook) == BASIN_COUNT
        and set((tmp_path / "lstm_weights").iterdir()) == weight_files
    )
    for name, month, last_level, predicted in outlook:
        basin, rain = int(name), generate_rain(int(name))
        assert (month, last_level) == (
            date(2026, 1, 1),
            level_from_rain(basin, rain[-2]),
        )
        assert predicted == pytest.approx(level_from_rain(basin, rain[-1]), rel=0.1)


def test_lstm_is_independent_of_partitioning_and_future_data(
    spark, world_dir, tmp_path
):
    def train_and_predict(data_dir, partitions):
        output_dir = tmp_path / f"out{partitions}"
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        forecast_df = forecast.lstm_level_forecast(
            session, data_dir, str(output_dir), schedule=Schedule(0.2)
        )
        first_month_df = forecast_df.where("fecha = '2024-01-01'").select(
            "cuenca", "predicted"
        )
        return collect_rows(pq.read_table(output_dir / "lstm_weights")), sorted(
            collect_rows(first_month_df)
        )

    modified_dir = shutil.copytree(world_dir, tmp_path / "changed")
    floods = [
        (0, f"{year}-01-01", "4.9", "0.2", "0.2", RECEIVED_AT) for year in (2024, 2026)
    ]
    append_raw_rows(modified_dir, "river_levels", floods)
    append_raw_rows(
        modified_dir,
        "lab_samples",
        [(1, "2024-05-01", "0", None, None, "pH", "7", None, None)],
    )
    assert train_and_predict(world_dir, 2) == train_and_predict(str(modified_dir), 16)


def test_every_gauged_basin_is_forecast_or_reported_as_skipped(spark, tmp_path):
    basins = [
        (name, lat, lat + 1, 0.0, 1.0, None)
        for name, lat in [("short", 0.0), ("new", 5.0)]
    ]
    readings = [
        ("2023-01-01", "1", "0"),
        ("2023-02-01", "2", "0"),
        ("2024-02-01", "2", "5"),
    ]
    levels = [(1, *reading, "0", RECEIVED_AT) for reading in readings]
    data_dir = write_raw_tables(tmp_path / "in", basins=basins, river_levels=levels)
    [(*row, predicted)] = collect_rows(
        forecast.lstm_level_outlook(spark, data_dir, str(tmp_path))
    )
    assert row == ["short", date(2023, 3, 1), 2.0] and 1 <= predicted <= 2
    assert pq.read_table(tmp_path / "basins_without_outlook")["cuenca"].to_pylist() == [
        "new"
    ]


def test_saved_scaling_is_matched_by_name_and_not_used_as_grouping_key(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path,
        basins=[("a", 0.0, 1.0, 0.0, 1.0, None)],
        river_levels=[
            (1, f"2023-0{month}-01", str(month), "0", "0", RECEIVED_AT)
            for month in (1, 2)
        ],
        lab_samples=[(1, "2023-01-01", "a", None, None, "pH", "7", None, None)],
    )
    spreads = {"lab:gone": 1.0, "lab:pH": 2.0, "valorobservado": 0.1}
    schema = (
        "cuenca string, variable_name string, centre double, spread double, months long"
    )
    scaling_df = table(
        spark, schema, [("a", name, 1.0, spread, 2) for name, spread in spreads.items()]
    )
    features_df = build_monthly_features(causal_layers(spark, data_dir))
    series_df = basin_series(features_df, scaling_df, [*SEASONAL_FEATURES, *spreads])
    assert not re.search(r"Keys \[\d+\]: .*scales#", physical_plan(series_df))
    [basin] = series_df.collect()
    assert basin.inputs == [0, 1, 2, 3, 4]
    assert [step[2:] for step in basin.steps] == [[0.0, 3.0, 0.0], [0.0, 3.0, 4.0]]


def test_outlook_reuses_series_built_for_training(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path / "in",
        basins=[("a", 0.0, 1.0, 0.0, 1.0, None)],
        river_levels=[
            (1, f"2023-0{month}-01", str(month), "0", "0", RECEIVED_AT)
            for month in (1, 2)
        ],
        node_climate=[
            ("a", "Alta", month, 1.0, None, None) for month in (202301, 202406)
        ],
    )
    with patch(
        "basinframe.plans.forecast.recurrent.basin_series", wraps=basin_series
    ) as spy:
        first_outlook = collect_rows(
            forecast.lstm_level_outlook(spark, data_dir, str(tmp_path))
        )
    assert spy.call_count == 1
    assert [row[:3] for row in first_outlook] == [("a", date(2023, 3, 1), 2.0)]
    assert (
        collect_rows(forecast.lstm_level_outlook(spark, data_dir, str(tmp_path)))
        == first_outlook
    )


def test_risk_models_track_gradual_drift(spark, world_dir, tmp_path):
    risk = forecast.risk_forecast(spark, world_dir).toArrow().to_pandas()
    mse = {
        name: ((risk[name] - risk.actual) ** 2).mean()
        for name in ("predicted", "baseline")
    }
    assert len(risk) == 180 and mse["predicted"] < mse["baseline"] / 3
    classes = (
        forecast.risk_level_classifier(spark, world_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert len(classes) == 180 and (classes.actual == classes.predicted).mean() > 0.9
    assert report(tmp_path, "risk_class_fit")["converged"]
