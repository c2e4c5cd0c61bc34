"""Tests that compare job output on small synthetic inputs with hand-calculated results."""

from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from basinframe.plans import climate, forecast, hydrology, inventory, master, quality
from basinframe.sources import SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_raw_rows,
    write_raw_tables,
    collect_rows,
    table,
)
from tests.workbook_files import build_workbook

RECEIVED_AT = datetime(2026, 1, 1)
BASINS = [("A", 0.0, 1.0, 0.0, 1.0, "DAM"), ("UNGAUGED", 5.0, 6.0, 5.0, 6.0, None)]
JAN, FEB, MAR, APR = (date(2020, month, 1) for month in range(1, 5))
VOLUME = "volumenutildiariomasa"
MISSING_NODE_COLUMNS = [
    f"{measure}_{node}"
    for measure in ("precipitacion_mm", "prec_lag1")
    for node in ("media", "sabana", "sur")
]


def write_basin_a_tables(data_dir, rain=(), levels=(), lab=(), index=(), volumes=()):
    """Write raw tables for basin A from monthly values, with months formatted as yyyy-MM."""
    return write_raw_tables(
        data_dir,
        basins=BASINS,
        node_climate=[
            ("A", "Alta", int(m.replace("-", "")), x, None, None) for m, x in rain
        ],
        river_levels=[
            (1, f"{m}-15", str(x), "0.5", "0.5", RECEIVED_AT) for m, x in levels
        ],
        lab_samples=[
            (1, f"{m}-15", "A", None, None, p, str(x), None, None) for m, p, x in lab
        ],
        index_lines=[
            ("oni.txt", "long", n, f"{m.replace('-', ' ')} {x}")
            for n, (m, x) in enumerate(index)
        ],
        reservoir_volumes=[(f"{m}-15", "DAM", x) for m, x in volumes],
    )


def to_long_format(months, variables):
    return [
        ("A", m, name, float(x))
        for name, values in variables.items()
        for m, x in zip(months, values)
    ]


@pytest.fixture(scope="module")
def spring(spark, tmp_path_factory):
    return write_basin_a_tables(
        tmp_path_factory.mktemp("spring"),
        rain=[("2020-01", 2.0), ("2020-02", 6.0), ("2020-03", 4.0)],
        levels=[("2020-02", 1), ("2020-04", 2), ("2020-04", 4), ("2020-04", 248)],
        lab=[("2020-01", "pH", "<6,0"), ("2020-03", "pH", 8), ("2020-02", "O2", 5)],
        index=[("2020-01", 0), ("2020-02", 4), ("2021-01", -1)],
        volumes=[("2020-01", 10.0), ("2020-04", 30.0)],
    )


# April's climate is forward-filled from March. The level is backfilled for January and linearly
# interpolated for March. Missing index and volume values use the mean of all their rows (1 and 20).
SPRING = {
    "precipitacion_mm_alta": [0, 1, 0.5, 0.5],
    "prec_lag1_alta": [0, 1 / 3, 1, 1],
    **dict.fromkeys(MISSING_NODE_COLUMNS, [0] * 4),
    "valorobservado": [0, 0, 0.5, 1],
    "valorobservado_norm": [0, 0, 0.5, 1],
    "lab:O2": [0] * 4,
    "lab:pH": [0, 0.5, 1, 1],
    "oni": [0, 1, 0.25, 0.25],
    VOLUME: [0, 0.5, 0.5, 1],
}


def test_basin_training_matrix(spark, spring):
    assert_rows(
        master.basin_training_matrix(spark, spring),
        to_long_format([JAN, FEB, MAR, APR], SPRING),
    )


def test_basin_quality_monthly(spark, spring):
    month_ends = [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31)]
    expected = to_long_format(month_ends, {"pH": [6, 7, 8], "O2": [5, 5, 5]})
    assert_rows(quality.basin_quality_monthly(spark, spring), expected)


def test_fusion_gap_profile(spark, spring):
    date_ranges = {"climate": (JAN, MAR), "level": (FEB, APR), "quality": (JAN, MAR)}
    expected = [
        ("A", layer, 4, 1, *date_range, 2) for layer, date_range in date_ranges.items()
    ]
    assert_rows(master.fusion_gap_profile(spark, spring), expected)


def test_feature_correlation_matrix(spark, spring):
    rows = collect_rows(master.feature_correlation_matrix(spark, spring))
    correlations = {(a, b): (n, r) for _, a, b, n, r in rows}
    assert set(correlations) == {(a, b) for a in SPRING for b in SPRING if a <= b}
    # Mean-centered level and volume have a dot product of 1/2 and sums of squares of 11/16 and 1/2.
    assert correlations["valorobservado", VOLUME] == (
        4,
        pytest.approx(0.5 / (11 / 32) ** 0.5),
    )
    assert correlations["oni", "oni"] == (4, pytest.approx(1))
    assert correlations["lab:O2", "oni"] == (4, None)


def test_lagged_rain_correlation(spark, tmp_path):
    rain = [
        (f"2020-0{month}", x) for month, x in enumerate([1.0, 3.0, 2.0, 5.0, -999.0], 1)
    ]
    levels = [("2020-02", 1), ("2020-03", 3), ("2020-04", 2), ("2020-05", 5)]
    rows = collect_rows(
        forecast.lagged_rain_correlation(
            spark, write_basin_a_tables(tmp_path, rain, levels)
        )
    )
    by_lag = {row[2]: row[3:5] for row in rows}
    assert by_lag[1] == (4, pytest.approx(1))
    # Lag 0 pairs rainfall 3, 2, 5 with levels 1, 3, 2.
    assert by_lag[0] == (3, pytest.approx(-1 / (28 / 3) ** 0.5))


def test_sliding_windows(spark, tmp_path):
    months = [f"{2020 + n // 12}-{n % 12 + 1:02d}" for n in range(14)]
    data_dir = write_basin_a_tables(
        tmp_path, levels=[(month, n / 4) for n, month in enumerate(months)]
    )
    steps = [[None, n / 13, None] for n in range(13)]
    features = ["oni", "valorobservado", VOLUME]
    expected = [
        ("A", date(2021, 1, 1), features, steps[:12], 12 / 13),
        ("A", date(2021, 2, 1), features, steps[1:], 1.0),
    ]
    assert_rows(master.sliding_windows(spark, data_dir), expected)


def test_jobs_read_precomputed_matrix_instead_of_raw_tables(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.001")
    master.basin_training_matrix(spark, data_dir, str(tmp_path))
    for job in (master.sliding_windows, master.feature_correlation_matrix):
        result_df = job(
            spark, "nowhere", matrix_dir=str(tmp_path / "basin_training_matrix")
        )
        assert_matches_sql(result_df, job.__name__, data_dir)


def test_validation_split_does_not_leak_future_data(spark, tmp_path):
    data_dir = write_basin_a_tables(
        tmp_path,
        rain=[("2023-01", 2.0), ("2023-02", 4.0), ("2024-01", 8.0), ("2024-06", 1.0)],
        levels=[("2023-01", 1), ("2023-02", 2), ("2024-03", 4)],
        lab=[("2023-01", "pH", 6), ("2024-06", "pH", 9), *[("2024-08", "new", 1)] * 5],
        index=[("2023-01", 0), ("2023-02", 2), ("2024-03", 6), ("2024-04", 99)],
        volumes=[
            ("2023-01", 30.0),
            ("2023-02", 10.0),
            ("2024-06", 50.0),
            ("2024-07", 99.0),
        ],
    )
    months = [
        date(2023, 1, 1),
        date(2023, 2, 1),
        *(date(2024, month, 1) for month in (1, 3, 6)),
    ]
    variables = {
        "precipitacion_mm_alta": [0, 1, 3, 3, -0.5],
        "prec_lag1_alta": [0, 1, 2, 2, 4],
        **dict.fromkeys([*MISSING_NODE_COLUMNS, "lab:pH"], [0] * 5),
        **dict.fromkeys(["valorobservado", "valorobservado_norm"], [0, 1, 1, 3, 3]),
        "oni": [0, 1, 0.5, 3, 0.5],
        VOLUME: [1, 0, 1, 0.5, 2],
    }
    split_by_year = {2023: "train", 2024: "validation"}
    expected = [
        (*row[:3], split_by_year[row[1].year], row[3])
        for row in to_long_format(months, variables)
    ]
    assert_rows(master.basin_training_matrix_causal(spark, data_dir), expected)


def test_training_split_matches_standard_matrix_on_pre_cutoff_data(
    spark, data_dir, tmp_path
):
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}
    for name in ("river_levels", "lab_samples", "reservoir_volumes"):
        date_strings = tables[name].to_pandas().filter(like="fecha").squeeze()
        is_validation = (
            pd.to_datetime(date_strings, errors="coerce", format="ISO8601") >= "2024"
        )
        tables[name] = tables[name].filter(~is_validation.to_numpy())
    tables["node_climate"] = tables["node_climate"].filter(pc.field("ano_mes") < 202401)
    is_validation_line = pc.match_substring_regex(pc.field("linea"), r"^\s*202[4-9]")
    tables["index_lines"] = tables["index_lines"].filter(~is_validation_line)
    train_df = master.basin_training_matrix_causal(spark, data_dir).where(
        "side = 'train'"
    )
    assert_matches_sql(
        train_df.drop("side"),
        "basin_training_matrix",
        write_raw_tables(tmp_path, **tables),
    )


@pytest.mark.usefixtures("either_plan")
def test_high_water_episodes(spark, tmp_path):
    days = pd.date_range("2020-01-01", periods=100).to_pydatetime()
    levels = {0: 3, 50: 2, 51: 4, 52: 4, 99: 2}
    rows = [
        (1, f"{day:%F}", str(levels.get(n, 1)), None, None, RECEIVED_AT)
        for n, day in enumerate(days)
    ]
    rows += [(1, f"{days[70]:%F}", "5", None, None, datetime(2025, 1, 1)), rows[51]]
    rows += [(2, f"{day:%F}", "1", None, None, RECEIVED_AT) for day in days]
    expected = [
        (1, days[0], days[0], 1, 1.0, 3.0, days[0]),
        (1, days[50], days[52], 3, 1.0, 4.0, days[51]),
        (1, days[99], days[99], 1, 1.0, 2.0, days[99]),
    ]
    assert_rows(
        hydrology.high_water_episodes(
            spark, write_raw_tables(tmp_path, river_levels=rows)
        ),
        expected,
    )


def test_quality_trends(spark, tmp_path):
    ph_results = [
        ("2020-01", 1),
        ("2021-01", 4),
        ("2024-01", 3),
        ("2020-07", 9),
        ("2021-07", 9),
    ]
    lab = [
        *[(month, "pH", value) for month, value in ph_results],
        ("2020-01", "rare", 1),
    ]
    # The pairwise slopes within each calendar month are -1/3, 0, 1/2 and 3.
    expected = [("A", "pH", 5, 4, 0.25, 0.25), ("A", "rare", 1, 0, None, None)]
    assert_rows(
        quality.quality_trends(spark, write_basin_a_tables(tmp_path, lab=lab)), expected
    )


def test_lab_table_and_pages_conform_to_same_schema(spark, tmp_path):
    page = '[{"fecha": "x", "corriente": "b", "municipio": "c", "para": "d", "resultado": "1"}]'
    append_raw_rows(
        tmp_path,
        "lab_pages",
        [(n, RECEIVED_AT, status, page) for n, status in enumerate([500, 200, 200])],
    )
    columns = [
        "codigo_muestra",
        "resultado_id",
        " resultado",
        "prop_obse",
        "fecha_toma",
        "n_corriente",
    ]
    drifted_table = pa.table(
        [[7], *[[text] for text in ("no", "2", "p", "2020-01-01", "r")]], columns
    )
    append_raw_rows(tmp_path, "lab_samples", drifted_table)
    with pytest.raises(ValueError, match="municipio"):
        quality.conform_lab_history(spark, str(tmp_path))

    complete_table = drifted_table.append_column("municipio", [["m"]])
    pq.write_table(complete_table, tmp_path / "lab_samples.parquet" / "part-1.parquet")
    expected = [
        (7, None, None, datetime(2020, 1, 1), None, "r", "m", "p", "2", None),
        (None, 1, 1, None, None, "b", "c", "d", "1", None),
    ]
    assert_rows(
        quality.conform_lab_history(spark, str(tmp_path), str(tmp_path)), expected
    )
    unusable_pages = pq.read_table(tmp_path / "unusable_history_pages")
    assert_rows(unusable_pages, [(0, "HTTP status 500"), (2, "repeats page 1")])


def test_blank_first_row_is_treated_as_header(spark, tmp_path):
    sheet = [
        [],
        ["Año_Mes", "fechaobservacion", "valorobservado"],
        [201001, "2010-01-01", 1],
    ]
    files = [
        (kind, kind, "A", None, build_workbook({"s": sheet}))
        for kind in ("clima", "nivel")
    ]
    data_dir = write_raw_tables(tmp_path, workbooks=files)
    expected = [(kind, 1, "s", [], 2) for kind in ("clima", "nivel")]
    assert_rows(inventory.workbook_inventory(spark, data_dir), expected)
    assert climate.climate_workbook_load(spark, data_dir).isEmpty()
    assert hydrology.level_workbook_monthly(spark, data_dir).isEmpty()


def test_landing_folder_backfills_missing_months(spark, tmp_path):
    rain = [
        ["Año_Mes", "Precipitacion_mm"],
        [202001, 9],
        [202002, 1],
        [202002, 2],
        [202003, -999],
    ]
    levels = [
        ["fechaobservacion", "valorobservado"],
        ["2020-01-05", 7],
        ["2020-02-05", 9],
    ]
    files = {
        "clima/cuenca=A/one.xlsx": build_workbook({"s": rain}),
        "clima/cuenca=A/broken.xlsx": b"not a workbook",
        "clima/cuenca=UNLISTED/one.xlsx": build_workbook({"s": rain}),
        "old/nivel/cuenca=R%C3%8DO %2F+1/one.xlsx": build_workbook({"s": levels}),
        "dams.csv": b"Fecha,CodigoEmbalse,VolumenUtilDiarioMasa\n2020-04-01,DAM,5\n2020-04-02,,9",
    }
    for name, content in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(content)
    backfilled_df = inventory.landing_folder_backfill(
        spark,
        write_basin_a_tables(
            tmp_path / "in", rain=[("2020-01", 4.0)], levels=[("2020-03", 6)]
        ),
        str(tmp_path),
        landing_dir=str(tmp_path / "landing"),
        basins=table(
            spark, SCHEMAS["basins"], [BASINS[0], ("RÍO /+1", *BASINS[1][1:])]
        ),
        max_level=8,
    )
    expected = [
        ("A", JAN, "rain", 4.0, "table"),
        ("A", FEB, "rain", 1.5, "file"),
        ("A", MAR, "level", 6.0, "table"),
        ("A", APR, "volume", 5.0, "file"),
        ("RÍO /+1", JAN, "level", 7.0, "file"),
    ]
    assert_rows(backfilled_df, expected)
    [(unreadable_path, *_)] = collect_rows(
        pq.read_table(tmp_path / "unreadable_landed_workbooks")
    )
    assert unreadable_path.endswith("broken.xlsx")
