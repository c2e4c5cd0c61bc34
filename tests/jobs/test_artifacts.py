"""Tests for the artifacts that jobs write to their output directory."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from basinframe.plans import climate, hydrology, inventory, master, quality, risk
from tests.support import assert_rows, write_raw_tables, report, collect_rows
from tests.workbook_files import build_workbook

RECEIVED_AT = datetime(2026, 1, 1)


def read_artifact(output_dir, name):
    return pq.read_table(output_dir / name)


def test_run_all_overwrites_artifacts(spark, damaged_dir, data_dir, tmp_path):
    output_dir = tmp_path / "not" / "there"
    master.run_all(spark, damaged_dir, str(output_dir))
    audits = collect_rows(master.run_all(spark, data_dir, str(output_dir)))
    summary = report(output_dir, "run_all")
    assert len(summary) == 5
    for artifact, metric, value in audits:
        assert summary[artifact][metric] == value
        assert (
            pq.read_table(summary[artifact]["path"]).num_rows
            == summary[artifact]["rows"]
        )

    matrix = read_artifact(output_dir, "training_matrix").to_pandas()
    long_rows = matrix.melt("fecha").itertuples(index=False)
    assert_rows(master.training_matrix(spark, data_dir, str(output_dir)), long_rows)
    assert report(output_dir, "training_matrix")["oni"]["mean"] == pytest.approx(
        matrix.oni.mean()
    )


def test_fusion_reports_checks_and_missing_months(spark, data_dir, tmp_path):
    master.master_fusion(spark, data_dir, str(tmp_path))
    merged = read_artifact(tmp_path, "master_fusion")
    missing = report(tmp_path, "missing_months")
    assert merged.column_names == ["fecha", *missing]
    assert missing["prec_lag1_alta"] == merged.num_rows - 132
    rule_names = {
        check["rule_name"] for check in report(tmp_path, "layer_checks")["checks"]
    }
    assert {name.split("_")[0] for name in rule_names} == {
        "climate",
        "level",
        "quality",
    }


def test_basin_training_matrix_writes_quality_gate_results(
    spark, damaged_dir, tmp_path
):
    master.basin_training_matrix(spark, damaged_dir, str(tmp_path))
    checks = collect_rows(read_artifact(tmp_path, "basin_layer_checks"))
    value_checks = [
        row for row in checks if row[1] in ("climate_nulls", "climate_range")
    ]
    assert_rows(
        set(checks) - set(value_checks), master.quality_gate(spark, damaged_dir)
    )
    assert {basin for basin, *_, passed in value_checks if not passed} == {
        "EVERYWHERE",
        "NOWHERE",
    }


def test_enrichment_writes_each_stage(spark, data_dir, tmp_path):
    master.master_enrichment(spark, data_dir, str(tmp_path))
    stages = ["master_with_index", "master_with_reservoir_gaps", "master_enrichment"]
    with_index, with_gaps, imputed = (read_artifact(tmp_path, name) for name in stages)
    assert with_index.column_names + ["volumenutildiariomasa"] == imputed.column_names
    gap_counts = [
        report(tmp_path, name)["missing_reservoir_months"] for name in stages[1:]
    ]
    assert (
        gap_counts == [with_gaps["volumenutildiariomasa"].null_count, 0]
        and gap_counts[0] > 0
    )


def test_lab_parameter_names_are_preserved_as_column_names(spark, tmp_path, caplog):
    names = ["N.T.K. (mg/L), `total`", "PH", "pH"]
    samples = [
        (1, "2024-01-05", None, "rio bogota", None, name, "7", None, None)
        for name in names
    ]
    invalid_sample = (
        1,
        "2024-01-05",
        None,
        "rio bogota",
        None,
        "Oxygen",
        "<1",
        None,
        None,
    )
    data_dir = write_raw_tables(tmp_path / "in", lab_samples=[*samples, invalid_sample])
    for job in (quality.quality_monthly, master.run_all):
        job(spark, data_dir, str(tmp_path))
        assert read_artifact(tmp_path, "quality_monthly").column_names == [
            "fecha",
            *names,
        ]
    assert "quality_monthly fails parameters" in caplog.text

    variables = [
        *[(f"lab:{name}", 0.0) for name in names],
        ("oni", None),
        ("volumenutildiariomasa", None),
    ]
    assert_rows(
        master.training_matrix(spark, data_dir),
        [(date(2024, 1, 1), *v) for v in variables],
    )


def test_climate_master_is_audited_and_rejects_duplicate_months(
    spark, data_dir, tmp_path
):
    climate.climate_master(spark, data_dir, str(tmp_path))
    audit = report(tmp_path, "climate_master")
    assert (
        audit["feature_columns"],
        audit["null_values"],
        audit["outside_0_1_range"],
    ) == (8, 0, 0)
    duplicates_dir = write_raw_tables(
        tmp_path / "in",
        node_climate=[("A", "Other", 201501, x, x, x) for x in (1.0, 2.0)],
    )
    with pytest.raises(PySparkException, match="A/Other has month 201501 twice"):
        climate.climate_master(spark, duplicates_dir)


def test_monthly_level_is_published_with_and_without_gaps(spark, tmp_path):
    readings = [
        (1, day, x, "5", "-74", RECEIVED_AT)
        for day, x in [("2024-01-10", "1"), ("2024-03-05", "3")]
    ]
    hydrology.hydrology_monthly(
        spark, write_raw_tables(tmp_path / "in", river_levels=readings), str(tmp_path)
    )
    for name, levels in [
        ("hydrology_monthly_with_gaps", [1, None, 3]),
        ("hydrology_monthly", [1, 2, 3]),
    ]:
        assert read_artifact(tmp_path, name)["valorobservado"].to_pylist() == levels
        assert all(check["passed"] for check in report(tmp_path, name)["checks"])


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (hydrology.river_level_extract, "fechaobservacion"),
        (risk.risk_directed_search, "a_o"),
    ],
)
def test_extracts_are_written_in_sorted_order(
    spark, damaged_dir, tmp_path, job, column
):
    job(spark, damaged_dir, str(tmp_path))
    extract = read_artifact(tmp_path, job.__name__)
    assert (
        extract[column].null_count
        and extract[column] == extract.sort_by(column)[column]
    )


def test_no_extract_is_written_for_an_empty_basin(spark, empty_dir, tmp_path, caplog):
    hydrology.river_level_extract(spark, empty_dir, str(tmp_path))
    assert not (tmp_path / "river_level_extract").exists()
    assert "No reading lies in the study basin" in caplog.text


def test_risk_panel_reports_row_counts_and_summary_statistics(
    spark, data_dir, tmp_path
):
    panel = risk.risk_panel(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    counts = report(tmp_path, "risk_panel")["rows_per_municipality"]
    assert counts == panel.municipio_norm.value_counts().to_dict()
    _, *summary = report(tmp_path, "risk_panel_summary").values()
    assert summary == pytest.approx(list(panel.irca.describe()))


def test_every_climate_request_is_either_loaded_or_rejected(spark, data_dir, tmp_path):
    loaded = {
        row[0]
        for row in collect_rows(climate.climate_ingest(spark, data_dir, str(tmp_path)))
    }
    rejected = read_artifact(tmp_path, "unusable_climate_requests")[
        "solicitud_id"
    ].to_pylist()
    requests = pq.read_table(f"{data_dir}/climate_payloads.parquet")[
        "solicitud_id"
    ].to_pylist()
    assert rejected and sorted([*loaded, *rejected]) == sorted(requests)


@pytest.fixture
def workbook_dir(spark, tmp_path):
    """Write synthetic workbooks, two of them truncated, and return the data directory."""
    months = [
        [20.5, 201401, "n/d"],
        [20.5, " 201401 "],
        [1, 201413],
        [1, 201401.5],
        [1, "Total"],
    ]
    weather = build_workbook(
        {"Clima": [["Temp_Max_C", "Año_Mes", "Precipitacion_mm"], *months]}
    )
    header = ["fechaobservacion", "valorobservado"]
    gauge = build_workbook(
        {"N": [header, [41640.25, 1], ["2014-01-31", "-2"], [41700, 248], [None, 1]]}
    )
    files = {
        ("c", "clima"): weather,
        ("c_cut", "clima"): weather[:99],
        ("n1", "nivel"): gauge,
        ("n2", "nivel"): build_workbook(
            {"N": [header, ["2014-03-01T10:00:00", 5]]}, inline=True
        ),
        ("n_cut", "nivel"): gauge[:-30],
        ("n_undated", "nivel"): build_workbook({"N": [header[1:], [1]]}),
    }
    return write_raw_tables(
        tmp_path / "in",
        workbooks=[(*key, "B", None, data) for key, data in files.items()],
    )


def test_climate_workbooks(spark, workbook_dir, tmp_path):
    month = ("B", None, 201401, date(2014, 1, 1), None, 20.5, None)
    panel_df = climate.climate_workbook_load(spark, workbook_dir, str(tmp_path))
    assert_rows(panel_df, [("c", "Clima", 2, *month), ("c", "Clima", 3, *month)])
    assert_rows(read_artifact(tmp_path, "climate_workbook_audit"), [("c", 2, 4, 1)])
    assert read_artifact(tmp_path, "unreadable_climate_workbooks")[
        "archivo"
    ].to_pylist() == ["c_cut"]


def test_level_workbooks(spark, workbook_dir, tmp_path):
    months = [
        (date(2014, 1, 31), -0.5),
        (date(2014, 2, 28), None),
        (date(2014, 3, 31), 5.0),
    ]
    monthly_df = hydrology.level_workbook_monthly(spark, workbook_dir, str(tmp_path))
    assert_rows(monthly_df, [("B", *month) for month in months])
    assert read_artifact(tmp_path, "unreadable_level_workbooks")[
        "archivo"
    ].to_pylist() == ["n_cut"]


def test_inventory_lists_every_workbook(spark, workbook_dir):
    sheets_df = inventory.workbook_inventory(spark, workbook_dir).select(
        "archivo", "sheet_no", "data_rows"
    )
    readable = [("c", 1, 5), ("n1", 1, 4), ("n2", 1, 1), ("n_undated", 1, 1)]
    assert_rows(sheets_df, [*readable, ("c_cut", 0, None), ("n_cut", 0, None)])
