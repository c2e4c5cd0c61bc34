"""Tests for approximate and predictive jobs, using error bounds and held-out periods."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from basinframe.models import Lstm
from basinframe.plans import climate, forecast, hydrology
from basinframe.sources import SCHEMAS
from basinframe.sql import load_sql
from tests.support import assert_rows, write_raw_tables, report, collect_rows, run_sql


def select(data_dir, name, query):
    """Run ``query`` with the reference SQL ``name`` as CTE ``t`` and return the rows."""
    return collect_rows(run_sql(data_dir, f"WITH t AS ({load_sql(name)}) {query}"))


def rmse(pdf, column):
    return math.sqrt(((pdf[column] - pdf.actual) ** 2).mean(skipna=False))


def test_approx_quantiles_are_within_error_bounds(spark, data_dir):
    sorted_levels = "list(valorobservado ORDER BY valorobservado)"
    query = f"SELECT codigoestacion, {sorted_levels} FROM t WHERE valorobservado NOTNULL GROUP BY 1"
    levels_by_station = dict(select(data_dir, "typed_readings", query))
    for station, n, low, *estimates, high in collect_rows(
        hydrology.describe_approx(spark, data_dir)
    ):
        levels = levels_by_station.pop(station)
        assert (n, low, high) == (len(levels), levels[0], levels[-1])
        for p, estimate in zip([0.25, 0.5, 0.75, 0.99], estimates):
            min_rank = math.floor((p - 0.002) * n) - 1
            max_rank = math.ceil((p + 0.002) * n)
            assert levels[max(min_rank, 0)] <= estimate <= levels[min(max_rank, n - 1)]
    assert not levels_by_station


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    query = """
        SELECT coalesce(year(fechaobservacion)::VARCHAR, 'all'), count(*),
               count(DISTINCT codigoestacion), count(DISTINCT (codigoestacion, fechaobservacion))
        FROM t WHERE fechaobservacion NOTNULL GROUP BY ROLLUP (year(fechaobservacion)) ORDER BY 1"""
    estimates = sorted(collect_rows(hydrology.distinct_counts_approx(spark, data_dir)))
    for estimate, exact in zip(
        estimates, select(data_dir, "typed_readings", query), strict=True
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.03
        )


def test_near_identical_nodes_against_brute_force(spark, data_dir):
    exact_pairs = {
        row[:4]: row for row in select(data_dir, "all_near_identical_pairs", "FROM t")
    }
    detected_pairs = collect_rows(climate.near_identical_nodes(spark, data_dir))
    assert_rows(detected_pairs, {exact_pairs[row[:4]] for row in detected_pairs})
    assert len(detected_pairs) >= 0.9 * len(exact_pairs) > 0


def test_chained_imputation_changes_only_missing_values(spark, data_dir):
    imputed = collect_rows(forecast.chained_imputation(spark, data_dir))
    assert all(math.isfinite(row[2] + row[3]) for row in imputed)
    observed = [
        (*key, None if x_imputed else x, None if y_imputed else y)
        for *key, x, y, x_imputed, y_imputed in imputed
    ]
    query = """
        SELECT cuenca, fecha, level, volume FROM t WHERE rain NOTNULL
        QUALIFY count(level + volume) OVER (PARTITION BY cuenca) >= 12"""
    assert_rows(observed, select(data_dir, "basin_history", query))


def test_level_forecast_outperforms_basin_mean(spark, data_dir, tmp_path):
    result_df = forecast.level_forecast(spark, data_dir, str(tmp_path))
    query = """
        SELECT cuenca, fecha, level, avg(level) FILTER (year(fecha) < 2024) OVER b FROM t
        WHERE level NOTNULL WINDOW b AS (PARTITION BY cuenca)
        QUALIFY count(*) FILTER (year(fecha) < 2024) OVER b >= 24 AND year(fecha) >= 2024"""
    assert_rows(result_df.drop("predicted"), select(data_dir, "basin_history", query))
    pdf = result_df.toArrow().to_pandas()
    assert rmse(pdf, "predicted") <= 0.8 * rmse(pdf, "baseline")
    metrics = report(tmp_path, "level_forecast")
    assert metrics["model_rmse"] == pytest.approx(rmse(pdf, "predicted"))
    assert PipelineModel.load(str(tmp_path / "level_model")).stages


def test_both_sensitivity_variants_outperform_basin_mean(spark, data_dir, tmp_path):
    pdf = (
        forecast.imputation_sensitivity(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    query = """
        SELECT t.cuenca, t.fecha, t.level
        FROM t JOIN t p ON p.cuenca = t.cuenca AND p.fecha + INTERVAL 1 MONTH = t.fecha
        WHERE t.level + p.level + p.rain + p.volume NOTNULL
        QUALIFY count(*) FILTER (year(t.fecha) < 2024) OVER (PARTITION BY t.cuenca) >= 12
            AND year(t.fecha) >= 2024"""
    means_query = "SELECT cuenca, avg(level) FROM t WHERE year(fecha) < 2024 GROUP BY 1"
    pdf["baseline"] = pdf.cuenca.map(
        dict(select(data_dir, "basin_history", means_query))
    )
    summary = report(tmp_path, "imputation_sensitivity")
    for variant in ("observed", "imputed"):
        variant_pdf = pdf[pdf.variant_name == variant]
        assert_rows(
            variant_pdf[["cuenca", "fecha", "actual"]].values,
            select(data_dir, "basin_history", query),
        )
        assert summary[variant]["validation_rmse"] == pytest.approx(
            rmse(variant_pdf, "predicted")
        )
        assert rmse(variant_pdf, "predicted") <= 0.95 * rmse(variant_pdf, "baseline")
    assert (
        summary["imputed"]["training_samples"] > summary["observed"]["training_samples"]
    )


def test_risk_forecast_outperforms_municipal_mean(spark, data_dir):
    result_df = forecast.risk_forecast(spark, data_dir)
    query = """
        SELECT *, avg(risk) FILTER (a_o < 2022) OVER m FROM t
        WINDOW m AS (PARTITION BY municipiocodigo)
        QUALIFY count(*) FILTER (a_o < 2022) OVER m >= 5 AND a_o >= 2022"""
    assert_rows(result_df.drop("predicted"), select(data_dir, "yearly_risk", query))
    pdf = result_df.toArrow().to_pandas()
    assert pdf.predicted.between(0, 100).all()
    assert rmse(pdf, "predicted") <= 0.9 * rmse(pdf, "baseline")


def test_risk_classifier_outperforms_majority_class_baseline(spark, data_dir, tmp_path):
    result_df = forecast.risk_level_classifier(spark, data_dir, str(tmp_path))
    query = """
        SELECT municipiocodigo, a_o, first(nivel_de_riesgo ORDER BY n DESC, nivel_de_riesgo)
        FROM (SELECT municipiocodigo, a_o, nivel_de_riesgo, count(*) AS n FROM t GROUP BY ALL)
        WHERE nivel_de_riesgo NOTNULL GROUP BY 1, 2
        QUALIFY lag(a_o) OVER (PARTITION BY municipiocodigo ORDER BY a_o) = a_o - 1
            AND a_o >= 2022"""
    assert_rows(result_df.drop("predicted"), select(data_dir, "municipal_rows", query))
    pdf = result_df.toArrow().to_pandas()
    accuracy = (pdf.actual == pdf.predicted).mean()
    assert accuracy >= pdf.actual.value_counts(normalize=True).max() + 0.1
    assert report(tmp_path, "risk_class_confusion")["accuracy"] == pytest.approx(
        accuracy
    )


@pytest.fixture(scope="module")
def other_future_dir(spark, data_dir, tmp_path_factory):
    """Copy the sample tables, substituting synthetic values from the validation period onward."""
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}
    overrides = [
        ("river_levels", "fechaobservacion", "2024", "valorobservado", "4.9"),
        ("node_climate", "ano_mes", 202401, "precipitacion_mm", 99.0),
        ("reservoir_volumes", "fecha", "2024", "volumenutildiariomasa", 1.0),
        ("water_risk", "a_o", 2022, "irca", 99.0),
        ("water_risk", "a_o", 2022, "nivel_de_riesgo", "Unheard of"),
    ]
    for name, time_column, cutoff, column, value in overrides:
        table = tables[name]
        is_future = pc.fill_null(pc.greater_equal(table[time_column], cutoff), False)
        new_values = pc.if_else(is_future, pa.scalar(value), table[column])
        tables[name] = table.set_column(
            table.column_names.index(column), column, new_values
        )
    return write_raw_tables(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize(
    ("job", "first_period"),
    [
        (forecast.level_forecast, date(2024, 1, 1)),
        (forecast.imputation_sensitivity, date(2024, 1, 1)),
        (forecast.risk_forecast, 2022),
        (forecast.risk_level_classifier, 2022),
    ],
)
def test_forecast_has_no_target_leakage(
    spark, data_dir, other_future_dir, job, first_period
):
    def predict_first_period(input_dir):
        rows = collect_rows(job(spark, input_dir).drop("actual", "baseline"))
        return {row for row in rows if row[-2] == first_period}

    original = predict_first_period(data_dir)
    assert original and original <= predict_first_period(other_future_dir)


def test_lstm_gradient_matches_finite_differences():
    network = Lstm(inputs=3, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=network.size) / 2
    sequences = rng.normal(size=(5, 6, 3))
    labels = rng.normal(size=5)

    def mse(trial_weights):
        return np.mean((network.predict(trial_weights, sequences) - labels) ** 2)

    numeric_grad = [
        (mse(weights + h) - mse(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    loss, gradient = network.loss_and_gradient(weights, sequences, labels)
    assert (loss, gradient) == (
        pytest.approx(mse(weights)),
        pytest.approx(numeric_grad, abs=1e-7),
    )


def test_subnetwork_matches_full_network_when_omitted_inputs_are_zero():
    network = Lstm(inputs=4, hidden=3)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=network.size)
    sequences = rng.normal(size=(5, 6, 4)) * [1, 0, 0, 1]
    subnetwork, indices = network.reading(np.array([3, 0]))
    expected = network.predict(weights, sequences)
    assert subnetwork.predict(
        weights[indices], sequences[..., [3, 0]]
    ) == pytest.approx(expected)


def test_lstm_outperforms_mean_and_persistence_on_observed_months(
    spark, data_dir, tmp_path
):
    result_df = forecast.lstm_level_forecast(spark, data_dir, str(tmp_path))
    query = """
        SELECT cuenca, fecha, level, avg(level) FILTER (year(fecha) < 2024) OVER b,
            lag(level) OVER (b ORDER BY fecha)
        FROM t WHERE level NOTNULL WINDOW b AS (PARTITION BY cuenca)
        QUALIFY count(*) FILTER (year(fecha) < 2024) OVER b >= 24 AND year(fecha) >= 2024"""
    assert_rows(result_df.drop("predicted"), select(data_dir, "basin_history", query))
    pdf = result_df.toArrow().to_pandas()
    errors = [rmse(pdf, name) for name in ("predicted", "baseline", "persistence")]
    assert errors[0] < min(0.8 * errors[1], errors[2])
    metrics = report(tmp_path, "lstm_level_forecast")
    assert [
        metrics[f"{n}_rmse"] for n in ("model", "baseline", "persistence")
    ] == pytest.approx(errors)

    # Labels are z-scores, so the untrained network already roughly matches the mean baseline.
    first, *_, last = sorted(
        spark.read.parquet(str(tmp_path / "lstm_loss_history")).collect()
    )
    assert last.train_loss < first.train_loss / 2
    assert last.validation_loss < last.persistence_loss
    assert report(tmp_path, "lstm_fit")["converged"]


def test_risk_models_handle_constant_history(spark, tmp_path):
    history = [
        (None, 1, None, year, 3.0, "Sin riesgo", None, None)
        for year in range(2015, 2023)
    ]
    data_dir = write_raw_tables(tmp_path, water_risk=history)
    assert_rows(forecast.risk_forecast(spark, data_dir), [(1, 2022, 3.0, 3.0, 3.0)])
    classes_df = forecast.risk_level_classifier(spark, data_dir)
    assert_rows(classes_df, [(1, 2022, "Sin riesgo", "Sin riesgo")])
