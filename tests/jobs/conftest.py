from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from basinframe.sources import SCHEMAS
from tests.support import INF, NAN, write_raw_tables, collect_rows

# Columns that are never null in the source, and tables that may contain duplicate rows.
NON_NULL_COLUMNS = {
    "basins": {"cuenca", "lat_min", "lat_max", "lon_min", "lon_max"},
    "river_levels": {"codigoestacion", "recibido"},
    "lab_samples": {"codigo_muestra"},
    "lab_pages": {"pagina_id", "recibido", "http_code"},
    "node_climate": {"cuenca", "nodo", "ano_mes"},
    "climate_payloads": {"solicitud_id", "cuenca", "nodo", "recibido", "http_code"},
    "workbooks": {"archivo", "tipo", "cuenca", "contenido"},
    "index_lines": {"archivo", "formato", "linea_no", "linea"},
    "reservoir_files": {"archivo", "recibido", "contenido"},
}
TABLES_WITH_DUPLICATES = (
    "river_levels",
    "lab_samples",
    "reservoir_volumes",
    "water_risk",
    "tap_samples",
)


@pytest.fixture(scope="session")
def damaged_dir(spark, sample_data, tmp_path_factory) -> str:
    """Write a copy of the smallest sample tables with synthetic data quality issues.

    Injects nulls and non-finite values, duplicates one row until it makes up a third of each record
    table, and adds nodes with unexpected names, unknown basins or invalid months.
    """
    rng, tables = random.Random(0), {}
    for name in SCHEMAS:
        source = pq.read_table(sample_data / "sf0.001" / f"{name}.parquet")
        rows = tables[name] = [list(row) for row in collect_rows(source)]
        for index, column in enumerate(source.column_names):
            missing_values = (
                [None, NAN, INF, -INF] if source[column].type == "double" else [None]
            )
            if column not in NON_NULL_COLUMNS.get(name, ()):
                for row in rng.sample(rows, len(rows) // 30):
                    row[index] = rng.choice(missing_values)
        if name in TABLES_WITH_DUPLICATES:
            rows += [rng.choice(rows)] * (len(rows) // 2)

    climate = tables["node_climate"]
    node_series = [row[2:] for row in climate if row[:2] == ["BOGOTA", "Alta"]]
    climate += [["BOGOTA", "Páramo", *row] for row in node_series[5:]]
    climate += [["UNLISTED", "Alta", *row] for row in node_series]
    climate += [
        ["BOGOTA", "Yearly", period, 1.0, 2.0, 3.0] for period in (201513, 7, -201501)
    ]
    tables["basins"] += [["EVERYWHERE", -90.0, 90.0, -180.0, 180.0, None]]
    tables["basins"] += [
        [name, 50.0, 51.0, 10.0, 11.0, None] for name in ("TWIN", "OTHER TWIN")
    ]
    climate += [
        [name, "Sur", *row] for name in ("TWIN", "OTHER TWIN") for row in node_series
    ]
    tables["basins"] += [["NOWHERE", 60.0, 61.0, 10.0, 11.0, "AGREGADO_BOGOTA"]]
    return write_raw_tables(tmp_path_factory.mktemp("damaged"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
