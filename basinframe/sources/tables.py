"""The raw tables of the monitoring network, each stored as ``<data_dir>/<name>.parquet``.

Explicit schemas avoid a schema inference pass in every job. Fields that arrive dirty are read as
strings and cast by the jobs that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinframe.sources.files import literal_path

SCHEMAS = {
    "basins": """
        cuenca string, lat_min double, lat_max double, lon_min double, lon_max double,
        codigoembalse string""",
    "river_levels": """
        codigoestacion bigint, fechaobservacion string, valorobservado string, latitud string,
        longitud string, recibido timestamp_ntz""",
    "lab_samples": """
        codigo_muestra bigint, fecha string, cuenca string, corriente string, municipio string,
        propiedad_observada string, resultado string, unidad string, observaciones string""",
    "lab_pages": "pagina_id bigint, recibido timestamp_ntz, http_code int, payload string",
    "node_climate": """
        cuenca string, nodo string, ano_mes bigint, precipitacion_mm double, temp_max_c double,
        temp_min_c double""",
    "climate_payloads": """
        solicitud_id bigint, cuenca string, nodo string, recibido timestamp_ntz, http_code int,
        payload string""",
    "workbooks": "archivo string, tipo string, cuenca string, nodo string, contenido binary",
    "index_lines": "archivo string, formato string, linea_no bigint, linea string",
    "reservoir_volumes": "fecha string, codigoembalse string, volumenutildiariomasa double",
    "reservoir_files": "archivo string, recibido timestamp_ntz, contenido string",
    "water_risk": """
        departamento string, municipiocodigo bigint, municipio string, a_o bigint, irca double,
        nivel_de_riesgo string, ircaurbano double, ircarural double""",
    "tap_samples": """
        fecha_de_toma_de_muestra string, punto_de_muestreo string, ph double,
        cloro_residual double""",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, as_stored: bool = False
) -> DataFrame:
    """Read a raw table from a single Parquet file or a directory of Parquet files.

    ``as_stored`` infers the schema from the files, so that audits can detect unexpected columns.
    """
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{literal_path(data_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(f"{literal_path(data_dir)}/{{{name}.parquet}}")
