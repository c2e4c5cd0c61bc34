"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basinframe.operators.skew import BROADCAST_BYTES, HEAVY_KEY_ROWS
from basinframe.sources import SCHEMAS
from basinframe.sql import load_sql

NAN, INF = math.nan, math.inf

# Force large-data code paths on small tables: disable broadcast joins and split skewed keys.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES: "0",
    HEAVY_KEY_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def append_raw_rows(
    data_dir: Path, name: str, rows: Iterable[Sequence[Any]] | pa.Table
) -> None:
    """Append rows to a raw table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[name], rows)
    )
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_raw_tables(data_dir: Path, **rows: Iterable[Sequence[Any]] | pa.Table) -> str:
    """Write all raw tables, leaving each one empty unless rows are provided for it."""
    for name in SCHEMAS:
        append_raw_rows(data_dir, name, rows.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return conn.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def report(output_dir: Path, name: str) -> dict[str, Any]:
    return json.loads(
        (output_dir / "reports" / f"{name}.json").read_text(encoding="utf-8")
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return type(actual) is type(expected) and actual == expected


def assert_rows(actual: Any, expected: Any) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, load_sql(query_name))
    assert actual.column_names == expected.column_names
    assert_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
