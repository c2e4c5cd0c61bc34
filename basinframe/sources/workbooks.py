"""Read xlsx workbooks into DataFrames. Files are parsed in parallel and cells are cast in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basinframe import functions as fn
from basinframe import operators as ops
from basinframe.runtime import get_parallelism
from basinframe.sources import xlsx

_RECORD_SCHEMA = """
    sheet_name string, sheet_row bigint, cells array<struct<number: double, text: string>>,
    problem string"""
_SHEET_SCHEMA = "sheet_no int, sheet_name string, header array<string>, data_rows bigint, problem string"

# Excel serial dates count days from this epoch. The bounds cover the years 1 to 9999.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL, _END_SERIAL = -693_593, 2_958_466
_MILLISECONDS_PER_DAY = 86_400_000


@dataclass(frozen=True)
class SheetColumn:
    """A column to read from a sheet, defined by its exact header and target type."""

    header: str
    kind: Literal["number", "time", "text"] = "number"

    def typed(self, cell: Column) -> Column:
        number = fn.finite(cell["number"])
        text = cell["text"]
        if self.kind == "number":
            return F.coalesce(number, fn.parse_number(text))
        if self.kind == "text":
            return F.coalesce(
                text, F.regexp_replace(number.cast("string"), r"\.0\z", "")
            )
        elapsed_ms = F.rint(number * _MILLISECONDS_PER_DAY).cast("long")
        timestamp = F.timestamp_add(
            "millisecond", elapsed_ms, F.lit(_SERIAL_EPOCH).cast("timestamp_ntz")
        )
        is_serial_date = (number >= _FIRST_SERIAL) & (number < _END_SERIAL)
        return F.when(is_serial_date, timestamp).otherwise(fn.parse_time(text))


def read_workbooks(
    files: DataFrame, content: str, schema: Mapping[str, SheetColumn]
) -> DataFrame:
    """Union the first sheet of every workbook, using its first row as the header.

    The result has the other columns of ``files``, ``sheet_name``, ``sheet_row``, the columns of
    ``schema`` (null if missing from a sheet) and ``problem``. An unreadable file produces a single
    row with the error in ``problem``, which is null for all other rows.
    """
    headers = [column.header for column in schema.values()]

    def extract_records(sheets: Iterator[xlsx.Sheet]) -> Iterator[dict[str, Any]]:
        for name, rows in islice(sheets, 1):
            header_row, rows = _split_header(rows)
            first_column_by_header = {
                header: column
                for column, header in sorted(header_row.items(), reverse=True)
            }
            selected_columns = [
                first_column_by_header.get(header) for header in headers
            ]
            for row_number, row in rows:
                cells = [
                    _to_cell_struct(row.get(column)) for column in selected_columns
                ]
                yield {"sheet_name": name, "sheet_row": row_number, "cells": cells}

    cells = F.col("cells")
    typed_columns = {
        name: spec.typed(F.get(cells, i))
        for i, (name, spec) in enumerate(schema.items())
    }
    return ops.compute_once(
        _unpack(files, content, extract_records, _RECORD_SCHEMA), typed_columns
    ).drop("cells")


def list_sheets(files: DataFrame, content: str) -> DataFrame:
    """Return ``sheet_no``, ``sheet_name``, ``header`` and ``data_rows`` for each workbook sheet.

    An unreadable file produces a single row with null sheet fields and the error in ``problem``.
    """

    def summarize_sheets(sheets: Iterator[xlsx.Sheet]) -> Iterator[dict[str, Any]]:
        for sheet_no, (name, rows) in enumerate(sheets, start=1):
            header_row, rows = _split_header(rows)
            header = [_as_text(header_row[column]) for column in sorted(header_row)]
            row_count = sum(1 for _ in rows)
            yield {
                "sheet_no": sheet_no,
                "sheet_name": name,
                "header": header,
                "data_rows": row_count,
            }

    return _unpack(files, content, summarize_sheets, _SHEET_SCHEMA)


def _split_header(rows: xlsx.Rows) -> tuple[xlsx.Row, xlsx.Rows]:
    """Return the header (always row 1, even if blank) and the remaining rows."""
    row_number, cells = next(rows, (1, {}))
    return (
        (cells, rows) if row_number == 1 else ({}, chain([(row_number, cells)], rows))
    )


def _to_cell_struct(cell: xlsx.Cell | None) -> dict[str, Any]:
    return {"text" if isinstance(cell, str) else "number": cell}


def _as_text(cell: xlsx.Cell) -> str:
    return cell if isinstance(cell, str) else repr(cell).removesuffix(".0")


def _unpack(
    files: DataFrame,
    content: str,
    extract_rows: Callable[[Iterator[xlsx.Sheet]], Iterator[dict[str, Any]]],
    row_schema: str,
) -> DataFrame:
    """Replace ``content`` with each workbook's extracted rows, or only an error row on failure."""
    row_type = StructType.fromDDL(row_schema)
    arrow_type = to_arrow_type(row_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns([content])
            for index, workbook in enumerate(batch[content]):
                try:
                    rows = list(extract_rows(xlsx.iter_sheets(workbook.as_py())))
                except xlsx.READ_ERRORS as error:
                    rows = [{"problem": f"unreadable workbook: {error!r}"}]
                if rows:
                    metadata_columns = metadata.take([index] * len(rows)).columns
                    columns = [*metadata_columns, pa.array(rows, arrow_type)]
                    yield pa.record_batch(
                        columns, names=[*metadata.schema.names, "_row"]
                    )

    # Zipped XML costs far more to process per byte than Spark assumes when sizing input splits.
    parallelism = get_parallelism(files.sparkSession)
    partitioned = (
        files
        if files.rdd.getNumPartitions() >= parallelism
        else files.repartition(parallelism)
    )
    metadata = files.drop(content)
    schema = StructType(list(metadata.schema)).add("_row", row_type)
    return partitioned.mapInArrow(parse_batches, schema).select(
        *fn.columns(metadata.columns), "_row.*"
    )
