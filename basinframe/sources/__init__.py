"""Readers for the raw tables and for the files and payloads that land in them."""

from basinframe.sources.csv_text import read_csv, read_csv_records
from basinframe.sources.files import (
    as_text_files,
    read_binary_files,
    read_files_by_suffix,
    read_lines,
    read_text_files,
)
from basinframe.sources.index_text import (
    read_index_text,
    read_whitespace_table,
    read_wide_index_text,
)
from basinframe.sources.json_payloads import flatten_parameter_json, read_json_records
from basinframe.sources.tables import SCHEMAS, read_table, stream_table
from basinframe.sources.workbooks import SheetColumn, list_sheets, read_workbooks

__all__ = [
    "SCHEMAS",
    "SheetColumn",
    "as_text_files",
    "flatten_parameter_json",
    "list_sheets",
    "read_binary_files",
    "read_csv",
    "read_csv_records",
    "read_files_by_suffix",
    "read_index_text",
    "read_json_records",
    "read_lines",
    "read_table",
    "read_text_files",
    "read_whitespace_table",
    "read_wide_index_text",
    "read_workbooks",
    "stream_table",
]
