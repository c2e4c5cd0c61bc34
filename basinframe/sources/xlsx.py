"""Read cell values from a single xlsx file. Spark has no built-in reader for the format."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

Cell = str | float
Row = dict[int, Cell]
Rows = Iterator[tuple[int, Row]]
Sheet = tuple[str, Rows]

# Exceptions raised when reading a truncated, encrypted or corrupt file.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def iter_sheets(content: bytes) -> Iterator[Sheet]:
    """Yield each sheet's name and a lazy iterator over its non-empty rows, in workbook order.

    Each row is a row number and a mapping of column numbers to non-empty cells. Both are 1-based.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    paths, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = path
        if (
            relationship.attrib["Type"].endswith("/sharedStrings")
            and path in archive.namelist()
        ):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(archive, path, "si")
            ]
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/*"
    )
    if not sheets:
        raise ValueError("The workbook lists no sheets")
    for sheet in sheets:
        attributes = {_strip_namespace(name): value for name, value in sheet.items()}
        yield attributes["name"], _iter_rows(
            archive, paths[attributes["id"]], shared_strings
        )


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if _strip_namespace(element.tag) == tag:
                yield element
                element.clear()


def _iter_rows(
    archive: zipfile.ZipFile, path: str, shared_strings: list[str]
) -> Iterator[tuple[int, Row]]:
    row_number = 0
    for row in _iter_elements(archive, path, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if (value := _parse_cell_value(cell, shared_strings)) != "":
                cells[column] = value
        if cells:
            yield row_number, cells


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    if not raw_value:
        return ""
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value


def _extract_text(item: ElementTree.Element) -> str:
    """Return the content of a plain or rich text item, excluding phonetic runs."""
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(run.text or "" for run in runs)
