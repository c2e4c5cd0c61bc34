"""Build small xlsx files for tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [*ascii_uppercase, *[f"A{letter}" for letter in ascii_uppercase]]


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], *, inline: bool = False
) -> bytes:
    """Return xlsx bytes with worksheet files numbered in reverse order, omitting ``None`` cells."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text_runs = (
            f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        )
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text_runs}</is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells_xml = "".join(
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(_COLUMN_LETTERS, values)
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    parts, sheets_xml = {}, ""
    relationships_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for position, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - position}.xml"
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        parts[f"xl/{target}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name="{name}" sheetId="{position + 1}" r:id="r{position}"/>'
        )
        relationships_xml += f'<Relationship Id="r{position}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{target}"/>'
    namespaces = f'{_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"'
    parts["xl/workbook.xml"] = (
        f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/sharedStrings.xml"] = (
        f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()
