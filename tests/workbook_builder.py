"""Build small XLSX files for the tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, start=1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{elements}</Relationships>'
    )


def build_workbook_from_xml(sheet_data: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first tab contains the given row XML.

    The second tab is stored first in the archive, as `sheet1.xml`.
    """
    about_data = '<row r="9"><c r="A9"><v>1999</v></c></row>'
    sheets = '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="About" sheetId="1" r:id="rId1"/>'
    members = {
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{about_data}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(rows: Mapping[int, Sequence], share_text: bool = True) -> bytes:
    """Build a workbook from a mapping of row numbers to cell values. Cells set to None are omitted."""
    shared_strings = []

    def build_cell_xml(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not share_text:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_no: int, values: Sequence) -> str:
        cells = "".join(
            build_cell_xml(f"{chr(ord('A') + index)}{row_no}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_no}">{cells}</row>'

    sheet_data = "".join(
        build_row_xml(row_no, values) for row_no, values in rows.items()
    )
    return build_workbook_from_xml(sheet_data, "".join(shared_strings))
