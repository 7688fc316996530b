"""Read cell values from the first worksheet of an XLSX workbook (ECMA-376). Runs inside Spark tasks."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

Cell = str | Decimal

# XLSX escape sequence for characters that XML cannot represent.
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both ID and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[tuple[str, ElementTree.Element]]:
    """Yield (namespace, element) for each matching tag in an archive member, clearing elements after use."""
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element.tag.removesuffix(tag), element
                element.clear()


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Return the unescaped text of a plain or rich text string item, excluding phonetic hints."""
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_number(raw_value: str) -> Decimal | None:
    try:
        number = Decimal(raw_value)
    except InvalidOperation:
        return None
    return number if number.is_finite() else None


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> Cell | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return (
            "".join(
                _extract_text(item, namespace)
                for item in cell.findall(f"{namespace}is")
            )
            or None
        )
    raw_value = cell.findtext(f"{namespace}v")
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)] or None
    return _parse_number(raw_value) if cell_type == "n" else raw_value


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference: 0 for `A1`, 26 for `AA1`."""
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each stored row's number and its non-empty cells by column index. Raises on a corrupt workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        targets = _read_relationships(archive, workbook_path)
        first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (relationship_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        shared_strings = []
        if targets.get("sharedStrings") in archive.namelist():
            shared_strings = [
                _extract_text(item, namespace)
                for namespace, item in _iter_elements(
                    archive, targets["sharedStrings"], "si"
                )
            ]

        # A row or cell without an explicit reference directly follows the previous one.
        row_no = 0
        for namespace, row in _iter_elements(archive, targets[relationship_id], "row"):
            row_no, col_index, cells = int(row.get("r", row_no + 1)), -1, {}
            for cell in row.findall(f"{namespace}c"):
                col_index = (
                    _column_index(cell.get("r")) if cell.get("r") else col_index + 1
                )
                if (
                    value := _parse_cell_value(cell, namespace, shared_strings)
                ) is not None:
                    cells[col_index] = value
            yield row_no, cells
