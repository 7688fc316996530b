"""Read folders of workbooks into one typed table. Tasks parse one file at a time; Spark casts the cell values."""

import math
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotstar.session import pin, shuffle_width
from slotstar.sources.task_files import open_landed_files
from slotstar.sources.xlsx import Cell, first_sheet_rows

# Exceptions raised when parsing a truncated, encrypted or otherwise corrupt workbook.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class SheetColumn:
    """A declared column, matched by `header` if set and otherwise by its position among the declared columns."""

    name: str
    data_type: str = "string"
    header: str | None = None


@dataclass(frozen=True)
class SheetFormat:
    """The declared layout of one kind of workbook. Rows above `header_row` are skipped."""

    kind: str
    header_row: int
    columns: tuple[SheetColumn, ...]


def _cell_text(cell: Cell | None, column: SheetColumn) -> str | None:
    """Convert a cell to a string, with integers as plain digits to preserve codes. Text in a non-string column is null."""
    if not isinstance(cell, Decimal):
        return cell if column.data_type == "string" else None
    if math.isinf(cell):
        return None
    return str(int(cell) if cell == cell.to_integral_value() else cell)


def _sheet_records(content: bytes, layout: SheetFormat) -> Iterator[dict]:
    indices = {
        column.name: index
        for index, column in enumerate(layout.columns)
        if column.header is None
    }
    match_by_header = len(indices) < len(layout.columns)
    for row_no, cells in first_sheet_rows(content):
        if row_no == layout.header_row:
            header_index = {
                cells[index]: index for index in sorted(cells, reverse=True)
            }
            indices |= {
                column.name: header_index[column.header]
                for column in layout.columns
                if column.header in header_index
            }
        elif row_no > layout.header_row and any(
            match_by_header or index < len(indices) for index in cells
        ):
            values = {
                column.name: _cell_text(cells.get(indices.get(column.name)), column)
                for column in layout.columns
            }
            yield {"row_no": row_no, **values}


def parse_sheets(files_df: DataFrame, layout: SheetFormat) -> DataFrame:
    """Parse the first sheet of each workbook of the layout's kind, checkpointing the result to avoid reparsing.

    Returns `file_name`, `row_no` and the declared columns. An unreadable file produces no data rows, only one
    row with the error in `reason`. Each task holds one sheet (at most 1,048,576 rows) in memory at a time.
    """
    names = ["file_name", *(column.name for column in layout.columns), "reason"]
    arrow_schema = pa.schema(
        [("row_no", pa.int64()), *((name, pa.string()) for name in names)]
    )

    def to_record_batch(file_name: str, records: Iterable[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"file_name": file_name, **record} for record in records], arrow_schema
        )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, _, source in open_landed_files(batches):
            content = source.read()
            try:
                sheet_batch = to_record_batch(
                    file_name, _sheet_records(content, layout)
                )
            except _CORRUPTION_ERRORS as error:
                sheet_batch = to_record_batch(file_name, [{"reason": repr(error)}])
            yield sheet_batch

    # Workbooks are expensive to parse relative to their size, so distribute them by file count rather than by bytes.
    workbooks_df = files_df.filter(col("kind") == layout.kind).repartition(
        shuffle_width(files_df.sparkSession), "file_name"
    )
    parsed_df = workbooks_df.mapInArrow(
        parse_files,
        ", ".join(["row_no bigint", *(f"`{name}` string" for name in names)]),
    )
    cast_exprs = (
        f"try_cast(`{column.name}` AS {column.data_type}) AS `{column.name}`"
        for column in layout.columns
    )
    return pin(parsed_df.selectExpr("file_name", "row_no", *cast_exprs, "reason"))


def accepted(sheets_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from `parse_sheets`."""
    return sheets_df.filter("reason IS NULL").drop("reason")


def get_unreadable_files(sheets_df: DataFrame) -> DataFrame:
    """Return the files that could not be parsed, with the failure reason."""
    return sheets_df.filter("reason IS NOT NULL").select("file_name", "reason")
