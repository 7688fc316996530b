"""Test file ingestion: compare text files with Python's csv module and workbooks with their source data."""

import csv
import io
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from slotstar.jobs import ingest
from slotstar.plans.preparation import export_file_audit
from slotstar.sources import filesystem
from slotstar.sources.cutting import ReadSizes, RecordSyntax
from slotstar.sources.landing import read_landing_area
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.records import RecordReader
from slotstar.sources.tables import EXPORT_FILES, WORKBOOK_FILES
from tests.support import assert_same_rows, read_rows, collect_sorted_rows, write_table
from tests.workbook_builder import build_workbook, build_workbook_from_xml

FIELD_COUNTS = {"activities": 10, "wholesale": 8, "returns": 2}
READERS = {
    "activities": ingest.read_activity_exports,
    "wholesale": ingest.read_wholesale_exports,
    "returns": ingest.read_returns_exports,
}


def parse_month_first_date(text):
    if not re.fullmatch(r"[0-9]{1,2}[/-][0-9]{1,2}[/-]([0-9]{2}|[0-9]{4})", text or ""):
        return None
    try:
        return datetime.strptime(
            text.replace("/", "-"), "%m-%d-%Y" if text[-3].isdigit() else "%m-%d-%y"
        ).date()
    except ValueError:
        return None


def amount(text):
    match = re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text or "")
    return Decimal(text) + Decimal("0.00") if match else None


def parse_record(kind, fields):
    """Return the parsed values of a record, or None if it should be rejected."""
    values = [None if field in ("", "NA") else field for field in fields]
    if len(values) != FIELD_COUNTS[kind]:
        return None
    if kind == "activities":
        return values
    if not re.fullmatch("[0-9]{1,18}", fields[0]):
        return None
    if kind == "returns":
        return [int(values[0]), values[1]]
    return [
        int(values[0]),
        parse_month_first_date(values[1]),
        *values[2:6],
        *map(amount, values[6:]),
    ]


def parse_file_records(file):
    text = io.StringIO(file["file_bytes"].decode("latin-1"), newline="")
    records = [
        fields
        for fields in csv.reader(
            text, delimiter="," if file["kind"] == "activities" else ";"
        )
        if fields
    ]
    return {
        record_no: parse_record(file["kind"], fields)
        for record_no, fields in enumerate(records)
        if record_no
    }


def land_files(folder, table, kind, part=None, **contents):
    files = [
        {"file_name": name, "kind": kind, "file_bytes": content}
        for name, content in contents.items()
    ]
    write_table(folder, table, files, part)
    return str(folder)


@pytest.mark.parametrize("kind", READERS)
def test_every_text_record_is_read_or_quarantined(spark, any_dir, tmp_path, kind):
    files = [file for file in read_rows(any_dir, EXPORT_FILES) if file["kind"] == kind]
    records = [
        (file["file_name"], *record)
        for file in files
        for record in parse_file_records(file).items()
    ]
    actual_df = READERS[kind](spark, any_dir, str(tmp_path))
    assert_same_rows(
        actual_df,
        [(name, record_no, *values) for name, record_no, values in records if values],
    )
    quarantine_df = (
        OutputFolder(spark, tmp_path)
        .read(f"quarantine/{kind}")
        .select("file_name", "record_no")
    )
    assert_same_rows(
        quarantine_df,
        [(name, record_no) for name, record_no, values in records if not values],
    )


def test_audit_counts_records_and_flags_duplicate_files(spark, any_dir):
    files = [
        file for file in read_rows(any_dir, EXPORT_FILES) if file["kind"] in READERS
    ]
    expected = []
    for file in files:
        name, kind, content = file.values()
        accepted = [values is not None for values in parse_file_records(file).values()]
        original = min(
            other["file_name"] for other in files if other["file_bytes"] == content
        )
        counts = (len(accepted), accepted.count(True), accepted.count(False))
        expected.append(
            (name, kind, len(content), *counts, None if original == name else original)
        )
    assert_same_rows(export_file_audit(spark, any_dir), expected)


def test_reader_handles_large_fields_and_stray_quotes(spark, tmp_path):
    status = 'a"\n;' * 200_000
    large_csv = b'id;status\n1;"' + status.replace('"', '""').encode() + b'"'
    # The stray quotes are synthetic test data.
    folder = land_files(
        tmp_path,
        EXPORT_FILES,
        "returns",
        huge=large_csv,
        stray=b'id;status\n2;ok\n3;12" disc\n4;ok',
    )
    expected = [
        ("huge", 1, 1, status),
        ("stray", 1, 2, "ok"),
        ("stray", 2, 3, '12" disc'),
        ("stray", 3, 4, "ok"),
    ]
    assert_same_rows(ingest.read_returns_exports(spark, folder), expected)


def test_reads_plain_directory_as_landing_area(spark, tmp_path):
    folder = tmp_path / "landing é" / "export_files" / "returns" / "2012"
    folder.mkdir(parents=True)
    (folder / "week 1.csv").write_bytes(b"Order ID;Status\r7;Returned\r8;NA")
    expected = [
        ("returns/2012/week 1.csv", 1, 7, "Returned"),
        ("returns/2012/week 1.csv", 2, 8, None),
    ]
    assert_same_rows(
        ingest.read_returns_exports(spark, str(tmp_path / "landing é")), expected
    )


def test_empty_and_underscore_prefixed_files_are_audited_and_loaded(spark, tmp_path):
    contents = {
        "plain.csv": b"h\na,b,c,d,e,f,g,h,i,j",
        "empty.csv": b"",
        "_late.csv": b"h\nx\n1,2,3,4,5,6,7,8,9,0",
    }
    (tmp_path / "export_files" / "activities").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "export_files" / "activities" / name).write_bytes(content)
    land_files(tmp_path, WORKBOOK_FILES, "teachers")
    expected = [
        ("activities/plain.csv", 1),
        ("activities/empty.csv", 0),
        ("activities/_late.csv", 1),
    ]
    assert_same_rows(
        export_file_audit(spark, str(tmp_path)).select("file_name", "accepted"),
        expected,
    )
    assert_same_rows(
        ingest.timetable_sources_load(spark, str(tmp_path)).drop("kind"), expected
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 64])
def test_record_runs_are_bounded_by_block_size(spark, tmp_path, block_bytes):
    records = [f'{n};"é\r\n""{n}"""' for n in range(40)]
    folder = land_files(
        tmp_path,
        EXPORT_FILES,
        "returns",
        file="\r\n\n".join(["", "header", *records]).encode(),
    )
    reader = RecordReader(
        {"returns": RecordSyntax((";",), "UTF-8")}, ReadSizes(block_bytes=block_bytes)
    )
    runs = (
        reader.runs(read_landing_area(spark, folder, EXPORT_FILES))
        .filter("header = 'header'")
        .collect()
    )
    assert max(len(run.records) for run in runs) <= block_bytes // 15 + 1
    assert dict(
        pair for run in runs for pair in enumerate(run.records, run.first_no)
    ) == dict(enumerate(records, 1))


def test_teacher_sheets_read_shared_and_inline_strings_identically(spark, tmp_path):
    sheet = {
        2: ["Printed", 42948],
        4: ["Year", "Course", "Name", "Number", "Teacher"],
        5: [2017, 410000001, " Señales <&> ", "T1", "Öğüt"],
        6: ["2017", Decimal("4.10000002E8"), None, Decimal("1E+21"), ""],
        7: [None, "", None, None, None, "outside the table"],
        9: [2017.5, "007"],
        10: [2**31, Decimal("12.0")],
    }
    files = {
        "shared": build_workbook(sheet),
        "inline": build_workbook(sheet, share_text=False),
    }
    folder = land_files(tmp_path, WORKBOOK_FILES, "teachers", **files)
    rows = [
        (5, 2017, "410000001", " Señales <&> ", "T1", "Öğüt"),
        (6, None, "410000002", None, "1" + "0" * 21, None),
        (9, None, "007", None, None, None),
        (10, None, "12", None, None, None),
    ]
    expected = [(name, *row) for name in ("shared", "inline") for row in rows]
    assert_same_rows(ingest.read_teacher_workbooks(spark, folder), expected)


def test_college_sheet_columns_are_mapped_by_header(spark, tmp_path):
    sheet = {
        1: ["CLASS", "note", "START", "DATE", "CLASS", "end"],
        2: ["EA1VA", None, 0.3541666666666667, 42038, "ignored", 0.5],
        3: [12, None, "0.5", 42038.5],
        4: [None, "only an unknown column"],
        5: [None, None, Decimal("1E+999"), Decimal("1E+999")],
    }
    actual_df = ingest.read_college_workbooks(
        spark,
        land_files(tmp_path, WORKBOOK_FILES, "college", sheet=build_workbook(sheet)),
    )
    expected = [
        (2, "EA1VA", 0.3541666666666667, 42038, None),
        (3, "12", None, None, None),
        (4, None, None, None, None),
        (5, None, None, None, None),
    ]
    assert_same_rows(
        actual_df.select(
            "row_no", "class_code", "start_fraction", "date_serial", "end_fraction"
        ),
        expected,
        0,
    )


def test_reads_rich_text_formulas_and_cells_without_references(spark, tmp_path):
    rich_text_xml = (
        "<si><r><t>Sig</t></r><r><t>nals_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    cells_xml = '<c><v>2017</v></c><c t="str"><f>"C"&amp;1</f><v>C1</v></c><c t="s"><v>0</v></c>'
    workbook = build_workbook_from_xml(
        f'<row r="4"/><row>{cells_xml}</row>', rich_text_xml
    )
    folder = land_files(tmp_path, WORKBOOK_FILES, "teachers", sheet=workbook)
    assert_same_rows(
        ingest.read_teacher_workbooks(spark, folder),
        [("sheet", 5, 2017, "C1", "Signals\r", None, None)],
    )


def test_corrupt_workbook_yields_no_rows_and_is_quarantined(spark, tmp_path):
    # All corrupt workbooks are synthetic test data.
    valid_workbook = build_workbook({5: [2017]})
    corrupt_workbooks = {
        "cut_off": valid_workbook[:-40],
        "empty": b"",
        "text": b"Year;Course",
        "bad_xml": build_workbook_from_xml(
            '<row r="5"><c r="A5"><v>2017</v></c></row><row'
        ),
        "bad_text_index": build_workbook_from_xml(
            '<row r="5"><c r="A5" t="s"><v>3</v></c></row>'
        ),
    }
    folder = land_files(
        tmp_path, WORKBOOK_FILES, "teachers", whole=valid_workbook, **corrupt_workbooks
    )
    assert collect_sorted_rows(
        ingest.read_teacher_workbooks(spark, folder, f"{folder}/out").select(
            "file_name"
        )
    ) == [("whole",)]
    quarantine_df = OutputFolder(spark, f"{folder}/out").read("quarantine/teachers")
    assert {row["file_name"] for row in quarantine_df.collect()} == set(
        corrupt_workbooks
    )


def test_workbook_reader_handles_random_corruption(spark, tmp_path):
    # Simulate corruption by overwriting a few bytes in each copy.
    rng = random.Random(1)
    valid_workbook = build_workbook({5: [2017, "C1"]})
    copies = {f"copy{index}": bytearray(valid_workbook) for index in range(3000)}
    for copy in copies.values():
        for _ in range(rng.choice([1, 3])):
            copy[rng.randrange(len(valid_workbook))] = rng.choice(
                [0, 12, 14, 255, rng.randrange(256)]
            )
    folder = land_files(tmp_path, WORKBOOK_FILES, "teachers", **copies)
    actual_df = ingest.read_teacher_workbooks(spark, folder, f"{folder}/out")
    assert actual_df.drop("file_name").distinct().collect() == [
        (5, 2017, "C1", None, None, None)
    ]
    assert actual_df.count() + OutputFolder(spark, f"{folder}/out").read(
        "quarantine/teachers"
    ).count() == len(copies)


def test_loaded_tables_match_reader_output(spark, any_dir, tmp_path):
    manifest_df = ingest.timetable_sources_load(spark, any_dir, str(tmp_path))
    readers = {
        "activities": (ingest.read_activity_exports, EXPORT_FILES),
        "teachers": (ingest.read_teacher_workbooks, WORKBOOK_FILES),
        "college": (ingest.read_college_workbooks, WORKBOOK_FILES),
    }
    expected = []
    for kind, (reader, landing_table) in readers.items():
        rows = collect_sorted_rows(reader(spark, any_dir))
        assert_same_rows(OutputFolder(spark, tmp_path).read(kind).drop("load_no"), rows)
        names = [
            file["file_name"]
            for file in read_rows(any_dir, landing_table)
            if file["kind"] == kind
        ]
        expected += [
            (kind, name, sum(row[0] == name for row in rows)) for name in names
        ]
    assert_same_rows(manifest_df, expected)


def test_interrupted_load_resumes_and_ingests_each_file_exactly_once(
    spark, tmp_path, monkeypatch
):
    export = b"header\n" + b"a,b,c,d,e,f,g,h,i,j\n" * 2
    land_files(tmp_path, WORKBOOK_FILES, "teachers", staff=build_workbook({5: [2017]}))
    folder = land_files(tmp_path, EXPORT_FILES, "activities", "monday", first=export)
    output_dir = str(tmp_path / "out")
    ingest.timetable_sources_load(spark, folder, output_dir)

    land_files(tmp_path, EXPORT_FILES, "activities", "tuesday", second=export)
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "commit", lambda spark, folder: None)
        ingest.timetable_sources_load(spark, folder, output_dir)

    expected = [
        ("activities", "first", 2),
        ("activities", "second", 2),
        ("teachers", "staff", 1),
    ]
    for _ in range(2):
        assert_same_rows(
            ingest.timetable_sources_load(spark, folder, output_dir), expected
        )
