"""Test the import jobs that build an input folder from raw files."""

import csv
import io

import pytest

from slotstar import catalog
from slotstar.jobs.imports import (
    csv_tables_import,
    delivered_tables_import,
    yearly_exports_import,
)
from slotstar.plans.preparation import cohort_sessions
from slotstar.sources import tables
from slotstar.sources.cutting import ReadSizes
from slotstar.sources.outputs import OutputFolder
from slotstar.timetable.activities import EXPORT_FIELDS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    export_line,
    read_rows,
    collect_sorted_rows,
    write_table,
)
from tests.workbook_builder import build_workbook


def test_imported_files_produce_sessions_with_programme_names(spark, tmp_path):
    lines = [
        ",".join(export_line(0, room=room)[field] for field in EXPORT_FIELDS)
        for room in ("Café", "NH 2")
    ]
    files = {
        "export_files/activities/week 1%.csv": "\r".join(["header", *lines]).encode(
            "latin-1"
        ),
        "workbook_files/programmes/list.xlsx": build_workbook(
            {1: ["Name", "Abbreviation"], 2: ["B Art", "AB"]}
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    delivered_tables_import(spark, str(tmp_path), str(tmp_path / "tables"))
    sessions_df = cohort_sessions(spark, str(tmp_path / "tables"))
    assert_same_rows(
        sessions_df.select("line_no", "programme_name", "room"), [(1, "Art", "Café")]
    )


def test_in_place_import_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        delivered_tables_import(spark, str(tmp_path), f"file://{tmp_path}/")


def test_reports_run_on_imported_tables(spark, sample_dir, tmp_path):
    origins = dict(
        delivered_tables_import(spark, sample_dir, str(tmp_path))
        .select("table_name", "origin")
        .collect()
    )
    assert (origins["uni_activities"], origins["store_order_lines"]) == (
        "delivered",
        "carried over",
    )
    for name in (
        "cohort_compliance_report",
        "staffed_activities",
        "profit_by_subcategory",
    ):
        assert_matches_sql(
            catalog.queries()[name](spark, str(tmp_path)), str(tmp_path), name
        )


def test_yearly_exports_are_numbered_by_filename_year_regardless_of_separator(
    spark, tmp_path
):
    def build_export(name, separator, *rooms):
        lines = [
            "",
            "a" + separator + "b",
            *(separator.join([*"123456789", room]) for room in rooms),
        ]
        return {
            "file_name": name,
            "kind": "activities",
            "file_bytes": "\n".join(lines).encode(),
        }

    yearly_exports = [
        build_export("a 2015-2016 (2013-2014)", ";", "x,y", "too;many", "z"),
        build_export("b_2014-2015", ",", "x;y"),
    ]
    write_table(tmp_path, tables.YEARLY_EXPORT_FILES, yearly_exports)
    write_table(
        tmp_path,
        tables.EXPORT_FILES,
        [build_export("b_2014-2015", ",", "superseded"), build_export("c", ",", "NA")],
    )
    expected = [
        (1, "2014-2015", 1, "x;y"),
        (2, "2015-2016", 1, "x,y"),
        (3, "2015-2016", 3, "z"),
    ]
    expected.append((4, "delivered", 1, None))
    output = OutputFolder(spark, tmp_path / "out")
    assert (
        yearly_exports_import(spark, str(tmp_path), output.root, separator=",").count()
        == 2
    )
    imported_df = yearly_exports_import(spark, str(tmp_path), output.root)
    assert_same_rows(
        imported_df.select("line_no", "export_year", "record_no", "room"), expected
    )
    assert_same_rows(
        output.read("quarantine/uni_activities").select("record_no"), [(2,)]
    )
    assert (
        tables.UNI_ACTIVITIES.read(spark, output.root)
        .filter("export_year = '2015-2016'")
        .count()
        == 2
    )


def deliver(folder, table, **contents):
    (folder / "csv" / table.name).mkdir(parents=True)
    for name, content in contents.items():
        (folder / "csv" / table.name / name).write_bytes(content)
    return str(folder / "csv")


def test_csv_round_trip_preserves_values(spark, odd_dir, tmp_path):
    table = tables.STORE_ORDER_LINES
    buffer = io.StringIO()
    rows = [
        [None if value in ("", "NA") else value for value in row.values()]
        for row in read_rows(odd_dir, table)
    ]
    csv.writer(buffer, delimiter=";").writerows([table.fields, *rows])
    folder = deliver(tmp_path, table, lines=buffer.getvalue().encode())
    imported_df = csv_tables_import(
        spark, folder, str(tmp_path / "out"), encoding="UTF-8", line_breaks=True
    )
    assert_same_rows(
        imported_df.groupBy("table_name").count(), [(table.name, len(rows))]
    )
    assert_same_rows(table.read(spark, str(tmp_path / "out")), rows)


def test_csv_columns_are_mapped_by_file_header_and_bad_records_are_quarantined(
    spark, tmp_path
):
    first_csv = 'Exam ID,Sekse,note,"CHOL",leeftijd,bmi\r1,mâle,x,5.5,61,high\rtoo,short\rone,female,x,4,30,20\r'
    files = {
        "first": first_csv.encode("latin-1"),
        "_second": b"alcohol,exam_id\nNA,-2\nnone,3,4",
    }
    output = OutputFolder(spark, tmp_path / "out")
    csv_tables_import(
        spark,
        deliver(tmp_path, tables.CHOLESTEROL_EXAMS, empty=b"", bare=b"h", **files),
        output.root,
    )
    expected = [(1, 5.5, 61.0, None, "mâle", None), (-2, None, None, None, None, None)]
    assert_same_rows(tables.CHOLESTEROL_EXAMS.read(spark, output.root), expected)
    assert collect_sorted_rows(output.read("quarantine/cholesterol_exams")) == [
        ("cholesterol_exams/_second", "wrong_field_count", "none,3,4"),
        ("cholesterol_exams/first", "unreadable_exam_id", "one,female,x,4,30,20"),
        ("cholesterol_exams/first", "wrong_field_count", "too,short"),
    ]


@pytest.mark.parametrize("range_bytes", [1, 11, 1000])
def test_csv_records_are_read_exactly_once_across_split_boundaries(
    spark, tmp_path, range_bytes
):
    text = (
        '\r\nbirth_id,urban,age\r\n1,é漢,2147483648\r\n\n2,"a,b",-3\r2,"a,b",-3\n4,,1.5'
    )
    folder = deliver(tmp_path, tables.BIRTHS, file=text.encode())
    imported_df = csv_tables_import(spark, folder, sizes=ReadSizes(range_bytes))
    expected = [(1, "é漢", None), (2, "a,b", -3), (2, "a,b", -3), (4, None, None)]
    assert_same_rows(imported_df.select("birth_id", "urban", "age"), expected)


def test_header_aliases_are_scoped_to_their_table(spark, tmp_path):
    file = {
        "file_name": "births.csv",
        "kind": "births",
        "file_bytes": b"birth_id,Leeftijd,age\n1,99,30",
    }
    write_table(tmp_path, tables.CSV_FILES, [file])
    assert collect_sorted_rows(
        csv_tables_import(spark, str(tmp_path)).select("birth_id", "age")
    ) == [(1, 30)]


def test_separator_is_detected_from_first_header_line_only(spark, tmp_path):
    content = b'\r\n"name\nof; activity",b\n1,2,3,4,5,6,7,8,9,x;y'
    write_table(
        tmp_path,
        tables.EXPORT_FILES,
        [{"file_name": "a", "kind": "activities", "file_bytes": content}],
    )
    assert collect_sorted_rows(
        yearly_exports_import(spark, str(tmp_path)).select("record_no", "room")
    ) == [(1, "x;y")]


def test_multiline_csv_is_splittable_and_stray_quote_quarantines_one_record(
    spark, tmp_path
):
    # The stray quote is synthetic test data.
    lines = [
        "birth_id,urban",
        *(f'{n},"{n}\n{n},x\n"' for n in range(50)),
        '50,"stray',
        "51,plain",
    ]
    folder = deliver(tmp_path, tables.BIRTHS, file="\n".join(lines).encode())
    output = OutputFolder(spark)
    imported_df = csv_tables_import(
        spark, folder, output.root, line_breaks=True, sizes=ReadSizes(range_bytes=23)
    )
    assert_same_rows(
        imported_df.select("birth_id", "urban"),
        [*((n, f"{n}\n{n},x\n") for n in range(50)), (51, "plain")],
    )
    assert collect_sorted_rows(output.read("quarantine/births")) == [
        ("births/file", "stray_quote", '50,"stray')
    ]
