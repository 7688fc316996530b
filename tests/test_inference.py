"""Test schema inference for CSV files without a declared schema."""

from datetime import date, datetime

import pytest

from slotstar.jobs.imports import csv_tables_import, inferred_tables_import
from slotstar.sources.cutting import ReadSizes
from slotstar.sources.outputs import OutputFolder
from tests.support import assert_same_rows, collect_sorted_rows


def import_files(spark, tmp_path, files, **options):
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text, "latin-1")
    output = OutputFolder(spark, tmp_path / "out")
    return (
        inferred_tables_import(spark, str(tmp_path / "in"), output.root, **options),
        output,
    )


def test_infers_narrowest_lossless_type_per_column(spark, tmp_path):
    dst_gap_timestamp = datetime(2015, 3, 29, 2, 30)
    columns = {
        "flag": ("boolean", ["TRUE", "false"], [True, False]),
        "whole": ("bigint", ["-7", "NA"], [-7, None]),
        "mixed": ("double", ["3", "2.5e1"], [3.0, 25.0]),
        "code": ("string", ["007", "8"], ["007", "8"]),
        "huge": ("string", ["9" * 20, "1"], ["9" * 20, "1"]),
        "day": ("date", ["2016-02-29", ""], [date(2016, 2, 29), None]),
        "no_day": (
            "string",
            ["2015-02-29", "2015-02-28"],
            ["2015-02-29", "2015-02-28"],
        ),
        "at": (
            "timestamp_ntz",
            ["2015-03-29 02:30", "2015-03-30"],
            [dst_gap_timestamp, datetime(2015, 3, 30)],
        ),
        "unlike": ("string", ["1", "true"], ["1", "true"]),
        "blank": ("string", ["", '"NA"'], [None, None]),
    }
    expected_types, raw_values, expected_values = zip(*columns.values())
    schema_df, output = import_files(
        spark,
        tmp_path,
        {"survey/a": "\n".join(map(",".join, [columns, *zip(*raw_values)]))},
    )
    assert (
        schema_df.select("column_name", "data_type").collect()
        == output.read("survey.parquet").dtypes
    )
    assert output.read("survey.parquet").dtypes == list(zip(columns, expected_types))
    assert_same_rows(output.read("survey.parquet"), zip(*expected_values))


def test_type_inference_scans_all_rows(spark, tmp_path):
    text = "\n".join(["n,m", *(f"{n},{n}" for n in range(20_000)), "0.5,x"])
    schema_df, _ = import_files(
        spark, tmp_path, {"counts/a": text}, sizes=ReadSizes(range_bytes=30_000)
    )
    assert collect_sorted_rows(schema_df) == [
        ("counts", "m", "string", 2, 20_001, 0),
        ("counts", "n", "double", 1, 20_001, 0),
    ]
    with pytest.raises(ValueError, match="already exists"):
        import_files(spark, tmp_path, {})


def test_unions_files_by_column_name_and_disambiguates_duplicate_or_empty_headers(
    spark, tmp_path
):
    files = {
        "slots/2014.csv": 'Hostkey,Hostkey,,Zaal Naam\n1,2,x,"Café\n2"\n3,4\n',
        "slots/2015.csv": "Zaal Naam;Hostkey;reason;EDUC.CODE1\r\nNH, 1;5;late;AB\r\n",
        "clash/a": "a,a,a_1\n1,2,3",
        "junk/a": "one,two\n1",
        "_working/a": "a\n1",
        "readme.txt": "a\n1",
    }
    schema_df, output = import_files(spark, tmp_path, files)
    slots_df = output.read("slots.parquet")
    assert slots_df.columns == [
        "hostkey",
        "zaal_naam",
        "hostkey_1",
        "column_3",
        "reason",
        "educ.code1",
    ]
    assert_same_rows(
        slots_df,
        [(1, "Café\n2", 2, "x", None, None), (5, "NH, 1", None, None, "late", "AB")],
    )
    assert output.read("clash.parquet").first().asDict() == {
        "a": 1,
        "a_1#2": 2,
        "a_1": 3,
    }
    assert collect_sorted_rows(output.read("quarantine/slots")) == [
        ("slots/2014.csv", "wrong_field_count", "3,4")
    ]
    assert output.read("quarantine/junk").count() == 1
    assert collect_sorted_rows(schema_df.select("table_name").distinct()) == [
        ("clash",),
        ("slots",),
    ]


def test_inferred_and_declared_schemas_yield_same_string_values(
    spark, sample_dir, tmp_path
):
    inferred = OutputFolder(spark, tmp_path / "inferred")
    declared = OutputFolder(spark, tmp_path / "declared")
    inferred_tables_import(spark, sample_dir, inferred.root)
    csv_tables_import(spark, sample_dir, declared.root)
    columns = ("cursusnaam", "medewerker")
    assert_same_rows(
        *(
            output.read("course_teachers_nl.parquet").select(*columns)
            for output in (inferred, declared)
        )
    )
