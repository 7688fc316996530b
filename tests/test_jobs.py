"""Test batch job outputs and the handling of reruns, interruptions and invalid input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from slotstar.jobs import audits, compliance, occupancy
from slotstar.plans import preparation
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import UNI_ACTIVITIES, UNI_PROGRAMMES, WHOLESALE_LINES
from slotstar.timetable.limits import Limits
from slotstar.warehouse import store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    export_line,
    read_rows,
    write_table,
)


def test_compliance_report_applies_configured_limits_to_sample_week(spark, tmp_path):
    week = {
        "3-2-2015": [("08:45", "10:45"), ("12:45", "14:45")],
        "4-2-2015": [("08:45", "12:45"), ("15:30", "17:30")],
        "5-2-2015": [("08:45", "15:30")],
        "6-2-2015": [("15:45", "17:30")],
    }
    slots = [(day, *slot) for day, day_slots in week.items() for slot in day_slots] * 2
    lines = [
        export_line(
            line_no, activity_date=day, time_from=f"{start}:00", time_to=f"{end}:00"
        )
        for line_no, (day, start, end) in enumerate(slots)
    ]
    write_table(tmp_path, UNI_ACTIVITIES, lines)
    write_table(tmp_path, UNI_PROGRAMMES, [])

    def run_report(**limits):
        rows = compliance.cohort_compliance_report(
            spark, str(tmp_path), limits=Limits(**limits)
        ).collect()
        return {row["kpi"]: (row["violations"], row["total"]) for row in rows}

    # Boundary cases: exactly 4 or 6 contact hours and an 8.75-hour span comply; a 2-hour break counts as long.
    default_kpis = {
        "contact_under_4": (1, 4),
        "contact_over_6": (1, 4),
        "span_over_limit": (0, 4),
        "first_and_last": (1, 4),
        "friday_late": (0, 1),
        "long_break": (2, 4),
    }
    assert run_report() == default_kpis
    custom_kpis = run_report(
        max_span_hours=6.5, long_break_hours=2.5, cohort_day_ends_at="last_start"
    )
    assert custom_kpis == default_kpis | {
        "span_over_limit": (2, 4),
        "friday_late": (1, 1),
        "long_break": (1, 4),
    }
    assert run_report(late_weekday=5) == default_kpis | {"friday_late": (1, 1)}


def test_csv_reports_preserve_edge_case_strings(spark, odd_dir, tmp_path):
    totals_df = occupancy.occupancy_report_export(
        spark, odd_dir, str(tmp_path), file_format="csv"
    )
    assert_matches_sql(totals_df, odd_dir, "occupancy_report_export")
    schema = "room string, bookings bigint, hours double, available_hours bigint, percentage double"
    assert_matches_sql(
        OutputFolder(spark, tmp_path, "csv").read("rooms", schema),
        odd_dir,
        "room_occupancy_yearly",
    )


def test_every_line_becomes_a_session_or_is_quarantined_unchanged(
    spark, odd_dir, tmp_path
):
    audits.activity_reject_audit(spark, odd_dir, str(tmp_path))
    valid_line_numbers = {
        row["line_no"] for row in preparation.cohort_sessions(spark, odd_dir).collect()
    }
    rejected_rows = [
        tuple(line.values())
        for line in read_rows(odd_dir, UNI_ACTIVITIES)
        if line["line_no"] not in valid_line_numbers
    ]
    assert_same_rows(
        OutputFolder(spark, tmp_path).read("quarantine").drop("outcome"), rejected_rows
    )


def test_rejection_reasons_are_correct_regardless_of_line_numbering(spark, tmp_path):
    line_numbers = [
        -(2**63),
        *range(-130, 130),
        *range(10**12, 10**12 + 64 * 20, 64),
        2**63 - 1,
    ]
    cases = [
        ("kept", {}),
        ("no_course_code", {"hostkey_1": "#1", "hostkey_2": None}),
        ("no_cohort", {"activity_name": "AB Signals"}),
        ("no_date", {"activity_date": "30-2-2015"}),
        ("duplicate", {}),
    ]
    lines, rejected_rows = [], []
    for index, line_no in enumerate(line_numbers):
        outcome, overrides = cases[index % len(cases)]
        lines.append(
            export_line(line_no, activity_name=f"P{index // len(cases)} B1 Signals")
            | overrides
        )
        if outcome != "kept":
            rejected_rows.append((*lines[-1].values(), outcome))
    write_table(tmp_path, UNI_ACTIVITIES, lines[::-1])
    audits.activity_reject_audit(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        OutputFolder(spark, tmp_path / "out").read("quarantine"), rejected_rows
    )


def test_invalid_course_codes_are_written_to_quarantine_partition(
    spark, odd_dir, tmp_path
):
    summary_df = audits.course_code_validation(spark, odd_dir, str(tmp_path))
    for status, is_valid in (("valid", True), ("quarantine", False)):
        counts_df = (
            OutputFolder(spark, tmp_path)
            .read(f"course_activities/status={status}")
            .groupBy("course")
            .count()
        )
        assert_same_rows(
            counts_df,
            summary_df.filter(summary_df["valid"] == is_valid).select(
                "course", "activities"
            ),
        )


def read_star_tables(spark, folder):
    output = OutputFolder(spark, folder)
    return {name: output.read(name) for name in output.table_names()}
