"""Tests for invariants between timetable metrics and for the parameters that select alternative definitions."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from slotstar.plans import inputs
from slotstar.sources.inline import inline_table
from slotstar.sources.tables import COURSE_TEACHERS_EN, UNI_ACTIVITIES
from slotstar.timetable import activities, cohorts, college, days, rooms, teachers
from tests.support import assert_same_rows, export_line


def parse_lines(spark, *lines):
    return activities.parse_activities(
        inline_table(spark, [line.values() for line in lines], UNI_ACTIVITIES.schema)
    )


def format_clock_time(seconds):
    return f"{datetime.min + timedelta(seconds=seconds):%H:%M:%S}"


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.sets(st.integers(0, 86_399), min_size=2, max_size=20))
def test_contact_and_break_time_sum_to_span_without_overlaps(spark, seconds_of_day):
    sorted_times = [format_clock_time(seconds) for seconds in sorted(seconds_of_day)]
    slots = zip(sorted_times[::2], sorted_times[1::2])
    lines = [
        export_line(-index, time_from=start, time_to=end)
        for index, (start, end) in enumerate(slots)
    ]
    (day,) = days.cohort_days(
        cohorts.cohort_sessions(parse_lines(spark, *lines))
    ).collect()
    assert day["contact_seconds"] + day["break_seconds"] == day["span_seconds"] > 0


@pytest.mark.parametrize(
    "clean", [activities.course_activities, cohorts.cohort_sessions]
)
def test_redelivered_lines_are_deduplicated(spark, odd_dir, clean):
    lines_df = inputs.uni_parsed(spark, odd_dir)
    redelivered_df = lines_df.withColumns(
        {"line_no": col("line_no") + 2**62, "export_year": lit("later")}
    )
    assert_same_rows(clean(redelivered_df.union(lines_df)), clean(lines_df))


def test_multi_room_session_counts_once_per_cohort_and_once_per_room(spark):
    df = parse_lines(
        spark,
        export_line(1),
        export_line(2, room="ZZ CR 2"),
        export_line(3, hostkey_2="410000002"),
    )
    assert_same_rows(
        cohorts.cohort_sessions(df).select("line_no", "hours"), [(1, 1.75)]
    )
    buildings_df = rooms.aggregate_building_hours(
        rooms.aggregate_room_years(rooms.deduplicate_bookings(df))
    )
    assert_same_rows(buildings_df, [(2015, "NH", 1, 1.75), (2015, "CR", 1, 1.75)])


def test_teacher_sessions_include_co_teachers_and_exclude_placeholder_by_default(spark):
    names = [
        ("410000001", "Alder"),
        ("410000001", "Alder"),
        ("0410000001", "Birch"),
        ("410000001", "Docent"),
    ]
    staff_df = inline_table(
        spark,
        [(2013, code, None, None, name) for code, name in names],
        COURSE_TEACHERS_EN.schema,
    )
    sessions_df = cohorts.cohort_sessions(parse_lines(spark, export_line(1)))
    assert_same_rows(
        teachers.build_teacher_sessions(sessions_df, staff_df).select("teacher"),
        [("Alder",), ("Birch",)],
    )
    assert (
        teachers.build_teacher_sessions(sessions_df, staff_df, ignored_names=()).count()
        == 3
    )


def test_booking_deduplication_key_is_configurable(spark):
    df = parse_lines(
        spark, export_line(1), export_line(2, time_from="10:45:00", time_to="12:30:00")
    )
    assert rooms.aggregate_room_days(df).first()["hours"] == 3.5
    assert (
        rooms.aggregate_room_days(df, same_booking=["session_date", "seconds"]).first()[
            "hours"
        ]
        == 1.75
    )


def test_teaching_day_definition_is_configurable(spark):
    schema = """segment string, course string, programme string, class_code string, school_year string,
        calendar_week int, session_date date, activity string"""
    lessons = [
        ("all", "C.1", "EA", "EA1V", "2014-2015", 6, date(2015, 2, 3), activity)
        for activity in "LP"
    ]

    def count_teaching_days(**options):
        weeks_df = college.weekly_spread(
            inline_table(spark, lessons, schema), **options
        )
        return [week["teaching_days"] for week in weeks_df.collect()]

    assert count_teaching_days() == [1, 1]
    assert count_teaching_days(counted=["session_date", "activity"]) == [2, 2]
