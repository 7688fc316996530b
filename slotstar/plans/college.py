"""Queries on the college's timetable."""

from pyspark.sql import DataFrame, SparkSession

from slotstar.plans import inputs
from slotstar.timetable import college


def college_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cleaned college sessions, with one row per class and start time."""
    return inputs.college_sessions(spark, input_dir).select(*college.SESSION_COLUMNS)


def college_study_modes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify sessions as part-time or full-time by end time and class code."""
    segmented = college.explode_segments(
        inputs.college_sessions(spark, input_dir), college.STUDY_MODES
    )
    return segmented.select(
        "segment", "line_no", "programme", "class_code", "start_ts", "end_ts"
    )


def college_programme_day_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each programme's daily span and flag short days, for all sessions and for part-time sessions."""
    days = college.programme_days(inputs.college_segments(spark, input_dir)).filter(
        "span_seconds IS NOT NULL"
    )
    return days.select(
        "segment",
        "session_date",
        "programme",
        "first_start",
        "last_end",
        "span_hours",
        "under_4",
    )


def college_weekly_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the days per week on which a class has a course or programme, and flag counts above the limit."""
    return college.weekly_spread(inputs.college_segments(spark, input_dir))


def college_long_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each programme's daily breaks and flag days with multiple long breaks."""
    return college.long_breaks(inputs.college_sessions(spark, input_dir))


def college_course_contact_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each course's all-time contact hours and flag low or high totals."""
    return college.course_contact_hours(inputs.college_lessons(spark, input_dir))
