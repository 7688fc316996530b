"""Queries for teacher workload and course staffing."""

from pyspark.sql import DataFrame, SparkSession

from slotstar.plans import inputs
from slotstar.timetable import activities, teachers


def course_teachers_union(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the English and Dutch course-teacher lists under a common schema."""
    return inputs.teacher_list(spark, input_dir)


def teacher_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one session per university teacher and start time."""
    sessions = inputs.uni_teacher_sessions(spark, input_dir)
    return sessions.select(
        "teacher",
        "start_ts",
        "end_ts",
        "session_date",
        "hours",
        "course",
        "group_size",
        "line_no",
    )


def teacher_day_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily contact hours and the two workload flags for each university teacher."""
    return teachers.aggregate_teacher_days(
        inputs.uni_teacher_sessions(spark, input_dir)
    )


def college_teacher_day_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the length of each college teacher's working days and flag those over the limit."""
    return teachers.compute_teacher_spans(inputs.college_sessions(spark, input_dir))


def staffed_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return activities that have a room, a date and a teacher assigned to their course and year."""
    timetabled = inputs.uni_course_activities(spark, input_dir)
    staffed = teachers.staffed_activities(
        timetabled, inputs.teacher_list(spark, input_dir)
    )
    attributes = ("course", "year", "activity_name", "description", "activity_type")
    return staffed.select(
        "line_no",
        "code_no",
        *attributes,
        "session_date",
        "start_ts",
        "end_ts",
        "hours",
        "room"
    )


def unstaffed_courses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find courses that are timetabled in a year for which they have no assigned teacher."""
    timetabled = inputs.uni_course_activities(spark, input_dir)
    return teachers.find_unstaffed_courses(
        timetabled, inputs.teacher_list(spark, input_dir)
    )


def course_teaching_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate lectures, tutorials and their hours per staffed course."""
    timetabled = activities.explode_course_codes(inputs.uni_parsed(spark, input_dir))
    return teachers.aggregate_teaching_hours(
        teachers.staffed_activities(timetabled, inputs.teacher_list(spark, input_dir))
    )
