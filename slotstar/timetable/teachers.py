"""Teachers' course assignments and daily workload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from slotstar.functions.temporal import seconds_to_hours
from slotstar.functions.text import matches, strip_leading_zeros
from slotstar.operators.dedup import keep_first
from slotstar.operators.joins import null_safe_join
from slotstar.timetable.days import daily_load, has_first_and_last_hour, over
from slotstar.timetable.limits import DEFAULT_LIMITS, Limits

TEACHER_DAY_KEY = ("teacher", "session_date")

# Maps the headers of the English course-teacher lists to those of the later Dutch lists.
DUTCH_HEADERS = {
    "collegeyear": "collegejaar",
    "course": "cursus",
    "coursename": "cursusnaam",
    "teachernr": "medewerker",
}

# Placeholder names used until a course is assigned a teacher.
PLACEHOLDER_TEACHERS = ("Docent",)

# The activity types that count as teaching: tutorials and lectures.
TEACHING_TYPES = ("WC", "HC")


def union_teacher_lists(english: DataFrame, dutch: DataFrame) -> DataFrame:
    """Union both course-teacher lists under the Dutch column names, keeping duplicates."""
    columns = list(DUTCH_HEADERS.values())
    return (
        english.withColumnsRenamed(DUTCH_HEADERS)
        .select(*columns)
        .unionByName(dutch.select(*columns))
    )


def build_teacher_sessions(
    sessions: DataFrame,
    course_teachers: DataFrame,
    ignored_names: Sequence[str] = PLACEHOLDER_TEACHERS,
) -> DataFrame:
    """Join sessions to named teachers, keep the first per teacher and start time, then drop zero-length sessions.

    Course codes are matched numerically. Both sides are deduplicated before the join, by course and start
    time and by course and teacher, so a course shared by every programme does not cause join fan-out.
    """
    course_number = strip_leading_zeros("course")
    teacher = course_teachers["teacher_lastname"]
    assignments = (
        course_teachers.filter(matches(course_teachers["course"], "[0-9]+"))
        .filter(teacher.isNotNull() & ~teacher.isin(list(ignored_names)))
        .select(course_number.alias("course_number"), teacher.alias("teacher"))
        .distinct()
    )
    course_slots = keep_first(
        sessions.withColumn("course_number", course_number),
        ["course_number", "start_ts"],
        "line_no",
    )
    teacher_sessions = course_slots.join(assignments, "course_number").drop(
        "course_number"
    )
    return keep_first(teacher_sessions, ["teacher", "start_ts"], "line_no").filter(
        "seconds <> 0"
    )


def aggregate_teacher_days(
    teacher_sessions: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Sum contact hours per teacher and day, flagging overload and starts in both the first and last hour."""
    return daily_load(teacher_sessions, TEACHER_DAY_KEY).select(
        *TEACHER_DAY_KEY,
        "sessions",
        "contact_hours",
        "first_start",
        "last_start",
        over("contact_seconds", limits.max_teacher_hours).alias("over_8"),
        has_first_and_last_hour("last_start", limits).alias("first_and_last"),
    )


def compute_teacher_spans(
    sessions: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each teacher's daily span from sessions that already have a `teacher` column, such as the college's."""
    teacher_sessions = keep_first(
        sessions.filter("teacher IS NOT NULL"), ["teacher", "start_ts"], "line_no"
    )
    days = daily_load(teacher_sessions, TEACHER_DAY_KEY).filter(
        "span_seconds IS NOT NULL"
    )
    exceeds_limit = over("span_seconds", limits.max_teacher_hours)
    return days.select(
        *TEACHER_DAY_KEY,
        "first_start",
        "last_end",
        "span_hours",
        exceeds_limit.alias("over_8"),
    )


def _get_staffed_course_years(teacher_list: DataFrame) -> DataFrame:
    valid_assignments = teacher_list.dropna(
        subset=["cursus", "collegejaar", "medewerker"]
    )
    return valid_assignments.selectExpr(
        "cursus AS course", "collegejaar AS year"
    ).distinct()


def staffed_activities(activities: DataFrame, teacher_list: DataFrame) -> DataFrame:
    """Return activities with a room, a date and a teacher assigned to their course in that calendar year."""
    scheduled = activities.filter("room IS NOT NULL AND session_date IS NOT NULL")
    return null_safe_join(
        scheduled, _get_staffed_course_years(teacher_list), ["course", "year"], "semi"
    )


def find_unstaffed_courses(activities: DataFrame, teacher_list: DataFrame) -> DataFrame:
    """Return the activity count and hours for each timetabled course and year with no assigned teacher."""
    course_totals = (
        activities.filter("year IS NOT NULL")
        .groupBy("course", "year")
        .agg(
            count("*").alias("activities"),
            seconds_to_hours(F.sum("seconds")).alias("hours"),
        )
    )
    return course_totals.join(
        _get_staffed_course_years(teacher_list), ["course", "year"], "anti"
    )


def aggregate_teaching_hours(
    activities: DataFrame, activity_types: Sequence[str] = TEACHING_TYPES
) -> DataFrame:
    """Total the lessons and hours per course for the given types. Lessons need a description and count once across rooms."""
    filtered = activities.filter(
        col("activity_type").isin(list(activity_types))
    ).filter("description IS NOT NULL")
    lesson_key = (
        "course",
        "session_date",
        "start_ts",
        "seconds",
        "activity_name",
        "description",
    )
    lessons = filtered.select(*lesson_key).distinct()
    return lessons.groupBy("course").agg(
        count("*").alias("lessons"), seconds_to_hours(F.sum("seconds")).alias("hours")
    )
