"""Parse and analyze the college timetable, a spreadsheet of serial dates and day fractions with classes instead of cohorts."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    dayofweek,
    explode,
    lit,
    right,
    when,
)

from slotstar.functions.temporal import (
    SPREADSHEET_ORIGIN,
    combine_date_and_seconds,
    fraction_to_seconds,
    seconds_to_hours,
    seconds_between,
    serial_to_date,
    hours_to_seconds,
)
from slotstar.operators.dedup import keep_first
from slotstar.operators.intervals import daily_breaks
from slotstar.operators.rates import violation_rates
from slotstar.timetable.days import contact_flags, daily_load, is_under_limit
from slotstar.timetable.limits import DEFAULT_LIMITS, Limits

# Output columns of the session table.
SESSION_COLUMNS = (
    "line_no",
    "programme",
    "class_code",
    "course",
    "activity",
    "teacher",
    "school_year",
    "calendar_week",
    "session_date",
    "weekday",
    "start_ts",
    "end_ts",
    "hours",
    "room",
)

PROGRAMME_DAY_KEY = ("session_date", "programme")

# By default, violation rates are computed for all sessions and separately for part-time (evening) sessions.
RATED_SEGMENTS = ("all", "part_time")
STUDY_MODES = ("part_time", "full_time")

# A class code with this letter among its last three characters belongs to a full-time class.
FULL_TIME_MARKER = "V"


def with_weekday_and_duration(lessons: DataFrame) -> DataFrame:
    """Add `weekday` (Sunday is 1) and the duration in `seconds` and `hours` (null if either timestamp is null)."""
    seconds = seconds_between(lessons["start_ts"], lessons["end_ts"])
    return lessons.withColumns(
        {
            "weekday": dayofweek("session_date"),
            "seconds": seconds,
            "hours": seconds_to_hours(seconds),
        }
    )


def parse_lessons(
    sheet: DataFrame, origin: datetime.date = SPREADSHEET_ORIGIN
) -> DataFrame:
    """Parse each spreadsheet row into a typed lesson row."""
    session_date = serial_to_date(sheet["date_serial"], origin)
    with_timestamps = sheet.withColumns(
        {
            "session_date": session_date,
            "start_ts": combine_date_and_seconds(
                session_date, fraction_to_seconds(sheet["start_fraction"])
            ),
            "end_ts": combine_date_and_seconds(
                session_date, fraction_to_seconds(sheet["end_fraction"])
            ),
        }
    )
    renamed = with_timestamps.withColumnsRenamed(
        {"educ_code": "programme", "course_code": "course", "teacher_name": "teacher"}
    )
    return with_weekday_and_duration(
        renamed.drop("date_serial", "start_fraction", "end_fraction")
    )


def college_sessions(lessons: DataFrame) -> DataFrame:
    """Keep the first lesson with a non-null programme per class and start time, dropping co-teacher duplicates."""
    return keep_first(
        lessons.filter("programme IS NOT NULL"), ["start_ts", "class_code"], "line_no"
    )


def explode_segments(
    sessions: DataFrame,
    segments: Sequence[str] = RATED_SEGMENTS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Explode each session into one row per matching `segment` (`all`, `part_time`, `full_time`).

    A session that ends exactly when the evening starts can be both part-time and full-time.
    """
    evening_start = combine_date_and_seconds(
        sessions["session_date"], lit(hours_to_seconds(limits.evening_starts_at))
    )
    segment_conditions = {
        "all": lit(True),
        "part_time": sessions["end_ts"] >= evening_start,
        "full_time": (sessions["end_ts"] <= evening_start)
        & right("class_code", lit(3)).contains(FULL_TIME_MARKER),
    }
    matched_segments = array(
        *(when(segment_conditions[segment], segment) for segment in segments)
    )
    return sessions.withColumn("segment", explode(matched_segments)).filter(
        "segment IS NOT NULL"
    )


def programme_days(
    segmented_sessions: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate all classes by segment, date and programme; `under_4` flags days too short to justify the commute."""
    days = daily_load(
        segmented_sessions.filter("session_date IS NOT NULL"),
        ["segment", *PROGRAMME_DAY_KEY],
    )
    return days.withColumn(
        "under_4", is_under_limit("span_seconds", limits.min_span_hours)
    )


def weekly_spread(
    segmented_sessions: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    counted: Sequence[str] = ("session_date",),
) -> DataFrame:
    """Count teaching days per segment, class and week, both by course and by programme.

    `counted` lists the columns that identify a teaching day; add `activity` to count each lesson type on a date separately.
    """
    week_key = [
        "segment",
        "basis",
        "subject",
        "class_code",
        "school_year",
        "calendar_week",
    ]
    unpivoted = segmented_sessions.selectExpr(
        "*", "stack(2, 'course', course, 'programme', programme) AS (basis, subject)"
    )
    teaching_days = count_distinct(*counted).alias("teaching_days")
    weeks = (
        unpivoted.dropna(subset=[*week_key, *counted])
        .groupBy(*week_key)
        .agg(teaching_days)
    )
    return weeks.withColumn("over_4", weeks["teaching_days"] > limits.max_days_per_week)


def long_breaks(
    sessions: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    day_key: Sequence[str] = PROGRAMME_DAY_KEY,
) -> DataFrame:
    """Compute breaks per programme day, treating the sessions of all its classes as one sequence."""
    dated_sessions = sessions.filter("session_date IS NOT NULL")
    breaks = daily_breaks(
        dated_sessions, day_key, "line_no", hours_to_seconds(limits.long_break_hours)
    )
    is_flagged = breaks["long_breaks"] >= limits.flagged_long_breaks
    return breaks.select(
        *day_key,
        seconds_to_hours("break_seconds").alias("break_hours"),
        "long_breaks",
        is_flagged.alias("flagged"),
    )


def course_contact_hours(
    lessons: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Sum all-time contact hours per course over distinct lessons, counting each co-teacher separately."""
    course_totals = (
        lessons.drop("line_no")
        .distinct()
        .groupBy("course")
        .agg(F.sum("seconds").alias("contact_seconds"))
    )
    with_flags = course_totals.withColumns(
        {"contact_hours": seconds_to_hours("contact_seconds"), **contact_flags(limits)}
    )
    return with_flags.filter("contact_seconds <> 0").drop("contact_seconds")


def college_rates(
    sessions: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    segments: Sequence[str] = RATED_SEGMENTS,
) -> DataFrame:
    """Compute violation rates per segment for weeks with too many teaching days and days that are too short."""
    segmented_sessions = explode_segments(sessions, segments, limits)
    segment_grouping = ("segment", segments)
    weeks = weekly_spread(segmented_sessions, limits)
    week_rules = {
        f"{basis}_week_over_4_days": when(weeks["basis"] == basis, weeks["over_4"])
        for basis in ("course", "programme")
    }
    days = programme_days(segmented_sessions, limits).filter("span_seconds IS NOT NULL")
    day_rates = violation_rates(
        days, {"day_under_4_hours": "under_4"}, segment_grouping
    )
    return violation_rates(weeks, week_rules, segment_grouping).union(day_rates)


def break_rates(
    sessions: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    segments: Sequence[str] = RATED_SEGMENTS,
) -> DataFrame:
    """Compute the share of programme days with too many long breaks, per segment."""
    days = long_breaks(
        explode_segments(sessions, segments, limits),
        limits,
        ["segment", *PROGRAMME_DAY_KEY],
    )
    return violation_rates(
        days, {"day_with_long_breaks": "flagged"}, ("segment", segments)
    )
