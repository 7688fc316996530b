"""Parse the university's raw text exports into typed activities with course codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    year,
)

from slotstar.functions.evaluation import evaluate_once
from slotstar.functions.numeric import parse_whole_number
from slotstar.functions.temporal import (
    seconds_to_hours,
    parse_date,
    parse_timestamp,
    seconds_between,
    normalize_date_string,
)
from slotstar.functions.text import extract_digit_sequences, digits_exceed, first_word

# The fields of an export line, in file order.
EXPORT_FIELDS = (
    "activity_name",
    "description",
    "hostkey_1",
    "hostkey_2",
    "activity_type",
    "activity_date",
    "time_from",
    "time_to",
    "group_size",
    "room",
)

# The scheduling system fills empty fields with an internal ID that has this prefix.
PLACEHOLDER_MARKER = "#"

# Valid course codes exceed this threshold; smaller numbers are suffixes, years and other unrelated digits.
COURSE_CODE_FLOOR = 10_000_000

# Deduplication key: lines that match on these columns describe the same activity.
_ACTIVITY_KEY = (
    "course",
    "activity_name",
    "description",
    "activity_type",
    "session_date",
    "start_ts",
    "end_ts",
    "group_size",
    "room",
)


def mask_placeholders(lines: DataFrame) -> DataFrame:
    """Replace placeholders with null so their digits are not parsed as course codes, and add `programme`."""
    masked_cols = {
        name: expr(f"if(startswith({name}, '{PLACEHOLDER_MARKER}'), NULL, {name})")
        for name in EXPORT_FIELDS
    }
    return lines.withColumns(masked_cols).withColumn(
        "programme", first_word("activity_name")
    )


def with_year_and_duration(activities: DataFrame) -> DataFrame:
    """Add the calendar `year` and the duration in `seconds` and `hours` (0 if either timestamp is null)."""
    seconds = coalesce(seconds_between(col("start_ts"), col("end_ts")), lit(0))
    return activities.withColumns(
        {
            "year": year("session_date"),
            "seconds": seconds,
            "hours": seconds_to_hours(seconds),
        }
    )


def parse_activities(lines: DataFrame) -> DataFrame:
    """Parse each raw line into a typed row. Unparseable values become null; no rows are dropped."""
    normalized = mask_placeholders(lines).withColumn(
        "day", evaluate_once(normalize_date_string("activity_date"))
    )
    parsed = normalized.withColumns(
        {
            "session_date": parse_date(normalized["day"]),
            "start_ts": parse_timestamp(normalized["day"], normalized["time_from"]),
            "end_ts": parse_timestamp(normalized["day"], normalized["time_to"]),
            "group_size": parse_whole_number(normalized["group_size"], max_digits=9),
        }
    )
    return with_year_and_duration(
        parsed.drop("day", "activity_date", "time_from", "time_to")
    )


def course_codes() -> Column:
    """Extract course codes as the digit sequences in `hostkey_1`, followed by those in `hostkey_2`."""
    return extract_digit_sequences("hostkey_1", "hostkey_2")


def has_course_code() -> Column:
    """Check whether `course_codes` is non-empty without building the array."""
    return expr("(hostkey_1 RLIKE '[0-9]' OR hostkey_2 RLIKE '[0-9]') IS TRUE")


def is_valid_code(
    code: Column | None = None, threshold: int = COURSE_CODE_FLOOR
) -> Column:
    """Check whether a digit sequence (the `course` column by default) is a valid course code."""
    return digits_exceed(col("course") if code is None else code, threshold)


def is_attended() -> Column:
    """Check whether an activity has a non-zero duration and group size."""
    return expr("seconds <> 0 AND group_size <> 0")


def explode_course_codes(parsed: DataFrame) -> DataFrame:
    """Explode each line into one row per distinct `course`; `code_no` is the position of its first occurrence."""
    exploded = parsed.withColumn("codes", course_codes()).withColumn(
        "course", explode(array_distinct("codes"))
    )
    return exploded.withColumn(
        "code_no", expr("int(array_position(codes, course))")
    ).drop("codes")


def course_activities(parsed: DataFrame) -> DataFrame:
    """Deduplicate to one row per activity and course, keeping the lowest line number."""
    deduplicated = (
        explode_course_codes(parsed)
        .groupBy(*_ACTIVITY_KEY)
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("code_no", "line_no").alias("code_no"),
        )
    )
    return with_year_and_duration(deduplicated).withColumn(
        "programme", first_word("activity_name")
    )


def code_summary(activities: DataFrame) -> DataFrame:
    """Return the validity flag, activity count and first line number for each course code."""
    by_course = activities.groupBy("course")
    course_stats = by_course.agg(
        count("*").alias("activities"), F.min("line_no").alias("first_line_no")
    )
    return course_stats.select(
        "course", is_valid_code().alias("valid"), "activities", "first_line_no"
    )


def course_code_edges(masked_lines: DataFrame) -> DataFrame:
    """Build graph edges (`a`, `b`) between valid course codes that appear on the same line.

    Linking each code to the line's minimum gives the same connected components as linking all pairs.
    """
    host_keys = masked_lines.select("hostkey_1", "hostkey_2").distinct()
    valid_codes = host_keys.select(
        F.filter(course_codes(), lambda code: is_valid_code(code)).alias("codes")
    )
    return valid_codes.selectExpr("array_min(codes) AS a", "codes").selectExpr(
        "a", "explode(codes) AS b"
    )
