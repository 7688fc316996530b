"""Room and building occupancy metrics.

Occupancy is booked time divided by the opening hours of all dates with a timetabled activity.
Overlapping bookings are counted separately, so it can exceed 100%; `find_double_bookings` reports the overlaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    substring,
)

from slotstar.functions.numeric import percentage
from slotstar.functions.temporal import seconds_to_hours, sum_hours
from slotstar.functions.text import remove_first_occurrence
from slotstar.operators.dedup import keep_first
from slotstar.operators.intervals import daily_coverage
from slotstar.operators.joins import null_safe_join, with_group_total
from slotstar.session import pin
from slotstar.timetable.activities import has_course_code, with_year_and_duration

# Daily opening hours: first to last teaching slot, office hours, and the full day including the evening.
TEACHING_DAY_HOURS = 8.75
OFFICE_DAY_HOURS = 8
FULL_DAY_HOURS = 14

# Target room occupancy, as a percentage of office hours.
TARGET_PERCENTAGE = 70.0

# Some room names have this prefix so that they sort last; it is not part of the building code.
SORT_LAST_PREFIX = "ZZ "

BOOKING_KEY = ("room", "session_date", "start_ts", "end_ts")


def extract_building_code(room: Column | str) -> Column:
    """Extract the two-character building code from the start of a room name."""
    return substring(remove_first_occurrence(room, SORT_LAST_PREFIX), 1, 2)


def deduplicate_bookings(parsed: DataFrame, *extra_keys: str) -> DataFrame:
    """Return distinct bookings from rows with a course code. Null rooms are kept so that their dates still count."""
    return with_year_and_duration(
        parsed.filter(has_course_code()).select(*BOOKING_KEY, *extra_keys).distinct()
    )


def aggregate_booked_time(
    bookings: DataFrame, group_by: Sequence[Column | str]
) -> DataFrame:
    """Count `bookings` and sum their `hours` per group, excluding bookings without a room."""
    grouped = bookings.filter("room IS NOT NULL").groupBy(*group_by)
    return grouped.agg(
        count("*").alias("bookings"), seconds_to_hours(F.sum("seconds")).alias("hours")
    )


def aggregate_room_days(
    sessions: DataFrame, same_booking: Sequence[str] = ("start_ts",)
) -> DataFrame:
    """Aggregate booked time per room and date, keeping the first session per room and `same_booking` key."""
    deduplicated = keep_first(
        sessions.filter("room IS NOT NULL"), ["room", *same_booking], "line_no"
    )
    return aggregate_booked_time(deduplicated, ["room", "session_date"])


def _count_distinct_dates(sessions: DataFrame) -> Column:
    return sessions.agg(count_distinct("session_date")).scalar()


def compute_session_occupancy(
    sessions: DataFrame, day_hours: float = TEACHING_DAY_HOURS
) -> DataFrame:
    """Compute each room's cohort session hours and their fraction of the available teaching hours."""
    sessions = pin(
        sessions.select("line_no", "room", "session_date", "start_ts", "seconds")
    )
    rooms = (
        aggregate_room_days(sessions)
        .groupBy("room")
        .agg(sum_hours(col("hours")).alias("hours"))
    )
    return rooms.withColumn(
        "occupancy", col("hours") / (_count_distinct_dates(sessions) * day_hours)
    )


def compute_day_and_evening_occupancy(
    activities: DataFrame,
    day_hours: float = OFFICE_DAY_HOURS,
    full_day_hours: float = FULL_DAY_HOURS,
) -> DataFrame:
    """Compute each room's booked hours as a fraction of office hours and of full days including the evening."""
    bookings = with_year_and_duration(pin(activities.select(*BOOKING_KEY).distinct()))
    rooms = aggregate_booked_time(
        bookings.filter("start_ts IS NOT NULL AND end_ts IS NOT NULL"), ["room"]
    )
    hours, days = col("hours"), col("days")
    return rooms.select(
        "room", "hours", _count_distinct_dates(bookings).alias("days")
    ).withColumns(
        {
            "day_occupancy": hours / (days * day_hours),
            "full_day_occupancy": hours / (days * full_day_hours),
        }
    )


def aggregate_room_years(bookings: DataFrame) -> DataFrame:
    """Aggregate booking counts and hours per calendar year and room."""
    return aggregate_booked_time(
        bookings.filter("session_date IS NOT NULL"), ["year", "room"]
    )


def compute_yearly_occupancy(
    bookings: DataFrame, day_hours: int = OFFICE_DAY_HOURS
) -> DataFrame:
    """Extend `aggregate_room_years` with each year's available office hours and the percentage booked."""
    available_hours = bookings.groupBy("year").agg(
        (count_distinct("session_date") * day_hours).alias("available_hours")
    )
    rooms = null_safe_join(aggregate_room_years(bookings), available_hours, ["year"])
    return rooms.withColumn("percentage", percentage("hours", "available_hours"))


def compute_target_attainment(
    occupancy: DataFrame, target: float = TARGET_PERCENTAGE
) -> DataFrame:
    """Roll up `compute_yearly_occupancy` output to rooms on target and shortfall hours per year and building."""
    shortfall = greatest(
        occupancy["available_hours"] * (target / 100) - occupancy["hours"], lit(0.0)
    )
    buildings = occupancy.groupBy(
        "year", extract_building_code("room").alias("building")
    ).agg(
        count("*").alias("rooms"),
        count_if(occupancy["percentage"] >= target).alias("rooms_on_target"),
        F.sum(shortfall).alias("missing_hours"),
    )
    return buildings.withColumn(
        "percentage_on_target", percentage("rooms_on_target", "rooms")
    )


def aggregate_building_hours(room_years: DataFrame) -> DataFrame:
    """Roll up `aggregate_room_years` output to rooms in use and booked hours per year and building."""
    buildings = room_years.groupBy(
        "year", extract_building_code("room").alias("building")
    )
    return buildings.agg(
        count("*").alias("rooms"), sum_hours(room_years["hours"]).alias("hours")
    )


def activity_mix(bookings_by_type: DataFrame) -> DataFrame:
    """Compute each activity type's share of a building's yearly bookings, from bookings deduplicated per type."""
    valid_bookings = bookings_by_type.filter(
        "session_date IS NOT NULL AND room IS NOT NULL AND activity_type IS NOT NULL"
    )
    grouped = valid_bookings.groupBy(
        "year", extract_building_code("room").alias("building"), "activity_type"
    )
    counts = grouped.agg(count("*").alias("bookings"))
    counts_with_totals = with_group_total(
        counts, "bookings", ["year", "building"], "building_total"
    )
    return counts_with_totals.withColumn(
        "percentage", percentage("bookings", "building_total")
    )


def find_double_bookings(bookings: DataFrame) -> DataFrame:
    """Return each room and date with overlapping bookings, along with its booked and occupied hours."""
    coverage = daily_coverage(
        bookings.filter("room IS NOT NULL AND start_ts < end_ts"),
        ["room", "session_date"],
    )
    return coverage.filter("peak >= 2").select(
        "room",
        "session_date",
        col("intervals").alias("bookings"),
        seconds_to_hours("booked_seconds").alias("booked_hours"),
        seconds_to_hours("covered_seconds").alias("occupied_hours"),
        "peak",
    )
