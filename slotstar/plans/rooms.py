"""Queries for university room and building occupancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotstar.plans import inputs
from slotstar.session import pin
from slotstar.timetable import activities, cohorts, rankings, rooms, teachers


def _bookings(spark: SparkSession, input_dir: str, *extra_keys: str) -> DataFrame:
    return rooms.deduplicate_bookings(inputs.uni_parsed(spark, input_dir), *extra_keys)


def room_day_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum booked hours per room and date, separately for cohort sessions and for all attended activities."""
    with_course_code = inputs.uni_parsed(spark, input_dir).filter(
        activities.has_course_code()
    )
    parsed = pin(
        with_course_code.filter("session_date IS NOT NULL").drop(
            "description", "export_year", "year", "hours"
        )
    )
    attended = activities.explode_course_codes(parsed).filter(
        activities.is_valid_code() & activities.is_attended()
    )

    def aggregate_hours(basis: str, sessions: DataFrame) -> DataFrame:
        room_days = rooms.aggregate_room_days(sessions)
        return room_days.select(
            lit(basis).alias("basis"), "room", "session_date", "bookings", "hours"
        )

    return aggregate_hours("cohort", cohorts.cohort_sessions(parsed)).union(
        aggregate_hours("attended", attended)
    )


def room_occupancy_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank rooms by cohort session hours and report their share of the teaching time."""
    return rankings.rank_totals(
        rooms.compute_session_occupancy(inputs.uni_sessions(spark, input_dir)),
        "hours",
        "room",
    )


def room_occupancy_day_evening(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute room occupancy from staffed activities, with and without evening hours."""
    timetabled = activities.explode_course_codes(inputs.uni_parsed(spark, input_dir))
    staffed = teachers.staffed_activities(
        timetabled, inputs.teacher_list(spark, input_dir)
    )
    return rooms.compute_day_and_evening_occupancy(staffed)


def room_occupancy_yearly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the booking count, hours and occupancy percentage per room and calendar year."""
    return rooms.compute_yearly_occupancy(pin(_bookings(spark, input_dir)))


def building_occupancy_yearly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum booked hours per building and calendar year."""
    return rooms.aggregate_building_hours(
        rooms.aggregate_room_years(_bookings(spark, input_dir))
    )


def building_occupancy_targets(
    spark: SparkSession,
    input_dir: str,
    target_percentage: float = rooms.TARGET_PERCENTAGE,
) -> DataFrame:
    """Count the rooms that meet the occupancy target and report spare capacity, per building and year."""
    return rooms.compute_target_attainment(
        room_occupancy_yearly(spark, input_dir), target_percentage
    )


def building_activity_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down building usage by activity type and calendar year."""
    return rooms.activity_mix(_bookings(spark, input_dir, "activity_type"))


def room_double_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find room days with overlapping bookings and report the double-counted hours."""
    return rooms.find_double_bookings(_bookings(spark, input_dir))
