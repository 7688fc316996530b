"""Activity and teacher dimensions with surrogate keys for the timetable warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from slotstar.functions.temporal import seconds_between
from slotstar.operators.joins import find_hot_keys, salted_join
from slotstar.operators.numbering import number_rows
from slotstar.operators.star import Dimension

TEACHER = Dimension("teacher", ("course", "teachernr"))


def activity_dimension(parsed: DataFrame) -> DataFrame:
    """Assign a surrogate key to each distinct host key and time slot, ordered by host key, time of day and date."""
    course = coalesce("hostkey_1", "hostkey_2").alias("course")
    slots = parsed.select(course, "session_date", "start_ts", "end_ts").distinct()
    midnight = col("session_date").cast("timestamp_ntz")
    time_of_day_order = [
        seconds_between(midnight, col(name)).asc_nulls_last()
        for name in ("start_ts", "end_ts")
    ]
    with_ids = number_rows(
        slots, ["course", *time_of_day_order, "session_date"], "activity_id"
    )
    return with_ids.select("activity_id", *slots.columns)


def join_activities_with_teachers(
    activities: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Full outer join activities and teachers on course, salting hot keys to handle skew."""
    joined = salted_join(
        activities,
        teachers.filter("course IS NOT NULL"),
        ["course"],
        find_hot_keys(activities, ["course"]),
    )
    unmatched_teachers = teachers.join(
        activities.select("course").distinct(), "course", "anti"
    )
    combined = joined.unionByName(unmatched_teachers, allowMissingColumns=True)
    return combined.select(
        "activity_id", "teacher_id", "course", "start_ts", "end_ts", "teachernr"
    )
