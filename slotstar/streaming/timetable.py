"""Streaming aggregation of cohort days and room occupancy from export lines that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from slotstar.functions.temporal import month_partition_key
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import UNI_ACTIVITIES
from slotstar.sources.upserts import UpsertTable
from slotstar.streaming.runner import (
    DEFAULT_MICRO_BATCH_CONFIG,
    MicroBatchConfig,
    process_available_batches,
    read_stream,
    store_updates,
)
from slotstar.timetable import activities, cohorts, days, rooms
from slotstar.timetable.cohorts import COHORT_DAY_KEY
from slotstar.timetable.limits import DEFAULT_LIMITS, Limits


def _contact_days(sessions: DataFrame, limits: Limits) -> DataFrame:
    flagged_days = days.daily_load(sessions, COHORT_DAY_KEY).withColumns(
        days.contact_flags(limits)
    )
    return flagged_days.select(
        *COHORT_DAY_KEY, "sessions", "contact_hours", "under_4", "over_6"
    )


def stream_cohort_day_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> DataFrame:
    """Update the `sessions` and `cohort_days` tables and return the days with non-zero contact hours.

    The streaming state holds the row with the lowest line number per session. Late data can replace a
    session, so each batch recomputes the affected days from their month partitions in `sessions`.
    """
    output = OutputFolder(spark, output_dir)
    parsed = activities.parse_activities(
        read_stream(UNI_ACTIVITIES, input_dir, output, batch_config)
    )
    session_key = [*COHORT_DAY_KEY, "start_ts"]
    with_start_time = parsed.filter("start_ts IS NOT NULL")
    deduplicated_sessions = cohorts.cohort_sessions(
        with_start_time, "session_date"
    ).select(*session_key, "end_ts", "seconds")

    partition_key = month_partition_key("session_date")
    sessions_table = UpsertTable(
        spark,
        output.path("sessions"),
        deduplicated_sessions.schema,
        session_key,
        partition_key,
    )
    day_schema = _contact_days(sessions_table.read(), limits).schema
    cohort_days_table = UpsertTable(
        spark, output.path("cohort_days"), day_schema, COHORT_DAY_KEY, partition_key
    )

    def upsert_batch(updates: DataFrame, batch_name: str) -> None:
        affected_days = (
            sessions_table.changes([store_updates(sessions_table, updates, batch_name)])
            .select(*COHORT_DAY_KEY)
            .distinct()
        )
        cohort_days_table.upsert(
            batch_name,
            _contact_days(sessions_table.read(matching=affected_days), limits),
        )

    process_available_batches(deduplicated_sessions, output, upsert_batch)
    return cohort_days_table.read().filter("contact_hours <> 0")


def stream_room_occupancy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> DataFrame:
    """Update and return the `room_months` table: deduplicated bookings and hours per room and month."""
    output = OutputFolder(spark, output_dir)
    parsed = activities.parse_activities(
        read_stream(UNI_ACTIVITIES, input_dir, output, batch_config)
    )
    bookings = rooms.deduplicate_bookings(
        parsed.filter("room IS NOT NULL AND session_date IS NOT NULL")
    )
    month = date_format("session_date", "yyyy/MM").alias("month")
    monthly_occupancy = rooms.aggregate_booked_time(bookings, ["room", month])

    table = UpsertTable(
        spark, output.path("room_months"), monthly_occupancy.schema, ["room", "month"]
    )
    process_available_batches(monthly_occupancy, output, partial(store_updates, table))
    return table.read()
