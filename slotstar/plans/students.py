"""Queries for university students' daily schedules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slotstar.functions.temporal import seconds_to_hours, hours_to_seconds
from slotstar.operators.intervals import with_breaks
from slotstar.plans import inputs
from slotstar.sources.inline import inline_table
from slotstar.sources.tables import UNI_PROGRAMMES
from slotstar.timetable import days
from slotstar.timetable.cohorts import COHORT_DAY_KEY

# Daily limits, in hours, each used by at least one rule.
CANDIDATE_LIMITS = (4.0, 6.0, 8.0, 8.15, 8.75)


def _cohort_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return days.cohort_days(inputs.uni_sessions(spark, input_dir))


def cohort_day_contact_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily contact hours per cohort and flag days below the minimum or above the maximum."""
    return days.contact_table(_cohort_days(spark, input_dir))


def cohort_day_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily hours on campus per cohort and flag days that violate the length or timing rules."""
    return days.span_table(_cohort_days(spark, input_dir))


def cohort_day_long_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report long breaks and total break time per cohort and day."""
    return days.break_table(
        _cohort_days(spark, input_dir), UNI_PROGRAMMES.read(spark, input_dir)
    )


def session_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the break between each session and the cohort's next session on the same day."""
    breaks = with_breaks(inputs.uni_sessions(spark, input_dir), COHORT_DAY_KEY)
    time_cols = ("start_ts", "end_ts", "next_start")
    return breaks.select(
        "line_no",
        *COHORT_DAY_KEY,
        *time_cols,
        seconds_to_hours("break_seconds").alias("break_hours")
    )


def yearly_break_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum break hours across all cohorts per calendar year."""
    by_year = with_breaks(
        inputs.uni_sessions(spark, input_dir), COHORT_DAY_KEY
    ).groupBy("year")
    return by_year.agg(
        count("*").alias("sessions"),
        seconds_to_hours(F.sum("break_seconds")).alias("break_hours"),
    )


def programme_year_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute one compliance score per programme and year across the contact, span and break rules."""
    return days.scorecard(
        _cohort_days(spark, input_dir), UNI_PROGRAMMES.read(spark, input_dir)
    )


def compliance_limit_sweep(
    spark: SparkSession, input_dir: str, candidates: Sequence[float] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the cohort days under, at and over each candidate limit for contact hours and day span."""
    rules = [
        (measure, hours_to_seconds(hours), hours)
        for measure in ("contact", "span")
        for hours in candidates
    ]
    rule_table = inline_table(
        spark, rules, "measure string, limit_seconds int, limit_hours double"
    )
    return days.limit_sweep(_cohort_days(spark, input_dir), rule_table)


def programme_day_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily contact hours and estimated day length per programme, with all cohorts combined."""
    contact_cols = ("contact_hours", "total_size", "under_4", "over_6")
    span_cols = (
        "first_start",
        "last_start",
        "span_hours",
        "over_limit",
        "first_and_last",
        "friday_late",
    )
    programme_days = days.programme_days(inputs.uni_course_activities(spark, input_dir))
    return programme_days.select("session_date", "programme", *contact_cols, *span_cols)
