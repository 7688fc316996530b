"""Ranking and trend queries for programmes and teachers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotstar.functions.temporal import seconds_between
from slotstar.operators.intervals import with_breaks
from slotstar.plans import inputs
from slotstar.session import pin
from slotstar.timetable import college, days, rankings, teachers, trends
from slotstar.timetable.cohorts import COHORT_DAY_KEY


def _days_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    cohort_days = days.cohort_days(inputs.uni_sessions(spark, input_dir))
    return trends.union_days_by_source(
        cohort_days, college.programme_days(inputs.college_segments(spark, input_dir))
    )


def _programme_months(spark: SparkSession, input_dir: str) -> DataFrame:
    return trends.aggregate_programme_months(_days_by_source(spark, input_dir))


def rank_programmes_by_contact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank university programmes by contact hours."""
    sessions = inputs.uni_sessions(spark, input_dir)
    return rankings.rank_by_time(
        sessions, "programme", "seconds", "hours", above=rankings.MIN_PROGRAMME_HOURS
    )


def rank_programmes_by_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank university programmes by total class size."""
    return rankings.rank_by_size(inputs.uni_sessions(spark, input_dir))


def rank_programmes_by_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank university programmes by their cohorts' total break hours between sessions."""
    breaks = with_breaks(inputs.uni_sessions(spark, input_dir), COHORT_DAY_KEY)
    return rankings.rank_by_time(breaks, "programme", "break_seconds", "break_hours")


def rank_programmes_by_span(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank programmes by total daily span for the university, the college and its evening classes."""
    all_days = _days_by_source(spark, input_dir)
    return rankings.rank_by_time(
        all_days, "programme", "span_seconds", "span_hours", ["source"]
    )


def rank_teachers_by_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank university teachers by contact hours and college teachers by total daily span."""
    uni_df = inputs.uni_teacher_sessions(spark, input_dir).select(
        lit("uni").alias("source"), "teacher", "seconds"
    )
    spans = teachers.compute_teacher_spans(inputs.college_sessions(spark, input_dir))
    college_df = spans.select(
        lit("college"),
        "teacher",
        seconds_between(spans["first_start"], spans["last_end"]),
    )
    return rankings.rank_by_time(
        uni_df.union(college_df), "teacher", "seconds", "hours", ["source"]
    )


def monthly_span_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly means of daily span at each institution and of daily class size at the university."""
    return trends.compute_monthly_trend(_programme_months(spark, input_dir))


def monthly_programme_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly means for each programme."""
    return trends.compute_programme_trend(_programme_months(spark, input_dir))


def top_programme_monthly_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly means for the top ten programmes in each ranking."""
    return trends.compute_top_programme_trend(pin(_programme_months(spark, input_dir)))


def yearly_span_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up monthly means by year, overall and for the top programmes."""
    return trends.compute_yearly_trend(pin(_programme_months(spark, input_dir)))
