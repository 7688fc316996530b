"""Daily session aggregates and scheduling rule checks for university students."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    expr,
    greatest,
    hour,
    weekofyear,
    when,
    year,
)

from slotstar.functions.numeric import percentage, sum_or_zero
from slotstar.functions.temporal import (
    seconds_to_hours,
    seconds_between,
    hours_to_seconds,
)
from slotstar.operators.intervals import with_breaks
from slotstar.operators.rates import violation_rates
from slotstar.timetable.activities import is_valid_code
from slotstar.timetable.cohorts import COHORT_DAY_KEY, with_programme_names
from slotstar.timetable.limits import DEFAULT_LIMITS, Limits

# Days where a metric is zero or null are excluded from that metric's violation rates.
HAS_CONTACT = "contact_seconds <> 0"
HAS_SPAN = "span_seconds <> 0"


def daily_load(
    sessions: DataFrame, day_key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate sessions by `day_key`, including any `extra_aggs`. Spark prunes unused metrics.

    *Contact* is the sum of session durations, with overlaps counted in full. *Span* is the time from
    the first start to the last end.
    """
    days = sessions.groupBy(*day_key).agg(
        expr("count(seconds) AS sessions"),
        expr("sum(seconds) AS contact_seconds"),
        expr("min(start_ts) AS first_start"),
        expr("max(start_ts) AS last_start"),
        expr("max(end_ts) AS last_end"),
        *extra_aggs,
    )
    span_seconds = seconds_between(days["first_start"], days["last_end"])
    return days.withColumns(
        {
            "contact_hours": seconds_to_hours("contact_seconds"),
            "span_seconds": span_seconds,
            "span_hours": seconds_to_hours(span_seconds),
        }
    )


def is_under_limit(seconds_col: str, limit_hours: float) -> Column:
    """Check whether a duration is below the limit; false if the duration is null."""
    return expr(f"({seconds_col} < {hours_to_seconds(limit_hours)}) IS TRUE")


def over(seconds_col: str, limit_hours: float) -> Column:
    """Check whether a duration exceeds the limit; false if the duration is null."""
    return expr(f"({seconds_col} > {hours_to_seconds(limit_hours)}) IS TRUE")


def has_first_and_last_hour(day_end_col: str, limits: Limits) -> Column:
    """Check whether the day starts in the first clock hour and `day_end_col` falls in the last clock hour."""
    return hour("first_start").eqNullSafe(limits.first_clock_hour) & hour(
        day_end_col
    ).eqNullSafe(limits.last_clock_hour)


def contact_flags(limits: Limits) -> dict[str, Column]:
    """Return flags for too few and too many contact hours. Column names are fixed regardless of the limits."""
    return {
        "under_4": is_under_limit("contact_seconds", limits.min_contact_hours),
        "over_6": over("contact_seconds", limits.max_contact_hours),
    }


def _student_flags(
    day_end_col: str, max_span_hours: float, limits: Limits
) -> dict[str, Column]:
    weekday = dayofweek("session_date")
    return {
        **contact_flags(limits),
        "weekday": weekday,
        "over_limit": over("span_seconds", max_span_hours),
        "first_and_last": has_first_and_last_hour(day_end_col, limits),
        "friday_late": (weekday == limits.late_weekday)
        & hour(day_end_col).eqNullSafe(limits.last_clock_hour),
    }


def _student_rules(span_condition: str, limits: Limits) -> dict[str, Column]:
    """Return each rule's violation flag, which is null on days where the rule does not apply."""
    rule_specs = {
        "contact_under_4": ("under_4", HAS_CONTACT),
        "contact_over_6": ("over_6", HAS_CONTACT),
        "span_over_limit": ("over_limit", span_condition),
        "first_and_last": ("first_and_last", span_condition),
        "friday_late": (
            "friday_late",
            f"{span_condition} AND weekday = {limits.late_weekday}",
        ),
    }
    return {
        kpi: expr(f"CASE WHEN {condition} THEN {flag} END")
        for kpi, (flag, condition) in rule_specs.items()
    }


def cohort_days(sessions: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute all metrics and flags per cohort day with a single shuffle of the sessions."""
    days = daily_load(
        with_breaks(sessions, COHORT_DAY_KEY),
        COHORT_DAY_KEY,
        sum_or_zero("group_size").alias("total_size"),
        expr("sum(break_seconds) AS break_seconds"),
        expr(
            f"count_if(break_seconds >= {hours_to_seconds(limits.long_break_hours)}) AS long_breaks"
        ),
    )
    return days.withColumns(
        _student_flags(limits.cohort_day_ends_at, limits.max_span_hours, limits)
    )


def contact_table(days: DataFrame) -> DataFrame:
    """Return cohort days with non-zero contact hours and their two violation flags."""
    return days.filter(HAS_CONTACT).select(
        *COHORT_DAY_KEY, "contact_hours", "total_size", "under_4", "over_6"
    )


def span_table(days: DataFrame) -> DataFrame:
    """Return cohort days with a non-zero span and their three violation flags."""
    metric_cols = ("first_start", "last_end", "span_hours", "total_size")
    calendar_cols = ("weekday", weekofyear("session_date").alias("iso_week"))
    return days.filter(HAS_SPAN).select(
        *COHORT_DAY_KEY,
        *metric_cols,
        *calendar_cols,
        "over_limit",
        "first_and_last",
        "friday_late",
    )


def break_table(days: DataFrame, programmes: DataFrame) -> DataFrame:
    """Return the long break count and total break hours for every cohort day."""
    enriched = with_programme_names(days, programmes)
    return enriched.select(
        *COHORT_DAY_KEY,
        "programme_name",
        "long_breaks",
        seconds_to_hours("break_seconds").alias("break_hours"),
    )


def _cohort_rules(limits: Limits) -> dict[str, Column]:
    return {**_student_rules(HAS_SPAN, limits), "long_break": col("long_breaks") > 0}


def cohort_rates(days: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute each student rule's violation rate over cohort days, and the total break hours."""
    total_break_hours = days.agg(
        seconds_to_hours(sum_or_zero("break_seconds"))
    ).scalar()
    rates = violation_rates(days, _cohort_rules(limits))
    return rates.withColumn(
        "break_hours", when(rates["kpi"] == "long_break", total_break_hours)
    )


def scorecard(
    days: DataFrame, programmes: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count cohort days violating each of four rules per programme and year, with the fully compliant percentage."""
    rules = _cohort_rules(limits)
    scorecard_rules = {
        "under_4_days": rules["contact_under_4"],
        "over_6_days": rules["contact_over_6"],
        "over_limit_days": rules["span_over_limit"],
        "long_break_days": rules["long_break"],
    }
    yearly_counts = days.groupBy("programme", year("session_date").alias("year")).agg(
        count("*").alias("cohort_days"),
        *(
            count_if(is_violated).alias(name)
            for name, is_violated in scorecard_rules.items()
        ),
        count_if(~greatest(*scorecard_rules.values())).alias("compliant_days"),
    )
    compliant_pct = percentage("compliant_days", "cohort_days").alias(
        "compliant_percentage"
    )
    enriched = with_programme_names(yearly_counts, programmes)
    return enriched.select(
        "programme",
        "year",
        "programme_name",
        "cohort_days",
        *scorecard_rules,
        "compliant_days",
        compliant_pct,
    )


def limit_sweep(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the cohort days under, at and over the limit of each rule (`measure`, `limit_seconds`, ...).

    Days are pre-aggregated to a count per distinct duration to keep the join with the rules small.
    """
    duration_counts = (
        days.selectExpr(
            "stack(2, 'contact', contact_seconds, 'span', span_seconds) AS (measure, seconds)"
        )
        .filter("seconds <> 0")
        .groupBy("measure", "seconds")
        .agg(count("*").alias("days"))
    )
    comparison_ops = {"days_under": "<", "days_at": "=", "days_over": ">"}
    count_aggs = [
        expr(f"sum(if(seconds {op} limit_seconds, days, 0)) AS {name}")
        for name, op in comparison_ops.items()
    ]
    # Union the rules back in so that a rule with no matching days still gets an output row.
    rule_durations = duration_counts.join(rules.distinct(), "measure").unionByName(
        rules, allowMissingColumns=True
    )
    return rule_durations.groupBy(*rules.columns).agg(*count_aggs)


def programme_days(activities: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute daily metrics per programme, for timetables whose activity names do not identify the cohort.

    Uses course activities with a valid code, drops days without students, and estimates the span
    from start times only.
    """
    valid_activities = activities.filter(is_valid_code()).filter(
        "session_date IS NOT NULL"
    )
    days = daily_load(
        valid_activities,
        ["session_date", "programme"],
        F.sum("group_size").alias("total_size"),
    )
    span_seconds = seconds_between(
        days["first_start"], days["last_start"]
    ) + hours_to_seconds(limits.slot_hours)
    with_estimated_span = days.filter("total_size > 0").withColumns(
        {"span_seconds": span_seconds, "span_hours": seconds_to_hours(span_seconds)}
    )
    return with_estimated_span.withColumns(
        _student_flags("last_start", limits.max_estimated_span_hours, limits)
    )


def programme_rates(days: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute each student rule's violation rate over programme days; span rules apply to all days."""
    return violation_rates(days, _student_rules("true", limits))
