"""Monthly and yearly trends for the university and the college.

All trends derive from one table of additive totals per source, programme and month, so the
timetables are read once regardless of how many trends and top-N lists a report needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, expr, trunc, try_divide, year

from slotstar.functions.temporal import seconds_to_hours, hours_to_seconds
from slotstar.operators.numbering import top_n_with_ties
from slotstar.timetable.rankings import MIN_PROGRAMME_HOURS, TOP_N


def union_days_by_source(cohort_days: DataFrame, college_days: DataFrame) -> DataFrame:
    """Union both institutions' daily rows, tagged with a `source`: `uni`, `college` or `college_part_time`.

    `span_seconds` is null for days excluded from span metrics, including university days with a span of 0.
    """
    common_columns = ("programme", "session_date", "sessions", "contact_seconds")
    uni = cohort_days.selectExpr(
        "'uni' AS source",
        *common_columns,
        "nullif(span_seconds, 0) AS span_seconds",
        "total_size",
    )
    college = college_days.selectExpr(
        "if(segment = 'all', 'college', concat('college_', segment)) AS source",
        *common_columns,
        "span_seconds",
    )
    return uni.unionByName(college, allowMissingColumns=True)


def aggregate_programme_months(daily_totals: DataFrame) -> DataFrame:
    """Aggregate totals per source, programme and `month` (yyyy/MM), for all days and for days with a span."""
    monthly_totals = daily_totals.groupBy(
        "source", "programme", trunc("session_date", "month").alias("month")
    ).agg(
        expr("sum(sessions) AS sessions"),
        expr("sum(contact_seconds) AS contact_seconds"),
        expr("sum(total_size) AS total_size"),
        expr("count(span_seconds) AS span_days"),
        expr("sum(span_seconds) AS span_seconds"),
        expr(
            "sum(total_size) FILTER (WHERE span_seconds IS NOT NULL) AS span_day_size"
        ),
    )
    return monthly_totals.withColumns(
        {"year": year("month"), "month": date_format("month", "yyyy/MM")}
    )


def compute_monthly_trend(monthly_totals: DataFrame) -> DataFrame:
    """Compute mean day length and mean daily class size per source and month."""
    day_count = F.sum("span_days")
    means = monthly_totals.groupBy("source", "month", "year").agg(
        day_count.alias("days"),
        seconds_to_hours(try_divide(F.sum("span_seconds"), day_count)).alias(
            "mean_hours"
        ),
        try_divide(F.sum("span_day_size"), day_count).alias("mean_size"),
    )
    return means.filter("days > 0")


def compute_programme_trend(monthly_totals: DataFrame) -> DataFrame:
    """Compute monthly means per programme: day length and size for the university, session length for the college."""
    mean_seconds = "if(source = 'uni', try_divide(span_seconds, span_days), try_divide(contact_seconds, sessions))"
    return monthly_totals.filter("source <> 'uni' OR span_days > 0").select(
        "source",
        "programme",
        "month",
        "year",
        seconds_to_hours(expr(mean_seconds)).alias("mean_hours"),
        try_divide("span_day_size", "span_days").alias("mean_size"),
    )


def get_top_programmes(monthly_totals: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top programmes per `top_list`: by contact time and size for the university, by span for the college."""
    totals = monthly_totals.groupBy("source", "programme").agg(
        expr("sum(contact_seconds) AS contact"),
        expr("sum(total_size) AS size"),
        expr("sum(span_seconds) AS span"),
    )
    scores = totals.selectExpr(
        "source",
        "programme",
        f"""stack(3,
            'uni_contact', contact, source = 'uni' AND contact > {hours_to_seconds(MIN_PROGRAMME_HOURS)},
            'uni_size', size, source = 'uni' AND size > 0,
            source, span, source <> 'uni' AND span <> 0
        ) AS (top_list, score, competes)""",
    )
    top_programmes = top_n_with_ties(
        scores.filter("competes"), "score", ["top_list"], top_n
    )
    return top_programmes.select("top_list", "source", "programme")


def compute_top_programme_trend(
    monthly_totals: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return `compute_programme_trend` rows for each top-N list. Reads `monthly_totals` four times, so `pin` it first."""
    top_trends = compute_programme_trend(monthly_totals).join(
        get_top_programmes(monthly_totals, top_n), ["source", "programme"]
    )
    return top_trends.select(
        "top_list", "programme", "month", "year", "mean_hours", "mean_size"
    )


def compute_yearly_trend(monthly_totals: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Sum (as in a stacked bar chart) and average the monthly means per year, overall and for the top programmes."""
    overall_trends = compute_monthly_trend(monthly_totals).withColumnRenamed(
        "source", "series"
    )
    top_trends = compute_top_programme_trend(monthly_totals, top_n).withColumnRenamed(
        "top_list", "series"
    )
    return (
        overall_trends.unionByName(top_trends, allowMissingColumns=True)
        .groupBy("series", "programme", "year")
        .agg(
            expr("count(*) AS months"),
            expr("sum(mean_hours) AS hours_sum"),
            expr("avg(mean_hours) AS hours_mean"),
            expr("sum(mean_size) AS size_sum"),
            expr("avg(mean_size) AS size_mean"),
        )
    )
