"""Gaps and overlaps between the `start_ts` to `end_ts` intervals within a day.

Each window partition contains one day's distinct timestamps, so it has at most 86,401 rows regardless
of the number of intervals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    greatest,
    lead,
    lit,
    max_by,
)

from slotstar.functions.temporal import seconds_between


def _gap_seconds(end_col: str, next_start_col: str) -> Column:
    """Return the gap in seconds, or 0 if the intervals overlap or either timestamp is null."""
    return greatest(seconds_between(col(end_col), col(next_start_col)), lit(0))


def with_breaks(intervals: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Add `next_start` and `break_seconds`, the gap from each interval's own end to the next start.

    Start times must be unique within a day. Null start times sort last.
    """
    next_start = lead("start_ts").over(
        Window.partitionBy(*day_keys).orderBy(asc_nulls_last("start_ts"))
    )
    return intervals.withColumn("next_start", next_start).withColumn(
        "break_seconds", _gap_seconds("end_ts", "next_start")
    )


def daily_breaks(
    intervals: DataFrame, day_keys: Sequence[str], tie_break_col: str, min_long_gap: int
) -> DataFrame:
    """Compute daily `break_seconds` and `long_breaks`, the number of gaps of at least `min_long_gap` seconds.

    Intervals are ordered by start time, then `tie_break_col`. Any number may share a start time, in
    which case all but the last have that same time as their next start. Each start time is therefore
    pre-aggregated to one row, and only its last interval is compared with the following start time.
    """
    tied_gap = _gap_seconds("end_ts", "start_ts")
    starts = intervals.groupBy(*day_keys, "start_ts").agg(
        F.sum(tied_gap).alias("tied_seconds"),
        count_if(tied_gap >= min_long_gap).alias("tied_long"),
        max_by("end_ts", tie_break_col).alias("end_ts"),
    )
    last_gap = col("break_seconds")
    seconds = F.sum("tied_seconds") - F.sum(tied_gap) + F.sum(last_gap)
    long_breaks = (
        F.sum("tied_long")
        - count_if(tied_gap >= min_long_gap)
        + count_if(last_gap >= min_long_gap)
    )
    return (
        with_breaks(starts, day_keys)
        .groupBy(*day_keys)
        .agg(seconds.alias("break_seconds"), long_breaks.alias("long_breaks"))
    )


def daily_coverage(intervals: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Compute daily coverage with a sweep line. Intervals are end-exclusive and must have positive duration.

    Returns the interval count (`intervals`), total duration (`booked_seconds`), time covered by at least
    one interval (`covered_seconds`) and maximum concurrency (`peak`).
    """
    endpoints = intervals.selectExpr(
        *day_keys, "stack(2, start_ts, 1, end_ts, -1) AS (instant, step)"
    )
    deltas = endpoints.groupBy(*day_keys, "instant").agg(
        expr("sum(step) AS step"), expr("count_if(step > 0) AS opened")
    )
    window = Window.partitionBy(*day_keys).orderBy("instant")
    segments = deltas.withColumns(
        {
            "running": F.sum("step").over(window),
            "length": seconds_between(col("instant"), lead("instant").over(window)),
        }
    )
    return segments.groupBy(*day_keys).agg(
        expr("sum(opened) AS intervals"),
        expr("sum(length * running) AS booked_seconds"),
        expr("sum(length) FILTER (WHERE running > 0) AS covered_seconds"),
        expr("max(running) AS peak"),
    )
