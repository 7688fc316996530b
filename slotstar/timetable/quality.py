"""Data quality checks on the raw timetable: profiling, dropped line auditing and lookup reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from slotstar.functions.numeric import percentage
from slotstar.operators.numbering import number_rows_by_group
from slotstar.operators.profile import value_counts
from slotstar.session import shuffle_width
from slotstar.timetable.activities import has_course_code
from slotstar.timetable.cohorts import SESSION_KEY, programme_names, with_cohort

KEPT = "kept"
_OUTCOMES = ("no_course_code", "no_cohort", "no_date", KEPT)

# A block covers 64 consecutive line numbers, so a bigint bitmask has one bit per line.
_LINE_BLOCK_EXPR = "shiftright(line_no, 6)"
_LINE_BIT_EXPR = "shiftleft(1L, int(line_no & 63))"

# Caps the number of outcomes a task holds in memory, even if each block contains only one line.
_LINES_PER_TASK = 2_000_000

# Sketches of 2^14 hashes are exact up to that many values, and have a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def _classify_lines(parsed: DataFrame) -> DataFrame:
    """Return the `outcome` of each line that is kept as a cohort session or is invalid; duplicates are omitted."""
    outcome = (
        when(~has_course_code(), "no_course_code")
        .when(isnull("cohort"), "no_cohort")
        .when(isnull("session_date"), "no_date")
        .otherwise(KEPT)
    )
    # Deduplicate valid lines by session key; invalid lines also group by line number so each keeps its row.
    invalid_line_no = when(col("outcome") != KEPT, col("line_no"))
    grouped = (
        with_cohort(parsed)
        .withColumn("outcome", outcome)
        .groupBy("outcome", *SESSION_KEY, invalid_line_no)
    )
    return grouped.agg(F.min("line_no").alias("line_no")).select("line_no", "outcome")


def get_dropped_lines(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the raw lines that do not become a cohort session, unchanged, with the drop reason in `outcome`.

    Outcomes are joined back as bitmasks per block of line numbers, so a heavily duplicated session does
    not become a hot key. The masks fit in a hash table, so a shuffle hash join avoids sorting the wide
    raw lines. Adjacent lines also stay in the same partition, which improves shuffle and output compression.
    """
    num_partitions = max(
        shuffle_width(lines.sparkSession), lines.count() // _LINES_PER_TASK + 1
    )

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.withColumn("_block", expr(_LINE_BLOCK_EXPR)).repartition(
            num_partitions, "_block"
        )

    bitmask_aggs = [
        expr(f"bit_or(if(outcome = '{name}', {_LINE_BIT_EXPR}, 0)) AS _{name}")
        for name in _OUTCOMES
    ]
    block_bitmasks = (
        repartition_by_block(_classify_lines(parsed))
        .groupBy("_block")
        .agg(*bitmask_aggs)
    )
    joined = repartition_by_block(lines).join(
        block_bitmasks.hint("shuffle_hash"), "_block", "left"
    )
    outcome_clauses = " ".join(
        f"WHEN (_{name} & {_LINE_BIT_EXPR}) <> 0 THEN '{name}'" for name in _OUTCOMES
    )
    classified = joined.select(
        *lines.columns, expr(f"CASE {outcome_clauses} ELSE 'duplicate' END AS outcome")
    )
    return classified.filter(classified["outcome"] != KEPT)


def summarize_outcomes(lines: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    """Return each outcome's line count and percentage per export. The kept count is the total minus dropped lines."""
    totals = lines.groupBy("export_year").agg(count("*").alias("total"))
    dropped_counts = dropped_lines.groupBy("export_year", "outcome").agg(
        count("*").alias("lines")
    )
    signed_counts = totals.union(dropped_counts.selectExpr("export_year", "-lines"))
    kept_counts = signed_counts.groupBy("export_year").agg(lit(KEPT), F.sum("total"))
    outcome_counts = (
        dropped_counts.union(kept_counts)
        .filter("lines > 0")
        .join(totals, "export_year")
    )
    return outcome_counts.withColumn("percentage", percentage("lines", "total")).drop(
        "total"
    )


def reconcile_programmes(activities: DataFrame, programmes: DataFrame) -> DataFrame:
    """Classify each programme as `matched`, `unlisted` (timetable only) or `unused` (lookup only)."""
    activity_counts = activities.groupBy("programme").agg(
        count("*").alias("activities")
    )
    by_programme = activity_counts.unionByName(
        programme_names(programmes), allowMissingColumns=True
    ).groupBy("programme")
    merged = by_programme.agg(
        *(
            F.max(name).alias(name)
            for name in ("programme_name", "activities", "lookup_rows")
        )
    )
    status = (
        when(isnull("lookup_rows"), "unlisted")
        .when(isnull("activities"), "unused")
        .otherwise("matched")
    )
    return merged.select(
        "programme",
        "programme_name",
        status.alias("status"),
        "activities",
        "lookup_rows",
    ).fillna(0)


def get_category_levels(masked_lines: DataFrame, college_sheet: DataFrame) -> DataFrame:
    """Return value counts for the categorical columns of both timetables, numbering values in sort order."""
    uni_counts = value_counts(masked_lines, ["activity_type", "programme", "room"])
    college_counts = value_counts(
        college_sheet.withColumnRenamed("activity", "college_activity"),
        ["college_activity"],
    )
    levels = number_rows_by_group(
        uni_counts.unionByName(college_counts).filter("value IS NOT NULL"),
        ["field"],
        ["value"],
        "level_no",
    )
    return levels.select("field", "value", "level_no", "row_count")


def _estimate_distinct(*columns: str) -> Column:
    """Return an approximate distinct count aggregate over `columns`, ignoring rows where any of them is null.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return theta_sketch_estimate(
        theta_sketch_agg(when(all_not_null, xxhash64(*columns)), _SKETCH_BITS)
    )


def estimate_yearly_distinct_counts(parsed: DataFrame) -> DataFrame:
    """Estimate distinct programmes, rooms, activity names and bookings per year; only sketches are shuffled."""
    by_year = parsed.filter("year IS NOT NULL").groupBy("year")
    return by_year.agg(
        count("*").alias("lines"),
        _estimate_distinct("programme").alias("programmes"),
        _estimate_distinct("room").alias("rooms"),
        _estimate_distinct("activity_name").alias("activity_names"),
        _estimate_distinct("room", "start_ts", "end_ts").alias("bookings"),
    )
