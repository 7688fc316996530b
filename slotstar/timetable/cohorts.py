"""Assign university activities to cohorts and build the deduplicated session table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct
from pyspark.sql.types import StructType

from slotstar.functions.evaluation import evaluate_once
from slotstar.functions.text import extract_first_digit_sequence
from slotstar.operators.dedup import keep_first
from slotstar.operators.joins import null_safe_join
from slotstar.timetable.activities import has_course_code, with_year_and_duration

# A cohort has one session per start time; parallel groups and additional rooms count as the same session.
SESSION_KEY = ("programme", "cohort", "start_ts")
COHORT_DAY_KEY = ("session_date", "programme", "cohort")

# Output schema of the session table.
SESSION_SCHEMA = """line_no bigint, programme string, programme_name string, level string, cohort string, course string,
    activity_type string, session_date date, year int, start_ts timestamp_ntz, end_ts timestamp_ntz, hours double,
    group_size bigint, room string"""

# Activity name tokens for each bachelor's year and its four modules. The highest year takes precedence.
BACHELOR_TOKENS = {
    "b4": (
        "B4",
        "MOD13",
        "MOD14",
        "MOD15",
        "MOD16",
        "MOD013",
        "MOD014",
        "MOD015",
        "MOD016",
    ),
    "b3": ("B3", "MOD9", "MOD10", "MOD11", "MOD12", "MOD09", "MOD011", "MOD012"),
    "b2": ("B2", "MOD5", "MOD6", "MOD7", "MOD8", "MOD05", "MOD06", "MOD07", "MOD08"),
    "b1": ("B1", "MOD1", "MOD2", "MOD3", "MOD4", "MOD01", "MOD02", "MOD03", "MOD04"),
}

# Matches a candidate token and its leading space. Tokens must have a space on both sides.
_CANDIDATE_TOKEN = "(?s) [MmBb](?:[Oo][Dd][0-9]+|.?)(?= )"


def with_cohort(activities: DataFrame) -> DataFrame:
    """Add `level` and `cohort`, derived from the tokens in `activity_name`.

    An uppercase M, alone or followed by one character, sets the level to `Master`. The cohort is then
    `m2` if the token M2 is present and `m1` otherwise; a `Bachelor` cohort is the year its token maps to.
    The cohort is null if the token M3 is present or no token matches.

    Candidate tokens are extracted in one scan of the name, so later checks only read a few bytes.
    """

    def contains_any_sql(*tokens: str) -> str:
        return " OR ".join(f"contains(_capitals, ' {token} ')" for token in tokens)

    candidate_tokens = expr(
        f"concat(array_join(regexp_extract_all(activity_name, '{_CANDIDATE_TOKEN}', 0), ''), ' ')"
    )
    with_level = activities.withColumn("_tokens", candidate_tokens).selectExpr(
        "*",
        "translate(_tokens, 'bdmo', 'BDMO') AS _capitals",
        "if(_tokens RLIKE '(?s) M.? ', 'Master', 'Bachelor') AS level",
    )
    bachelor_clauses = " ".join(
        f"WHEN {contains_any_sql(*tokens)} THEN '{year}'"
        for year, tokens in BACHELOR_TOKENS.items()
    )
    cohort_sql = f"""CASE
        WHEN {contains_any_sql("M3")} THEN NULL
        WHEN level = 'Master' THEN if({contains_any_sql("M2")}, 'm2', 'm1')
        {bachelor_clauses}
    END"""
    return with_level.withColumn("cohort", evaluate_once(expr(cohort_sql))).drop(
        "_tokens", "_capitals"
    )


def cohort_sessions(parsed: DataFrame, *also_by: str) -> DataFrame:
    """Deduplicate lines with a course code, cohort and date by session key, keeping the first line and its first code."""
    valid_lines = with_cohort(parsed.filter(has_course_code())).filter(
        "cohort IS NOT NULL AND session_date IS NOT NULL"
    )
    with_course = valid_lines.withColumn(
        "course", extract_first_digit_sequence("hostkey_1", "hostkey_2")
    )
    value_cols = (
        "line_no",
        "level",
        "course",
        "activity_type",
        "session_date",
        "end_ts",
        "group_size",
        "room",
    )
    key_cols = [*SESSION_KEY, *also_by]
    return with_year_and_duration(
        keep_first(
            with_course.select(*dict.fromkeys([*key_cols, *value_cols])),
            key_cols,
            "line_no",
        )
    )


def programme_names(programmes: DataFrame) -> DataFrame:
    """Return each programme's first name in sort order, without the level prefix, and its lookup row count."""
    return programmes.groupBy(col("abbreviation").alias("programme")).agg(
        expr("substr(min(full_name), 3) AS programme_name"),
        expr("count(*) AS lookup_rows"),
    )


def with_programme_names(df: DataFrame, programmes: DataFrame) -> DataFrame:
    """Add `programme_name` from the lookup table without adding or removing rows."""
    return null_safe_join(
        df, programme_names(programmes).drop("lookup_rows"), ["programme"]
    )


def session_table(parsed: DataFrame, programmes: DataFrame, *also_by: str) -> DataFrame:
    """Build cohort sessions with the output schema, plus any `also_by` columns."""
    enriched = with_programme_names(cohort_sessions(parsed, *also_by), programmes)
    return enriched.select(*StructType.fromDDL(SESSION_SCHEMA).names, *also_by)


def detect_session_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming sessions that are new (`is_new`), have a lower line number, or update the existing line."""
    existing_records = existing.select(
        *SESSION_KEY, struct(*incoming.columns).alias("_held")
    )
    joined = null_safe_join(incoming, existing_records, SESSION_KEY).withColumn(
        "is_new", isnull("_held")
    )
    is_update = (col("line_no") <= col("_held.line_no")) & (
        struct(*incoming.columns) != col("_held")
    )
    return joined.filter(joined["is_new"] | is_update).drop("_held")
