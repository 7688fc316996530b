"""Queries for timetable cleaning and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from slotstar.operators.components import connected_components
from slotstar.operators.numbering import top_n_per_group
from slotstar.plans import inputs
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes
from slotstar.sources.delimited import audit_files
from slotstar.sources.deliveries import TEXT_EXPORTS
from slotstar.sources.landing import read_landing_area
from slotstar.sources.tables import (
    COLLEGE_ACTIVITIES,
    EXPORT_FILES,
    UNI_ACTIVITIES,
    UNI_PROGRAMMES,
)
from slotstar.timetable import activities, cohorts, dimensions, quality

_TIMES = ("session_date", "year", "start_ts", "end_ts", "hours")
_TYPED_COLUMNS = ("activity_type", "programme", *_TIMES, "group_size", "room")


def export_file_audit(
    spark: SparkSession, input_dir: str, sizes: ReadSizes = DEFAULT_SIZES
) -> DataFrame:
    """Count accepted and rejected records per delivered text file and identify duplicate files."""
    return audit_files(
        read_landing_area(spark, input_dir, EXPORT_FILES), TEXT_EXPORTS, sizes
    )


def activity_export_preview(
    spark: SparkSession, input_dir: str, lines: int = 6
) -> DataFrame:
    """Return the first raw lines of each yearly export."""
    preview = top_n_per_group(
        UNI_ACTIVITIES.read(spark, input_dir),
        ["export_year"],
        "line_no",
        lines,
        "preview_no",
    )
    return preview.select(
        "export_year", "preview_no", "line_no", *activities.EXPORT_FIELDS
    )


def parsed_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all export lines with placeholders masked and the date, times, size and programme parsed."""
    text_columns = ("activity_name", "description", "hostkey_1", "hostkey_2")
    return inputs.uni_parsed(spark, input_dir).select(
        "line_no", "export_year", *text_columns, *_TYPED_COLUMNS
    )


def course_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per distinct activity and course code extracted from its host keys."""
    deduplicated = inputs.uni_course_activities(spark, input_dir)
    return deduplicated.select(
        "line_no", "code_no", "course", "activity_name", "description", *_TYPED_COLUMNS
    )


def course_code_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group course codes into connected components, linking codes that are timetabled together."""
    edges = activities.course_code_edges(
        activities.mask_placeholders(UNI_ACTIVITIES.read(spark, input_dir))
    )
    return connected_components(edges).toDF("course", "group_course", "group_courses")


def activity_cohort_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the level and study year from each distinct activity name."""
    named = activities.mask_placeholders(UNI_ACTIVITIES.read(spark, input_dir)).filter(
        "activity_name IS NOT NULL"
    )
    name_counts = named.groupBy("activity_name").agg(count("*").alias("lines"))
    return cohorts.with_cohort(name_counts).select(
        "activity_name", "level", "cohort", "lines"
    )


def cohort_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the cleaned university session table, with one row per programme, cohort and start time."""
    return cohorts.session_table(
        inputs.uni_parsed(spark, input_dir), UNI_PROGRAMMES.read(spark, input_dir)
    )


def programme_lookup_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile programmes against the lookup sheet, reporting missing, unused and matched entries."""
    programmes = UNI_PROGRAMMES.read(spark, input_dir)
    return quality.reconcile_programmes(
        inputs.uni_course_activities(spark, input_dir), programmes
    )


def timetable_category_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sorted values and frequencies of each categorical timetable column."""
    masked = activities.mask_placeholders(UNI_ACTIVITIES.read(spark, input_dir))
    return quality.get_category_levels(
        masked, COLLEGE_ACTIVITIES.read(spark, input_dir)
    )


def approx_timetable_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate distinct counts of programmes, rooms, activity names and bookings per year."""
    return quality.estimate_yearly_distinct_counts(inputs.uni_parsed(spark, input_dir))


def activity_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the dimension of distinct course time slots, with consecutive surrogate keys."""
    return dimensions.activity_dimension(inputs.uni_parsed(spark, input_dir))
