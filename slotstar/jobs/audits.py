"""Jobs that audit the records rejected while cleaning the university timetable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from slotstar.plans import inputs
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import UNI_ACTIVITIES, validate_inputs
from slotstar.timetable import activities, quality


def save_by_code_validity(
    output: OutputFolder, course_activities: DataFrame
) -> DataFrame:
    """Write `course_activities` in one pass, partitioned into `status=valid` and `status=quarantine`."""
    status = when(activities.is_valid_code(), "valid").otherwise("quarantine")
    return output.save(
        "course_activities",
        course_activities.withColumn("status", status),
        partition_by=["status"],
    )


def course_code_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write activities partitioned by course code validity and return the counts per code."""
    validate_inputs(spark, input_dir, UNI_ACTIVITIES)
    saved_df = save_by_code_validity(
        OutputFolder(spark, output_dir), inputs.uni_course_activities(spark, input_dir)
    )
    return activities.code_summary(saved_df)


def activity_reject_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each export's rows by outcome and write rejected rows to `quarantine` with the rejection reason."""
    validate_inputs(spark, input_dir, UNI_ACTIVITIES)
    raw_df = UNI_ACTIVITIES.read(spark, input_dir)
    rejected_df = quality.get_dropped_lines(raw_df, inputs.uni_parsed(spark, input_dir))
    return quality.summarize_outcomes(
        raw_df, OutputFolder(spark, output_dir).save("quarantine", rejected_df)
    )
