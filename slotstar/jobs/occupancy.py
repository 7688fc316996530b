"""Job that exports the yearly room and building occupancy reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from slotstar.functions.temporal import sum_hours
from slotstar.plans import inputs
from slotstar.session import pin
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import UNI_ACTIVITIES, validate_inputs
from slotstar.timetable import rooms


def _compute_control_totals(report_name: str, report: DataFrame) -> DataFrame:
    """Return a report's yearly row count and total hours, or total bookings if it has no `hours` column."""
    total = (
        sum_hours(report["hours"])
        if "hours" in report.columns
        else F.sum("bookings").cast("double")
    )
    yearly_totals = report.groupBy("year").agg(
        count("*").alias("row_count"), total.alias("total")
    )
    return yearly_totals.select(lit(report_name).alias("report"), "*")


def occupancy_report_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the `rooms`, `buildings` and `activity_mix` reports as Parquet or CSV, partitioned by year.

    Returns control totals computed from the written files.
    """
    validate_inputs(spark, input_dir, UNI_ACTIVITIES)
    output = OutputFolder(spark, output_dir, file_format)
    bookings_by_type = pin(
        rooms.deduplicate_bookings(inputs.uni_parsed(spark, input_dir), "activity_type")
    )
    reports = {
        "rooms": rooms.compute_yearly_occupancy(
            bookings_by_type.drop("activity_type").distinct()
        ),
        "activity_mix": rooms.activity_mix(bookings_by_type),
    }
    saved = output.save_all(reports, partition_by=["year"])
    saved["buildings"] = output.save(
        "buildings",
        rooms.aggregate_building_hours(saved["rooms"]),
        partition_by=["year"],
    )
    return reduce(
        DataFrame.union,
        (_compute_control_totals(name, report) for name, report in saved.items()),
    )
