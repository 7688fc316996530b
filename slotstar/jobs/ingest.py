"""Jobs that ingest landed text files and workbooks into tables and quarantine unparseable input."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from slotstar.session import map_concurrently
from slotstar.sources import deliveries, filesystem, landing
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes
from slotstar.sources.outputs import OutputFolder

_TIMETABLE_LAYOUTS = (
    deliveries.ACTIVITY_EXPORT,
    deliveries.TEACHER_WORKBOOK,
    deliveries.COLLEGE_WORKBOOK,
)


def _read(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    layout: landing.Layout,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    parsed_df, rejected_df = landing.decode(
        landing.get_files_for_layout(spark, input_dir, layout), layout, sizes
    )
    OutputFolder(spark, output_dir).save(f"quarantine/{layout.kind}", rejected_df)
    return parsed_df


def read_activity_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Read landed timetable exports, writing malformed records to `quarantine/activities`."""
    return _read(spark, input_dir, output_dir, deliveries.ACTIVITY_EXPORT, sizes)


def read_wholesale_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Read landed sales files as typed records, writing malformed records to `quarantine/wholesale`."""
    return _read(spark, input_dir, output_dir, deliveries.WHOLESALE_EXPORT, sizes)


def read_returns_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """The typed records of the delivered returns lists; malformed ones go to `quarantine/returns`."""
    return _read(spark, input_dir, output_dir, deliveries.RETURNS_EXPORT, sizes)


def read_teacher_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The rows of the course-teacher workbooks; unreadable files are listed in `quarantine/teachers`."""
    return _read(spark, input_dir, output_dir, deliveries.TEACHER_WORKBOOK)


def read_college_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the college workbooks, listing unreadable files in `quarantine/college`."""
    return _read(spark, input_dir, output_dir, deliveries.COLLEGE_WORKBOOK)


def _append_new_files(
    output: OutputFolder, files: DataFrame, layout: landing.Layout, sizes: ReadSizes
) -> None:
    """Load files that are not part of any committed load into the table's next `load_no` partition.

    A load is complete once its file manifest under `ledger/` is committed. A retry after an interruption
    reuses the same load number, overwriting any partial output.
    """
    spark = output.spark
    manifest_dir = f"ledger/{layout.kind}"
    manifest_paths = (
        output.path(f"{manifest_dir}/{name}")
        for name in filesystem.list_subfolders(spark, output.path(manifest_dir))
    )
    committed_paths = [
        path for path in manifest_paths if filesystem.is_committed(spark, path)
    ]
    partition = f"load_no={len(committed_paths) + 1}"

    # Identify new files by name first, so only that small list is joined to the file contents.
    file_names = files.select("file_name")
    if committed_paths:
        file_names = file_names.join(
            spark.read.schema(file_names.schema).parquet(*committed_paths),
            "file_name",
            "anti",
        )
    file_names = output.save(f"{manifest_dir}/{partition}", file_names)
    parsed_df, rejected_df = landing.decode(
        files.join(file_names, "file_name", "semi") if committed_paths else files,
        layout,
        sizes,
    )
    output.save_all(
        {
            f"{layout.kind}/{partition}": parsed_df,
            f"quarantine/{layout.kind}/{partition}": rejected_df,
        }
    )
    filesystem.commit(spark, output.path(f"{manifest_dir}/{partition}"))


def timetable_sources_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Incrementally load new timetable files into the `activities`, `teachers` and `college` tables.

    Files are tracked by name and loaded only once. Returns the stored row count for each landed file.
    """
    output = OutputFolder(spark, output_dir)

    def load_source(layout: landing.Layout) -> DataFrame:
        files = landing.get_files_for_layout(spark, input_dir, layout)
        _append_new_files(output, files, layout, sizes)
        loaded_df = output.read(layout.kind, "file_name string")
        row_counts = loaded_df.groupBy("file_name").agg(count("*").alias("rows_loaded"))
        return (
            files.join(row_counts, "file_name", "left")
            .select("kind", "file_name", "rows_loaded")
            .fillna(0)
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, load_source, _TIMETABLE_LAYOUTS)
    )
