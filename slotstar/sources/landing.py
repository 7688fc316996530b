"""Raw landing files, represented as rows of `file_name`, `kind`, and either `file_bytes` or `path` and `size_bytes`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, substr, substring_index

from slotstar.session import pin, shuffle_width
from slotstar.sources import delimited, filesystem, task_files, workbooks
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes
from slotstar.sources.inline import inline_table
from slotstar.sources.tables import EXPORT_FILES, WORKBOOK_FILES, Table

Layout = delimited.DelimitedFormat | workbooks.SheetFormat

_LANDED_FILE_SCHEMA = (
    "file_name string, kind string, file_bytes binary, path string, size_bytes bigint"
)


def _require_path(spark: SparkSession, folder: str) -> None:
    if not filesystem.exists(spark, folder):
        raise ValueError(f"Path does not exist: {folder}")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under `<folder>/<kind>/`, with `file_name` relative to `folder`.

    Executors list the folders breadth-first, so the listing is never collected to the driver.
    """
    _require_path(spark, folder)
    root = filesystem.qualify_path(spark, folder)
    folders_df = inline_table(spark, [(root,)], "path string")
    folder_count = 1
    listings = []
    while folder_count:
        repartitioned_df = folders_df.repartition(
            min(folder_count, shuffle_width(spark))
        )
        listings.append(
            pin(
                repartitioned_df.mapInArrow(
                    task_files.list_folders, "path string, size_bytes bigint"
                )
            )
        )
        folders_df = listings[-1].filter("size_bytes IS NULL")
        folder_count = folders_df.count()

    rel_path = substr("path", length(lit(root)) + 2)
    columns = {
        "file_name": rel_path,
        "kind": substring_index(rel_path, "/", 1),
        "file_bytes": lit(None).cast("binary"),
    }
    return (
        reduce(DataFrame.union, listings)
        .filter("size_bytes IS NOT NULL")
        .withColumns(columns)
    )


def landing_area_exists(spark: SparkSession, input_dir: str, area: Table) -> bool:
    return any(
        filesystem.exists(spark, path)
        for path in (area.path(input_dir), f"{input_dir}/{area.name}")
    )


def read_landing_area(spark: SparkSession, input_dir: str, area: Table) -> DataFrame:
    """Read a landing area from its Parquet table, falling back to listing the folder of the same name."""
    if filesystem.exists(spark, area.path(input_dir)):
        area.check(spark, input_dir)
        return area.read(spark, input_dir).selectExpr(
            "*", "string(NULL) AS path", "bigint(NULL) AS size_bytes"
        )
    return list_files(spark, f"{input_dir}/{area.name}")


def get_files_for_layout(
    spark: SparkSession, input_dir: str, layout: Layout
) -> DataFrame:
    """Return the files of the layout's kind from the default landing area for delimited files or workbooks."""
    area = (
        EXPORT_FILES
        if isinstance(layout, delimited.DelimitedFormat)
        else WORKBOOK_FILES
    )
    return read_landing_area(spark, input_dir, area).filter(col("kind") == layout.kind)


def get_files_across_areas(
    spark: SparkSession, input_dir: str, areas: Sequence[Table], kind: str
) -> DataFrame:
    """Union the files of one kind from the `areas` that exist. Earlier areas take precedence for duplicate names."""
    _require_path(spark, input_dir)
    files_df = inline_table(spark, [], _LANDED_FILE_SCHEMA)
    for area in areas:
        if landing_area_exists(spark, input_dir, area):
            area_df = read_landing_area(spark, input_dir, area).filter(
                col("kind") == kind
            )
            files_df = files_df.unionByName(
                area_df.join(files_df.select("file_name"), "file_name", "anti")
            )
    return files_df


def decode(
    files_df: DataFrame, layout: Layout, sizes: ReadSizes = DEFAULT_SIZES
) -> tuple[DataFrame, DataFrame]:
    """Parse the files and return their typed rows, plus the rejected records or unreadable files to quarantine."""
    if isinstance(layout, delimited.DelimitedFormat):
        records_df = delimited.parse_records(files_df, layout, sizes)
        return delimited.accepted(records_df), delimited.get_rejected_records(
            records_df
        )
    sheets_df = workbooks.parse_sheets(files_df, layout)
    return workbooks.accepted(sheets_df), workbooks.get_unreadable_files(sheets_df)
