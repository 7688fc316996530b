"""Jobs that build an input directory from raw files that are not yet in Parquet.

They write `<table>.parquet` directories that all other queries and jobs can read, plus `quarantine/<table>`.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_substr

from slotstar.operators.numbering import number_rows
from slotstar.session import map_concurrently
from slotstar.sources import (
    csv_tables,
    deliveries,
    filesystem,
    inference,
    landing,
    tables,
)
from slotstar.sources.csv_tables import DEFAULT_DIALECTS, CsvDialect
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes
from slotstar.sources.inline import inline_table
from slotstar.sources.outputs import STAGING_DIR, OutputFolder

# Fallback export year for file names that do not contain one.
DEFAULT_EXPORT_YEAR = "delivered"

_SUMMARY_SCHEMA = (
    "table_name string, imported bigint, quarantined bigint, origin string"
)
_COLUMN_SCHEMA = "table_name string, column_name string, data_type string, position int, records bigint, missing bigint"

# Separators to try for an unknown file layout, ordered from least to most likely to appear in a column name.
_CANDIDATE_SEPARATORS = ("\t", ";", "|", ",")

# The input table stores the order date unparsed, in the supplier's format.
_RAW_WHOLESALE_EXPORT = replace(
    deliveries.WHOLESALE_EXPORT,
    parsers={
        name: parser
        for name, parser in deliveries.WHOLESALE_EXPORT.parsers.items()
        if name != "order_date"
    },
)

# Each table's file layout, and its landing areas in order of precedence.
_TABLE_SOURCES = {
    tables.UNI_ACTIVITIES: (
        deliveries.YEARLY_EXPORT,
        (tables.YEARLY_EXPORT_FILES, tables.EXPORT_FILES),
    ),
    tables.UNI_PROGRAMMES: (
        deliveries.PROGRAMME_WORKBOOK,
        (tables.PROGRAMME_FILES, tables.WORKBOOK_FILES),
    ),
    tables.COURSE_TEACHERS_EN: (deliveries.TEACHER_WORKBOOK, (tables.WORKBOOK_FILES,)),
    tables.COLLEGE_ACTIVITIES: (deliveries.COLLEGE_WORKBOOK, (tables.WORKBOOK_FILES,)),
    tables.WHOLESALE_LINES: (_RAW_WHOLESALE_EXPORT, (tables.EXPORT_FILES,)),
    tables.STORE_RETURNS: (deliveries.RETURNS_EXPORT, (tables.EXPORT_FILES,)),
}


def _prepare_output_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> OutputFolder:
    output = OutputFolder(spark, output_dir)
    if not filesystem.exists(spark, input_dir):
        raise ValueError(f"Path does not exist: {input_dir}")
    if filesystem.qualify_path(spark, output.root) == filesystem.qualify_path(
        spark, input_dir
    ):
        raise ValueError(
            "Import into another folder; importing in place would replace the tables that are there."
        )
    return output


def _conform_to_schema(df: DataFrame, table: tables.Table) -> DataFrame:
    """Select the columns in the table's schema, filling missing ones with null."""
    empty_df = inline_table(df.sparkSession, [], table.schema)
    return empty_df.unionByName(df, allowMissingColumns=True).select(*table.fields)


def _add_export_year_and_line_no(
    df: DataFrame, default_year: str, first_line_no: int = 1
) -> DataFrame:
    """Add the first academic year found in the file name, and number rows by year, file name and record number."""
    file_year = regexp_substr("file_name", lit("[0-9]{4}-[0-9]{4}"))
    with_year_df = df.withColumn("export_year", coalesce(file_year, lit(default_year)))
    numbered_df = number_rows(
        with_year_df,
        ["export_year", "file_name", "record_no"],
        "line_no",
        first_line_no,
    )
    return numbered_df.select("line_no", "export_year", *df.columns)


def yearly_exports_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = "",
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Combine yearly timetable exports into `uni_activities`, partitioned by export year, and return the table.

    The export year is the academic year in the file name. If `separator` is not set, a file is read as
    semicolon-delimited when its first non-empty line contains a semicolon, and as comma-delimited
    otherwise. If two files share a name, the one in the yearly landing area takes precedence.
    """
    output = _prepare_output_folder(spark, input_dir, output_dir)
    table = tables.UNI_ACTIVITIES
    layout, areas = _TABLE_SOURCES[table]
    layout = replace(layout, separators=(separator,)) if separator else layout
    parsed_df, rejected_df = landing.decode(
        landing.get_files_across_areas(spark, input_dir, areas, layout.kind),
        layout,
        sizes,
    )
    output.save(f"quarantine/{table.name}", rejected_df)
    return output.save(
        f"{table.name}.parquet",
        _add_export_year_and_line_no(parsed_df, DEFAULT_EXPORT_YEAR),
        partition_by=["export_year"],
    )


def delivered_tables_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_year: str = DEFAULT_EXPORT_YEAR,
    first_line_no: int = 1,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Build a complete input directory from landed exports and workbooks, and return row counts per table.

    A table with no source files is copied from `input_dir` if it exists there. Timetable exports are
    read as in `yearly_exports_import`, using `export_year` when the file name has no year. To append
    their rows to an existing timetable, set `first_line_no` above its highest line number.
    """
    output = _prepare_output_folder(spark, input_dir, output_dir)

    def import_table(
        table: tables.Table, files: DataFrame, layout: landing.Layout
    ) -> tuple:
        parsed_df, rejected_df = landing.decode(files, layout, sizes)
        parsed_df = parsed_df.withColumnRenamed("order_date", "order_date_day")
        if table == tables.UNI_ACTIVITIES:
            parsed_df = _add_export_year_and_line_no(
                parsed_df, export_year, first_line_no
            )
        elif table == tables.COLLEGE_ACTIVITIES:
            parsed_df = number_rows(
                parsed_df, ["file_name", "row_no"], "line_no", first_line_no
            )
        output_dfs = {
            f"{table.name}.parquet": _conform_to_schema(parsed_df, table),
            f"quarantine/{table.name}": rejected_df,
        }
        return (
            table.name,
            *(saved_df.count() for saved_df in output.save_all(output_dfs).values()),
            "delivered",
        )

    def import_or_copy_table(table: tables.Table) -> tuple | None:
        if table in _TABLE_SOURCES:
            layout, areas = _TABLE_SOURCES[table]
            if not (
                files := landing.get_files_across_areas(
                    spark, input_dir, areas, layout.kind
                )
            ).isEmpty():
                return import_table(table, files, layout)
        if not filesystem.exists(spark, table.path(input_dir)):
            return None
        table.check(spark, input_dir)
        return (
            table.name,
            output.save(f"{table.name}.parquet", table.read(spark, input_dir)).count(),
            0,
            "carried over",
        )

    summary_rows = map_concurrently(spark, import_or_copy_table, tables.DATA_TABLES)
    return inline_table(spark, filter(None, summary_rows), _SUMMARY_SCHEMA)


def _discover_csv_files(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return files and their distinct kinds from the `csv_files` landing area, or `<input_dir>/<kind>/` if absent."""
    if landing.landing_area_exists(spark, input_dir, tables.CSV_FILES):
        files = landing.read_landing_area(spark, input_dir, tables.CSV_FILES)
    else:
        files = landing.list_files(spark, input_dir).filter("kind <> file_name")
    return files, sorted(
        kind for (kind,) in files.select("kind").dropna().distinct().collect()
    )


def csv_tables_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = "",
    encoding: str = "",
    line_breaks: bool = False,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Import the CSV files under each `<input_dir>/<table>/` into that table and return all written rows.

    Files can also come from the `csv_files` landing area. The order lines, Dutch course teachers and
    births tables are always written; other tables are written only if they have files. `separator` and
    `encoding` override the supplier defaults. In the result, `table_name` identifies each row's table,
    and columns belonging to other tables are null.
    """
    output = _prepare_output_folder(spark, input_dir, output_dir)
    files, kinds = _discover_csv_files(spark, input_dir)

    def import_table(table: tables.Table) -> DataFrame:
        default = DEFAULT_DIALECTS.get(table, CsvDialect())
        dialect = CsvDialect(
            (separator,) if separator else default.separators,
            encoding or default.encoding,
            line_breaks,
        )
        saved_df = output.save(
            f"{table.name}.parquet",
            csv_tables.read_table(files, table, output, dialect, sizes),
        )
        return saved_df.select(lit(table.name).alias("table_name"), "*")

    target_tables = dict.fromkeys(
        [
            *DEFAULT_DIALECTS,
            *(table for table in tables.DATA_TABLES if table.name in kinds),
        ]
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map_concurrently(spark, import_table, target_tables),
    )


def inferred_tables_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = "",
    encoding: str = "",
    line_breaks: bool = True,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Import each kind of CSV file into a table with an inferred schema and return the column metadata.

    Files are discovered as in `csv_tables_import`, but `kind` can be any name starting with a letter or
    digit. Files of the same kind are unioned by column name, with the separator detected per file. No
    table is written for a kind with no well-formed records. Because table names come from the input
    files, existing tables are never overwritten.
    """
    output = _prepare_output_folder(spark, input_dir, output_dir)
    files, kinds = _discover_csv_files(spark, input_dir)
    kinds = [kind for kind in kinds if kind[:1].isalnum() and "/" not in kind]
    for name in (
        name
        for kind in kinds
        for name in (f"{kind}.parquet", f"quarantine/{kind}", f"{STAGING_DIR}/{kind}")
    ):
        if filesystem.exists(spark, output.path(name)):
            raise ValueError(
                f"{output.path(name)} already exists; import into a new folder."
            )
    default_dialects = {
        table.name: dialect for table, dialect in DEFAULT_DIALECTS.items()
    }

    def import_table(kind: str) -> list[tuple]:
        separators = (separator,) if separator else _CANDIDATE_SEPARATORS
        dialect = CsvDialect(
            separators,
            encoding or default_dialects.get(kind, CsvDialect()).encoding,
            line_breaks,
        )
        inferred_columns = inference.infer_columns(
            files, kind, dialect, sizes
        ).collect()
        columns = sorted(
            inferred_columns, key=lambda column: (column.position, column.column_name)
        )
        column_types = {column.column_name: column.data_type for column in columns}
        # The quarantine table must be written even if no columns were inferred.
        typed_df = inference.read_with_types(
            files, kind, column_types or {"nothing": "string"}, output, dialect, sizes
        )
        if column_types:
            output.save(f"{kind}.parquet", typed_df)
        return [(kind, *column) for column in columns]

    schemas = map_concurrently(spark, import_table, kinds)
    return inline_table(
        spark, (column for columns in schemas for column in columns), _COLUMN_SCHEMA
    )
