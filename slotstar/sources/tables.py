"""The raw input tables and their declared schemas.

An input folder holds each table as `<name>.parquet`, either one file or a folder of files.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Table:
    """An input table, defined by its name and DDL schema."""

    name: str
    schema: str

    @cached_property
    def fields(self) -> dict[str, str]:
        """Mapping of column name to data type."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    def path(self, input_dir: str) -> str:
        return f"{input_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the table with its declared schema, ignoring any extra columns."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(input_dir))
            .select(*self.fields)
        )

    def check(self, spark: SparkSession, input_dir: str) -> None:
        """Validate the stored schema, raising `SchemaMismatchError` early so missing columns are not read as nulls."""
        actual_types = dict(spark.read.parquet(self.path(input_dir)).dtypes)
        mismatches = [
            f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
            for name, data_type in self.fields.items()
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{self.path(input_dir)}: {'; '.join(mismatches)}"
            )


def validate_inputs(spark: SparkSession, input_dir: str, *tables: Table) -> None:
    """Check a job's inputs against their declared schemas before anything is written."""
    for table in tables:
        table.check(spark, input_dir)


UNI_ACTIVITIES = Table(
    "uni_activities",
    """line_no bigint, export_year string, activity_name string, description string, hostkey_1 string,
    hostkey_2 string, activity_type string, activity_date string, time_from string, time_to string,
    group_size string, room string""",
)
UNI_PROGRAMMES = Table("uni_programmes", "abbreviation string, full_name string")
COURSE_TEACHERS_EN = Table(
    "course_teachers_en",
    "collegeyear int, course string, coursename string, teachernr string, teacher_lastname string",
)
COURSE_TEACHERS_NL = Table(
    "course_teachers_nl",
    "cursus string, cursusnaam string, collegejaar int, medewerker string",
)
COLLEGE_ACTIVITIES = Table(
    "college_activities",
    """line_no bigint, date_serial int, start_fraction double, end_fraction double, school_year string,
    calendar_week int, activity string, class_code string, educ_code string, course_code string,
    teacher_name string, academy string, place string, room string, remarks string""",
)
WHOLESALE_LINES = Table(
    "wholesale_lines",
    """order_id bigint, order_date_day string, customer_name string, customer_country string, product_name string,
    product_category string, order_price_total decimal(18,2), product_order_price_total decimal(18,2)""",
)
STORE_ORDER_LINES = Table(
    "store_order_lines",
    """row_id bigint, order_id bigint, order_date string, order_priority string, order_quantity bigint,
    sales_amount decimal(18,2), discount string, ship_mode string, profit string, unit_price decimal(18,2),
    shipping_cost string, customer_name string, province string, sales_region string, customer_segment string,
    product_category string, product_subcategory string, product_name string, product_container string,
    product_base_margin string, ship_date string""",
)
STORE_RETURNS = Table("store_returns", "order_id bigint, status string")
CHOLESTEROL_EXAMS = Table(
    "cholesterol_exams",
    "exam_id bigint, chol double, age double, bmi double, sex string, alcohol string",
)
BIRTHS = Table(
    "births",
    """birth_id bigint, province string, urban string, child_birth string, age_cat string, age int, parity int,
    etnicity string""",
)

_RAW_FILE_SCHEMA = "file_name string, kind string, file_bytes binary"
EXPORT_FILES = Table("export_files", _RAW_FILE_SCHEMA)
WORKBOOK_FILES = Table("workbook_files", _RAW_FILE_SCHEMA)

# Additional landing areas searched by the import jobs.
YEARLY_EXPORT_FILES = Table("yearly_export_files", _RAW_FILE_SCHEMA)
PROGRAMME_FILES = Table("programme_files", _RAW_FILE_SCHEMA)
CSV_FILES = Table("csv_files", _RAW_FILE_SCHEMA)

DATA_TABLES = (
    UNI_ACTIVITIES,
    UNI_PROGRAMMES,
    COURSE_TEACHERS_EN,
    COURSE_TEACHERS_NL,
    COLLEGE_ACTIVITIES,
    WHOLESALE_LINES,
    STORE_ORDER_LINES,
    STORE_RETURNS,
    CHOLESTEROL_EXAMS,
    BIRTHS,
)
ALL_TABLES = (*DATA_TABLES, EXPORT_FILES, WORKBOOK_FILES)
