"""Read tables from CSV files of any size, resolving columns by name from each file's header."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    explode,
    get,
    lower,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from slotstar.functions.constants import typed_literal
from slotstar.functions.evaluation import evaluate_once
from slotstar.functions.text import matches
from slotstar.sources import tables
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes, RecordSyntax
from slotstar.sources.delimited import split_fields, malformed_reason
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.records import RecordReader

# Per-table mapping from normalised header (lower case, spaces replaced by underscores) to column name.
HEADER_ALIASES = {
    tables.STORE_ORDER_LINES: {
        "sales": "sales_amount",
        "region": "sales_region",
        "product_sub-category": "product_subcategory",
    },
    tables.UNI_PROGRAMMES: {"name": "full_name"},
    tables.CHOLESTEROL_EXAMS: {"leeftijd": "age", "sekse": "sex"},
}

# Keys needed to identify or join records. A record is rejected if any that its table defines is null.
REQUIRED_IDS = ("row_id", "order_id", "birth_id", "exam_id", "line_no")


@dataclass(frozen=True)
class CsvDialect(RecordSyntax):
    """CSV format options. Allowing `line_breaks` in quoted fields costs an extra pass over large files."""

    line_breaks: bool = False
    missing_values: tuple[str, ...] = ("", "NA")


# Supplier dialects for the tables that are regularly delivered as CSV.
DEFAULT_DIALECTS = {
    tables.STORE_ORDER_LINES: CsvDialect(separators=(";",)),
    tables.COURSE_TEACHERS_NL: CsvDialect(),
    tables.BIRTHS: CsvDialect(encoding="UTF-8"),
}


def read_chunks_with_headers(
    files: DataFrame, kind: str, dialect: CsvDialect, sizes: ReadSizes = DEFAULT_SIZES
) -> DataFrame:
    """Read files of one kind in chunks, adding header `names` in lower case with spaces replaced by underscores."""
    chunks = RecordReader({kind: dialect}, sizes, numbered=False).runs(files)
    headers = split_fields(F.col("header"), dialect.separators, missing_values=())
    return chunks.withColumn(
        "names", transform(headers, lambda header: translate(lower(header), " ", "_"))
    )


def split_chunks(chunks: DataFrame, dialect: CsvDialect, *extra_cols: str) -> DataFrame:
    """Explode the output of `read_chunks_with_headers` into one row per `record`.

    Each row includes `file_name`, `fields`, the rejection `reason` (null if valid) and `extra_cols`.
    """
    with_width = chunks.withColumn("width", size("names"))
    records = with_width.select(
        "file_name",
        "separator",
        "fault",
        "width",
        *extra_cols,
        explode("records").alias("record"),
    )
    fields = split_fields(F.col("record"), dialect.separators, dialect.missing_values)
    with_fields = records.withColumn("fields", evaluate_once(fields))
    return with_fields.withColumn(
        "reason", evaluate_once(malformed_reason(dialect.separators, F.col("width")))
    )


def _strict_cast(text: Column, data_type: str) -> Column:
    """Cast text, requiring plain digits for integers and amounts to avoid silent rounding or coercion."""
    if data_type not in ("int", "bigint", "decimal(18,2)"):
        return text.try_cast(data_type)
    fraction_pattern = r"(\.[0-9]{1,2})?" if data_type.startswith("decimal") else ""
    return when(matches(text, f"-?[0-9]+{fraction_pattern}"), text.try_cast(data_type))


def parse_typed_records(
    chunks: DataFrame, dialect: CsvDialect, types: Mapping[str, str]
) -> DataFrame:
    """Apply `split_chunks` and add a `row` struct of the columns cast according to `types`.

    Unknown columns are ignored. Missing columns and values that fail to cast become null.
    """
    positions = array(
        *(array_position("names", name).cast("int") - 1 for name in types)
    )
    values = (
        _strict_cast(get("fields", F.col("places")[index]), data_type).alias(name)
        for index, (name, data_type) in enumerate(types.items())
    )
    return split_chunks(
        chunks.withColumn("places", positions), dialect, "places"
    ).withColumn("row", struct(*values))


def quarantine_rejected(
    output: OutputFolder, name: str, records: DataFrame
) -> DataFrame:
    """Write rejected records to `quarantine/<name>` and return the valid rows.

    `records` is the output of `parse_typed_records`. It is staged so that parsing runs only once.
    """
    source_cols = (
        when(records["reason"].isNotNull(), records[col]).alias(col)
        for col in ("file_name", "record")
    )
    staged = output.stage(name, records.select("row", "reason", *source_cols))
    output.save(
        f"quarantine/{name}",
        staged.filter("reason IS NOT NULL").select("file_name", "reason", "record"),
    )
    return staged.filter("reason IS NULL").select("row.*")


def read_table(
    files: DataFrame,
    table: tables.Table,
    output: OutputFolder,
    dialect: CsvDialect | None = None,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Read a table's landed files into its schema, returning valid records and quarantining the rest."""
    dialect = dialect or DEFAULT_DIALECTS.get(table, CsvDialect())
    aliases = typed_literal(HEADER_ALIASES.get(table, {}), "map<string,string>")
    canonical_names = transform(
        "names", lambda name: coalesce(try_element_at(aliases, name), name)
    )
    chunks = read_chunks_with_headers(files, table.name, dialect, sizes).withColumn(
        "names", canonical_names
    )
    required = (name for name in REQUIRED_IDS if name in table.fields)
    reason = coalesce(
        "reason",
        *(when(F.col("row")[name].isNull(), f"unreadable_{name}") for name in required),
    )
    return quarantine_rejected(
        output,
        table.name,
        parse_typed_records(chunks, dialect, table.fields).withColumn("reason", reason),
    )
