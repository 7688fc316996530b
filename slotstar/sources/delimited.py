"""Parse delimited text files into numbered records and fields.

Spark's CSV reader does not expose a row's record number within its file, which is needed to trace quarantined
records. Files are instead read as numbered chunks of records, and a regular expression extracts the fields.
Its quantifiers are possessive, so it runs in linear time and constant stack space on fields of any length.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from slotstar.functions.evaluation import evaluate_once
from slotstar.functions.text import matches
from slotstar.operators.joins import null_safe_join
from slotstar.session import pin
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes, RecordSyntax
from slotstar.sources.records import DIGEST_WORDS, RecordReader

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class DelimitedFormat:
    """The declared layout of one kind of file. Fields are mapped by position and the header is ignored.

    A file uses the first of `separators` found in its first non-empty line, falling back to the last.
    `parsers` convert selected columns to typed values. A record is rejected if a `required` column parses to null.
    """

    kind: str
    separators: tuple[str, ...]
    columns: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    encoding: str = "ISO-8859-1"
    missing_values: tuple[str, ...] = ("", "NA")


def _by_kind(
    layouts: Sequence[DelimitedFormat], build_expr: Callable[[DelimitedFormat], Column]
) -> Column:
    """Build an expression that selects the layout matching each row's `kind`."""
    return coalesce(
        *(when(col("kind") == layout.kind, build_expr(layout)) for layout in layouts)
    )


def _by_separator(
    separators: Sequence[str], build_expr: Callable[[str], Column]
) -> Column:
    """Build an expression that branches on each row's `separator`, keeping its regex patterns constant."""
    return coalesce(
        *(
            when(col("separator") == separator, build_expr(separator))
            for separator in separators
        )
    )


def split_fields(
    record: Column, separators: Sequence[str], missing_values: Sequence[str]
) -> Column:
    """Split a record into unquoted fields, replacing `missing_values` with null."""
    null_tokens = [token for value in missing_values for token in (value, f'"{value}"')]

    def extract_raw_fields(separator: str) -> Column:
        field_pattern = (
            f"({_QUOTED_FIELD}|[^{re.escape(separator)}]*+){re.escape(separator)}"
        )
        return regexp_extract_all(concat(record, lit(separator)), lit(field_pattern), 1)

    def parse_field(raw: Column) -> Column:
        unquoted = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
        return (
            when(raw.isin(null_tokens), None)
            .when(raw.like('"%"'), unquoted)
            .otherwise(raw)
        )

    return transform(_by_separator(separators, extract_raw_fields), parse_field)


def malformed_reason(
    separators: Sequence[str], expected_field_count: Column | int
) -> Column:
    """Validate the `record` and `fields` columns and return the rejection reason, or null if well formed.

    A quote inside an unquoted field is literal, as in `5" disk`. A field that opens with a quote but is not
    properly closed is reported as `stray_quote`.
    """
    record = col("record")

    def is_well_quoted(separator: str) -> Column:
        field_pattern = f'(?:{_QUOTED_FIELD}|(?!")[^{re.escape(separator)}]*+)'
        return matches(
            record, f"{field_pattern}(?:{re.escape(separator)}{field_pattern})*+"
        )

    return (
        when(col("fault").isNotNull(), col("fault"))
        .when(
            record.contains('"') & ~_by_separator(separators, is_well_quoted),
            "stray_quote",
        )
        .when(size("fields") != expected_field_count, "wrong_field_count")
    )


def _split(
    files: DataFrame,
    layouts: Sequence[DelimitedFormat],
    sizes: ReadSizes,
    with_digests: bool,
) -> DataFrame:
    """Return each non-header `record` with its `record_no` and `fields`. Digest rows have a null record."""
    syntaxes = {
        layout.kind: RecordSyntax(layout.separators, layout.encoding)
        for layout in layouts
    }
    chunks = RecordReader(syntaxes, sizes, with_digests=with_digests).runs(files)
    records = chunks.select("*", posexplode_outer("records").alias("place", "record"))
    numbered = records.withColumn("record_no", records["first_no"] + records["place"])
    fields = _by_kind(
        layouts,
        lambda layout: split_fields(
            col("record"), layout.separators, layout.missing_values
        ),
    )
    return numbered.withColumn("fields", evaluate_once(fields))


def _parse_column(layout: DelimitedFormat, name: str) -> Column:
    text = get("fields", layout.columns.index(name))
    return layout.parsers[name](text) if name in layout.parsers else text


def _rejection_reason(layout: DelimitedFormat) -> Column:
    """Return a record's rejection reason, or null if it is valid."""
    reason = malformed_reason(layout.separators, len(layout.columns))
    for name in layout.required:
        reason = reason.when(_parse_column(layout, name).isNull(), f"unreadable_{name}")
    return reason


def parse_records(
    files: DataFrame, layout: DelimitedFormat, sizes: ReadSizes = DEFAULT_SIZES
) -> DataFrame:
    """Parse files of one kind and checkpoint the result so that parsing runs only once.

    Each row has its file name, record number and declared columns, plus the `reason` and raw `record` if rejected.
    """
    values = (_parse_column(layout, name).alias(name) for name in layout.columns)
    validated = _split(files, [layout], sizes, with_digests=False).withColumn(
        "reason", _rejection_reason(layout)
    )
    raw_record = when(validated["reason"].isNotNull(), validated["record"]).alias(
        "record"
    )
    return pin(
        validated.select("file_name", "record_no", *values, raw_record, "reason")
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of `parse_records`."""
    return records.filter("reason IS NULL").drop("record", "reason")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw rejected records with their source location and reason. Oversized records are truncated."""
    return records.filter("reason IS NOT NULL").select(
        "file_name", "record_no", "reason", "record"
    )


def audit_files(
    files: DataFrame,
    layouts: Sequence[DelimitedFormat],
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Report each file's size and record counts and, for duplicates, the first file with identical content.

    Files are compared by the SHA-256 digests of their byte ranges, so their contents are never shuffled.
    Compressed files are measured and compared after decompression. A corrupt one counts as one rejected record.
    """
    reason = when(col("record").isNotNull(), _by_kind(layouts, _rejection_reason))
    validated = _split(files, layouts, sizes, with_digests=True).withColumn(
        "reason", reason
    )
    stats = pin(
        validated.groupBy("file_name", "kind").agg(
            expr("sum(size_bytes) AS size_bytes"),
            expr("count(record) AS records"),
            expr("count(record) - count(reason) AS accepted"),
            expr("count(reason) AS rejected"),
            array(
                *(bit_xor(get("digest", word)) for word in range(DIGEST_WORDS))
            ).alias("digest"),
        )
    )
    audited = null_safe_join(
        stats,
        stats.groupBy("digest").agg(F.min("file_name").alias("original")),
        ["digest"],
    )
    return audited.withColumn("copy_of", nullif("original", "file_name")).drop(
        "digest", "original"
    )
