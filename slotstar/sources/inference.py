"""Schema inference for CSV files without a declared schema, based on all values rather than a sample."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    arrays_zip,
    bit_and,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from slotstar.functions.evaluation import evaluate_once
from slotstar.functions.text import matches
from slotstar.sources import csv_tables
from slotstar.sources.csv_tables import CsvDialect
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes
from slotstar.sources.outputs import OutputFolder

_WHOLE = "-?(0|[1-9][0-9]*+)"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Candidate column types, narrowest first, and the regex that their values must match.
# A value with a leading zero is treated as a code, since a numeric cast would drop the zero.
TYPE_PATTERNS = {
    "boolean": "(?i)true|false",
    "bigint": _WHOLE,
    "double": rf"{_WHOLE}(?=[.eE])(\.[0-9]++)?([eE][-+]?[0-9]{{1,2}})?",
    "date": _DAY,
    "timestamp_ntz": rf"{_DAY}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,6}})?)?",
}
_TYPE_WIDENING = {"bigint": "double", "date": "timestamp_ntz"}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPE_PATTERNS)}


def _deduplicate_column_names(names: Column) -> Column:
    """Replace empty names with `column_<position>` and suffix the nth duplicate of a name with `_<n>`.

    If a generated name collides with an existing header, `#<position>` is appended as well.
    """

    def make_unique(name: Column, index: Column) -> Column:
        n_prior = index - size(array_remove(F.slice(names, 1, index), name))
        alias = when(name == "", format_string("column_%d", index + 1)).when(
            n_prior > 0, concat_ws("_", name, n_prior)
        )
        return coalesce(
            when(
                array_contains(names, alias), format_string("%s#%d", alias, index + 1)
            ),
            alias,
            name,
        )

    return transform(names, make_unique)


def _read_chunks(
    files_df: DataFrame, kind: str, dialect: CsvDialect, sizes: ReadSizes
) -> DataFrame:
    df = csv_tables.read_chunks_with_headers(files_df, kind, dialect, sizes).withColumn(
        "names", evaluate_once(col("names"))
    )
    return df.withColumn(
        "names", evaluate_once(_deduplicate_column_names(col("names")))
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with a value. Nulls are compatible with every type and yield null."""
    mask = when(text.isNull(), None)
    for data_type, pattern in TYPE_PATTERNS.items():
        bits = (
            _TYPE_BITS[data_type] | _TYPE_BITS[_TYPE_WIDENING.get(data_type, data_type)]
        )
        mask = mask.when(
            matches(text, pattern) & text.try_cast(data_type).isNotNull(), bits
        )
    return mask.otherwise(0)


def infer_columns(
    files_df: DataFrame,
    kind: str,
    dialect: CsvDialect,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Infer the narrowest `data_type` for each `column_name` from the well-formed records in files of one kind.

    Also returns the column's lowest 1-based `position` in any file, the number of `records` that contain it
    and the number of those in which its value is `missing`. All-null columns are inferred as string.
    """
    valid_df = csv_tables.split_chunks(
        _read_chunks(files_df, kind, dialect, sizes), dialect, "names"
    ).filter("reason IS NULL")
    cells_df = valid_df.select(
        posexplode(arrays_zip("names", "fields")).alias("place", "cell")
    )
    mask = bit_and(_compatible_type_mask(cells_df["cell.fields"]))
    data_type = coalesce(
        *(when(mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()),
        lit("string"),
    )
    return cells_df.groupBy(cells_df["cell.names"].alias("column_name")).agg(
        data_type.alias("data_type"),
        expr("min(place) + 1 AS position"),
        expr("count(*) AS records"),
        expr("count(*) - count(cell.fields) AS missing"),
    )


def read_with_types(
    files_df: DataFrame,
    kind: str,
    column_types: Mapping[str, str],
    output: OutputFolder,
    dialect: CsvDialect,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Return valid records cast to `column_types`, keyed by the names from `infer_columns`, and quarantine the rest."""
    records_df = csv_tables.parse_typed_records(
        _read_chunks(files_df, kind, dialect, sizes), dialect, column_types
    )
    return csv_tables.quarantine_rejected(output, kind, records_df)
