"""Numeric parsing, plus aggregates and ratios shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    isnull,
    lit,
    replace,
    try_divide,
    try_multiply,
    when,
    xxhash64,
)

from slotstar.functions.text import matches

MONEY = "decimal(18,2)"


def parse_whole_number(text: Column, max_digits: int = 18) -> Column:
    """Parse a string consisting solely of 1 to `max_digits` digits as a bigint."""
    return when(matches(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint"))


def parse_exact_amount(text: Column) -> Column:
    """Parse an amount with at most two digits after the decimal point, so no rounding is needed."""
    return when(matches(text, r"-?[0-9]{1,16}(\.[0-9]{1,2})?"), text.try_cast(MONEY))


def parse_amount(
    text: Column, decimal_mark: str = ".", grouping_mark: str | None = None
) -> Column:
    """Parse a locale-formatted amount, rounding half away from zero to two decimal places.

    The caller specifies the separators because the comma in `1,204` can be a thousands separator
    in one column and a decimal separator in another. Leading and trailing spaces are ignored.
    """
    if grouping_mark:
        text = replace(text, lit(grouping_mark))
    if decimal_mark != ".":
        text = replace(text, lit(decimal_mark), lit("."))
    return when(matches(text, r" *-?[0-9]+(\.[0-9]+)? *"), text.try_cast(MONEY))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def strict_sum(column: Column | str) -> Column:
    """Sum the values in a group, returning null if any value is null."""
    return when(count(column) == count("*"), F.sum(column))


def fingerprint(df: DataFrame) -> Column:
    """Aggregate all rows and columns into a checksum string that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return concat_ws("/", count("*"), F.sum(row_hash.cast("decimal(38,0)")))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator without rounding, or null if the denominator is 0."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)
