"""String expressions. None of them trim whitespace or normalize case, and digits are always ASCII."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_word(text: Column | str) -> Column:
    """Return the substring before the first space, or the entire string if there is no space."""
    return substring_index(text, " ", 1)


def extract_digit_sequences(*columns: Column | str) -> Column:
    """Extract all maximal digit sequences from the columns, in order. A sequence never spans two columns."""
    return regexp_extract_all(concat_ws(" ", *columns), lit("[0-9]+"), 0)


def extract_first_digit_sequence(*columns: Column | str) -> Column:
    """Return the first match of `extract_digit_sequences`, or an empty string if there is none."""
    return regexp_extract(concat_ws(" ", *columns), "[0-9]+", 0)


def remove_first_occurrence(text: Column | str, substring: str) -> Column:
    """Remove the first occurrence of `substring`, at any position in the string."""
    return regexp_replace(text, rf"(?s)\A(.*?){re.escape(substring)}", "$1")


def strip_leading_zeros(column: str) -> Column:
    """Strip leading zeros so that numerically equal digit strings of any length produce the same key."""
    return expr(f"trim(LEADING '0' FROM `{column}`)")


def digits_exceed(digits: Column, threshold: int) -> Column:
    """Check whether a digit string of any length exceeds `threshold`. Exact for thresholds below 2^53."""
    return digits.try_cast("double") > threshold
