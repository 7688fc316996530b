"""Date, time and duration expressions.

Timestamps are wall-clock (`timestamp_ntz`), so results do not depend on the session time zone.
Durations are kept as whole seconds until output. This makes sums exact in any order and prevents
floating-point error from pushing a daily total that equals a limit over that limit.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    floor,
    lit,
    replace,
    rint,
    substring_index,
    try_divide,
    when,
)

from slotstar.functions.text import first_word, matches

SECONDS_PER_HOUR = 3600
MINUTES_PER_DAY = 1440

# Epoch (day 0) of spreadsheet serial dates, and the largest serial number accepted as a date.
SPREADSHEET_ORIGIN = datetime.date(1899, 12, 30)
LAST_SERIAL = 100_000

# Two-digit years at or above the pivot map to 19xx, and the rest to 20xx.
CENTURY_PIVOT = 69

_YEAR = "(?!0000)[0-9]{4}"
_DAY_OR_MONTH = "[0-9]{1,2}"


def _split_date_parts(date_str: Column) -> tuple[Column, Column, Column]:
    """Split `a-b-c` into its parts at the byte level; `split` would decode the string once per part."""
    middle = substring_index(substring_index(date_str, "-", 2), "-", -1)
    return substring_index(date_str, "-", 1), middle, substring_index(date_str, "-", -1)


def normalize_date_string(text: Column | str) -> Column:
    """Normalize `3-2-2015` (day first) or `2015-02-03` to a year-month-day string.

    Any time component after the first space is ignored. Only the format is validated;
    `parse_date` and `parse_timestamp` reject invalid calendar dates.
    """
    date_str = first_word(text)
    day, month, year = _split_date_parts(date_str)
    return when(
        matches(date_str, f"{_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}"), date_str
    ).when(
        matches(date_str, f"{_DAY_OR_MONTH}-{_DAY_OR_MONTH}-{_YEAR}"),
        concat_ws("-", year, month, day),
    )


def parse_date(date_str: Column) -> Column:
    """Parse a year-month-day string as a date."""
    return date_str.try_cast("date")


def parse_timestamp(date_str: Column, time_str: Column) -> Column:
    """Parse a year-month-day string and an `H:mm:ss` string into a timestamp."""
    is_valid_time = matches(time_str, "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")
    return when(is_valid_time, concat(date_str, lit(" "), time_str)).try_cast(
        "timestamp_ntz"
    )


def parse_year_last_date(
    text: Column, day_first: bool, century_pivot: int = CENTURY_PIVOT
) -> Column:
    """Parse a day-first or month-first date such as `3/2/2015` or `03-02-15`."""
    first, second, year = _split_date_parts(replace(text, lit("/"), lit("-")))
    day, month = (first, second) if day_first else (second, first)
    prefix_pattern = f"{_DAY_OR_MONTH}[/-]{_DAY_OR_MONTH}[/-]"
    century = when(matches(text, prefix_pattern + _YEAR), "").when(
        matches(text, prefix_pattern + "[0-9]{2}"),
        when(year >= f"{century_pivot:02d}", "19").otherwise("20"),
    )
    return parse_date(concat(century, concat_ws("-", year, month, day)))


def serial_to_date(
    serial: Column, origin: datetime.date = SPREADSHEET_ORIGIN
) -> Column:
    """Convert a spreadsheet serial number to a date."""
    return when(
        serial.between(1, LAST_SERIAL),
        date_add(lit(origin.isoformat()).cast("date"), serial),
    )


def fraction_to_seconds(day_fraction: Column) -> Column:
    """Convert a fraction of a day to seconds since midnight, rounded to the nearest minute.

    Spreadsheets store 13:50 as slightly less than its exact value, so truncating would give 13:49.
    """
    return when(
        day_fraction.between(0, 1), floor(day_fraction * MINUTES_PER_DAY + 0.5) * 60
    )


def combine_date_and_seconds(date: Column, seconds: Column) -> Column:
    """Build a timestamp from a date and seconds since midnight."""
    return date.cast("timestamp_ntz") + seconds.cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("bigint")


def seconds_to_hours(seconds: Column | str) -> Column:
    """Convert seconds to fractional hours for output."""
    return try_divide(seconds, lit(float(SECONDS_PER_HOUR)))


def sum_hours(hours: Column) -> Column:
    """Sum the fractional hours in a group, exact to the second."""
    return seconds_to_hours(F.sum(rint(hours * SECONDS_PER_HOUR)))


def hours_to_seconds(hours: float) -> int:
    """Convert a limit in decimal hours to whole seconds, e.g. 8.15 to 29340."""
    return round(hours * SECONDS_PER_HOUR)


def month_partition_key(timestamp: Column | str) -> Column:
    """Return a yymm partition key, or 0 for null. Cardinality stays low even with outlier dates."""
    return coalesce(F.year(timestamp) % 100 * 100 + F.month(timestamp), lit(0))
