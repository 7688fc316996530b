"""Column expressions shared by multiple operators. All of them run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from slotstar.functions.evaluation import evaluate_once


def null_to_empty(col_name: str) -> Column:
    return coalesce(col_name, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. `lower` applies to all of Unicode and would turn the Kelvin sign into "k"."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing columns with the same names."""
    temp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_col, evaluate_once(struct_col))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside array functions, Spark would re-evaluate every reference."""
    return transform(array(value), lambda x: func(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers.

    Uses a prefix scan that doubles its offset on each pass, which costs O(n log n). Appending to an
    accumulator would copy it for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - offset), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def bisect(sorted_values: Column, target: Column) -> Column:
    """Count the values less than `target` in a sorted array by binary search. Bind both arguments with `let`."""

    def search_step(index: Column, level: Column) -> Column:
        next_index = index + F.pow(lit(2), level).cast("int")
        return when(get(sorted_values, next_index - 1) < target, next_index).otherwise(
            index
        )

    return aggregate(
        sequence(log2(size(sorted_values) + 1).cast("int"), lit(0)), lit(0), search_step
    )


def locate_all(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, match), with 0-based offsets measured by `length_fn`."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running(
            zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            ),
            lambda a, b: a + b,
        )
        spans = zip_with(
            ends,
            matches,
            lambda end, match: struct(
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), build_spans)
