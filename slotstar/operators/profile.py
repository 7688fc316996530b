"""Data profiling for loaded tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, lit, posexplode

from slotstar.operators.joins import null_safe_join
from slotstar.sources.inline import inline_table


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `row_count` per `field` and `value` (cast to string, including null) in a single scan."""
    string_values = array(*(expr(f"string(`{name}`)") for name in columns))
    counts = (
        df.select(posexplode(string_values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    return counts.select(get(lit(list(columns)), "place"), "value", "count").toDF(
        "field", "value", "row_count"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type, row count, null count and exact distinct count (including null).

    Columns of empty tables are included with zero counts.
    """
    counts = [
        value_counts(df, df.columns).withColumn("table_name", lit(name))
        for name, df in tables.items()
    ]
    column_stats = (
        reduce(DataFrame.unionByName, counts)
        .groupBy("table_name", col("field").alias("column_name"))
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(row_count) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(*) AS distinct_count"),
        )
    )
    column_metadata = inline_table(
        column_stats.sparkSession,
        [
            (name, column, data_type)
            for name, df in tables.items()
            for column, data_type in df.dtypes
        ],
        "table_name string, column_name string, data_type string",
    )
    return null_safe_join(column_metadata, column_stats).fillna(0)
