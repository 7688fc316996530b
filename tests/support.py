"""Test helpers for writing input tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from slotstar import catalog
from slotstar.sources import tables

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_table(
    input_dir: Path,
    table: tables.Table,
    rows: Iterable[Mapping],
    part_name: str | None = None,
) -> None:
    """Write an input table as one Parquet file, or add the part file `part_name` to its directory.

    Missing columns are written as null.
    """
    tokens = table.schema.split()
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type.rstrip(",")])
        for name, data_type in zip(tokens[::2], tokens[1::2])
    )
    path = Path(
        table.path(str(input_dir)), *([f"{part_name}.parquet"] if part_name else [])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_rows(input_dir: str, table: tables.Table) -> list[dict]:
    return pq.read_table(table.path(input_dir)).to_pylist()


def export_line(line_no: int, **changes) -> dict:
    """Build an export line, defaulting to a cohort b2 lecture on Tuesday 3 February 2015 from 8:45 to 10:30."""
    return {
        "line_no": line_no,
        "export_year": "2014-2015",
        "activity_name": "AB MOD07 Signals/HC01/01",
        "description": "Signals",
        "hostkey_1": "410000001",
        "hostkey_2": "410000001",
        "activity_type": "HC",
        "activity_date": "3-2-2015 00:00",
        "time_from": "08:45:00",
        "time_to": "10:30:00",
        "group_size": "30",
        "room": "NH 101",
        **changes,
    }


def run_duckdb_query(input_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's SQL queries in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in (*tables.ALL_TABLES, tables.YEARLY_EXPORT_FILES, tables.CSV_FILES):
            path = Path(table.path(str(input_dir)))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table.name} AS FROM '{file_pattern}'")
            else:
                connection.execute(f"CREATE TABLE {table.name} ({table.schema})")
        result = connection.execute(catalog.build_duckdb_sql(query_name))
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return repr(actual) == repr(expected) or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected and type(actual) is type(expected)


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples, sorted deterministically by value."""
    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-10,
) -> None:
    """Assert that the rows are equal as multisets: floats within a tolerance, all others by exact value and type."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, input_dir: str, query_name: str) -> None:
    columns, expected = run_duckdb_query(input_dir, query_name)
    assert sorted(actual_df.columns) == sorted(columns)
    assert_same_rows(actual_df.select(*columns), expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(job: Callable[[], DataFrame]) -> str:
    """Run a query or job and return the physical plans of its checkpoints, table writes and final result."""
    plans = []
    dataframe_cls = type(SparkSession.active().range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(
            dataframe_cls, "write", property(lambda df: original_write(record_plan(df)))
        )
        record_plan(job())
    return "\n".join(plans)


# Exercise large-data execution paths on small inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Lower the AQE thresholds so that a few thousand rows with the same key count as skew.
SKEWED_DATA_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
