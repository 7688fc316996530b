"""Tests for ingesting compressed files. All records and corruption are synthetic."""

import bz2
import gzip
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from slotstar.jobs.imports import inferred_tables_import
from slotstar.jobs.ingest import read_returns_exports
from slotstar.plans.preparation import export_file_audit
from slotstar.sources import task_files
from slotstar.sources.cutting import ReadSizes, RecordSyntax
from slotstar.sources.landing import list_files
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.records import RecordReader
from slotstar.sources.tables import EXPORT_FILES
from slotstar.sources.unpacking import DecompressionResult, decompress_file
from tests.support import assert_same_rows, collect_sorted_rows, write_table

COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}
IDS = range(10_000, 12_000)
RETURNS = b"id;status\n" + b"".join(b'%d;"two\nlines"\n' % order_id for order_id in IDS)


def in_folder(folder, contents):
    (folder / "export_files" / "returns").mkdir(parents=True)
    for name, content in contents.items():
        (folder / "export_files" / "returns" / name).write_bytes(content)
    return str(folder)


def in_table(folder, contents):
    rows = [
        {"file_name": f"returns/{name}", "kind": "returns", "file_bytes": content}
        for name, content in contents.items()
    ]
    write_table(folder, EXPORT_FILES, rows)
    return str(folder)


@pytest.fixture
def unpack_here(tmp_path, monkeypatch):
    """Return a helper that calls `decompress_file` on in-memory bytes outside a Spark task."""
    monkeypatch.setattr(
        task_files, "new_file_name", lambda extension: f"text.{extension}"
    )
    return lambda name, content: decompress_file(
        name, pa.BufferReader(content), tmp_path.as_uri()
    )


@pytest.mark.parametrize("extension", COMPRESSORS)
def test_decompresses_all_concatenated_streams(unpack_here, tmp_path, extension):
    compress = COMPRESSORS[extension]
    result = unpack_here(
        f"file.{extension.upper()}", compress(RETURNS[:999]) + compress(RETURNS[999:])
    )
    assert (result.size_bytes, result.damage) == (len(RETURNS), None)
    assert (tmp_path / "text.txt").read_bytes() == RETURNS


@pytest.mark.parametrize("extension", COMPRESSORS)
def test_truncated_or_overwritten_file_is_reported_as_corrupt(unpack_here, extension):
    compressed = COMPRESSORS[extension](RETURNS)
    truncated = [
        compressed[:length]
        for length in (*range(4, len(compressed), 97), len(compressed) - 1)
    ]
    for content in (*truncated, compressed[:4] + b"\xff" * 40 + compressed[44:]):
        result = unpack_here(f"file.{extension}", content)
        assert result.damage and result.path is None


@pytest.mark.parametrize(
    ("name", "content"),
    [("a.gz", RETURNS), ("a.zst", b""), ("a.csv", b"BZh;status\n1;x")],
)
def test_compression_detection_requires_both_extension_and_magic_bytes(
    unpack_here, name, content
):
    assert unpack_here(name, content) == DecompressionResult(len(content))


def test_storage_error_is_not_treated_as_corruption(unpack_here, tmp_path):
    (tmp_path / "text.txt").mkdir()
    with pytest.raises(OSError):
        unpack_here("file.gz", gzip.compress(RETURNS))


def test_decompression_uses_bounded_memory(unpack_here):
    compressed = gzip.compress(b"1;x\n" * 2**18) * 64
    tracemalloc.start()
    result = unpack_here("file.gz", compressed)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result.size_bytes == 64 * 2**20 and peak_bytes < 5 * 2**20


@pytest.mark.parametrize("deliver", [in_folder, in_table])
def test_compressed_files_match_uncompressed_and_corrupt_files_are_quarantined(
    spark, tmp_path, deliver
):
    valid_files = {
        "a.csv": RETURNS,
        "b.gz": RETURNS,
        **{
            f"c.{extension}": compress(RETURNS)
            for extension, compress in COMPRESSORS.items()
        },
    }
    corrupt_files = {
        "d.gz": gzip.compress(RETURNS, 0)[:-9],
        "e.bz2": bz2.compress(RETURNS)[:-9],
    }
    input_dir = deliver(
        tmp_path, {**valid_files, **corrupt_files, "f.gz": gzip.compress(b"")}
    )
    output_dir = tmp_path / "out"
    read_sizes = ReadSizes(range_bytes=5000)

    numbered_records = [
        (record_no, order_id, "two\nlines") for record_no, order_id in enumerate(IDS, 1)
    ]
    expected = [
        (f"returns/{name}", *record)
        for name in valid_files
        for record in numbered_records
    ]
    assert_same_rows(
        read_returns_exports(spark, input_dir, str(output_dir), read_sizes), expected
    )
    quarantine_df = (
        OutputFolder(spark, output_dir)
        .read("quarantine/returns")
        .select("file_name", "reason")
    )
    assert_same_rows(
        quarantine_df,
        [(f"returns/{name}", "damaged_archive") for name in corrupt_files],
    )

    counts = (len(RETURNS), len(IDS), len(IDS), 0)
    expected_audit = [
        *(
            (f"returns/{name}", *counts, None if name == "a.csv" else "returns/a.csv")
            for name in valid_files
        ),
        *(
            (f"returns/{name}", len(content), 1, 0, 1, None)
            for name, content in corrupt_files.items()
        ),
        ("returns/f.gz", 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        export_file_audit(spark, input_dir, read_sizes).drop("kind"), expected_audit
    )


def test_single_compressed_file_is_split_across_all_tasks(spark, tmp_path):
    files_df = list_files(
        spark,
        f"{in_folder(tmp_path, {'large.gz': gzip.compress(RETURNS)})}/export_files",
    )
    runs_df = RecordReader(
        {"returns": RecordSyntax((";",))}, ReadSizes(range_bytes=len(RETURNS) // 64 + 1)
    ).runs(files_df)
    records_per_task = [
        count
        for _, count in runs_df.groupBy(spark_partition_id())
        .agg(F.sum(size("records")))
        .collect()
    ]
    assert (
        len(records_per_task) == 8
        and sum(records_per_task) == len(IDS)
        and max(records_per_task) < len(IDS) / 5
    )


def test_schema_inference_reads_header_from_compressed_file(spark, tmp_path):
    contents = {
        "a.csv.gz": gzip.compress(b"id,price\n1,2.5\n"),
        "b.csv.gz": gzip.compress(RETURNS)[:-9],
    }
    schema_df = inferred_tables_import(
        spark, f"{in_folder(tmp_path, contents)}/export_files", str(tmp_path / "out")
    )
    assert collect_sorted_rows(schema_df.select("column_name", "data_type")) == [
        ("id", "bigint"),
        ("price", "double"),
    ]
    output = OutputFolder(spark, tmp_path / "out")
    assert collect_sorted_rows(output.read("returns.parquet")) == [(1, 2.5)]
    assert collect_sorted_rows(output.read("quarantine/returns").drop("record")) == [
        ("returns/b.csv.gz", "damaged_archive")
    ]
