"""Tests for reading large or malformed text files. All stray quotes are synthetic test data."""

import csv
import io
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from slotstar.jobs.ingest import read_returns_exports
from slotstar.plans.preparation import export_file_audit
from slotstar.sources.cutting import EXCERPT_BYTES, ReadSizes, RecordSyntax, TextFile
from slotstar.sources.landing import list_files
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.records import RecordReader
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SEMICOLONS = RecordSyntax((";",))
PIECES = [b'"', b'"', b";", b"\n", b"\r\n", b"a", b"bcd", b';"', b'";', b'"\n']


def read_records(content, sizes=ReadSizes()):
    text_file = TextFile(pa.BufferReader(content), SEMICOLONS, sizes)
    return [record for run in text_file.runs(0, len(content)) for record in run.records]


def parse_byte_by_byte(content):
    """Return the records after the header, using a sequential reference parser.

    A quote opens a quoted field only if the matching closing quote ends that field.
    """
    records, start, pos = [], 0, 0
    while pos <= len(content):
        if content[pos : pos + 1] == b'"' and (
            pos == start or content[pos - 1 : pos] == b";"
        ):
            closing = pos + 1
            while closing < len(content) and (
                content[closing] != ord('"') or content[closing : closing + 2] == b'""'
            ):
                closing += 1 + (content[closing] == ord('"'))
            if (
                closing < len(content)
                and content[closing + 1 : closing + 2] in b";\r\n"
            ):
                pos = closing
        elif content[pos : pos + 1] in b"\r\n":
            records = [*records, content[start:pos]]
            start = pos + 1
        pos += 1
    return list(filter(None, records))[1:]


def deliver(folder, **contents):
    (folder / "export_files" / "returns").mkdir(parents=True)
    for name, content in contents.items():
        (folder / "export_files" / "returns" / name).write_bytes(content)
    return str(folder)


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(PIECES), max_size=40).map(b"".join), st.integers(1, 20))
def test_record_splitting_matches_reference_parser_for_any_quoting_and_block_size(
    content, block_bytes
):
    assert read_records(
        content, ReadSizes(block_bytes=block_bytes)
    ) == parse_byte_by_byte(content)


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(st.text('a;"\r\n', max_size=6), min_size=2, max_size=3), max_size=8
    ),
    st.integers(1, 30),
)
def test_range_start_offsets_match_a_quote_parity_candidate_in_well_formed_files(
    rows, range_bytes
):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([["head\ner"], *rows])
    content = buffer.getvalue().encode()
    text_file = TextFile(pa.BufferReader(content), SEMICOLONS)
    offset = 0
    total = 0
    for start in range(0, len(content), range_bytes):
        end = min(start + range_bytes, len(content))
        assert offset >= end or offset in text_file.entries(start, end)
        count, offset = text_file.count(offset, end)
        total += count
    assert total == len(rows)
    assert [
        next(csv.reader([record.decode()], delimiter=";"))
        for record in read_records(content)
    ] == rows


class CountingFile:
    def __init__(self, content):
        self.content, self.bytes_read = content, 0

    def size(self):
        return len(self.content)

    def read_at(self, length, offset):
        self.bytes_read += length
        return self.content[offset : offset + length]


@pytest.mark.parametrize(
    ("first", "line"),
    [
        (b'1;5" disk', b"2;ok"),
        (b'1;"never closed', b"2;ok"),
        (b'1;"a', b'2;"b'),
        (b'1;"', b'2;"";x'),
    ],
    ids=["inside_a_field", "never_closed", "on_every_line", "before_empty_fields"],
)
def test_memory_and_read_amplification_stay_bounded_with_stray_quotes(first, line):
    sizes = ReadSizes(max_record_bytes=2**20)
    line = line.ljust(255, b"x") + b"\n"
    source = CountingFile(b"id;status\n" + first + b"\n" + line * 2**18)
    tracemalloc.start()
    record_counts = [
        len(run.records)
        for run in TextFile(source, SEMICOLONS, sizes).runs(0, source.size())
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        sum(record_counts) == 2**18 + 1
        and max(record_counts) <= sizes.block_bytes // len(line) + 1
    )
    assert (
        source.size() > 64 * 2**20
        and source.bytes_read < 1.1 * source.size()
        and peak_bytes < 5 * 2**20
    )


def test_rejects_encodings_and_separators_incompatible_with_byte_level_splitting():
    for options in (
        {"encoding": "UTF-16"},
        {"separators": ("||",)},
        {"separators": ("¦",)},
    ):
        with pytest.raises(ValueError, match="ASCII"):
            RecordSyntax(**options)


@pytest.mark.parametrize("range_bytes", [3, 50, 10**6])
def test_record_numbers_match_sequential_read_for_any_range_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    sizes = ReadSizes(range_bytes, block_bytes=16, max_record_bytes=24)
    contents = {f"file {n}": b"".join(rng.choices(PIECES, k=n * 20)) for n in range(30)}
    contents["marked"] = b'\xef\xbb\xbf\n\n\n\n"a long\nheader"\n1\n2'
    files_df = list_files(spark, f"{deliver(tmp_path, **contents)}/export_files")
    runs = RecordReader({"returns": SEMICOLONS}, sizes).runs(files_df).collect()
    actual = [
        (run.file_name, *numbered)
        for run in runs
        for numbered in enumerate(run.records, run.first_no)
    ]
    expected = [
        (f"returns/{name}", record_no, record.decode("latin-1"))
        for name, content in contents.items()
        for record_no, record in enumerate(
            read_records(content, ReadSizes(max_record_bytes=24)), 1
        )
    ]
    assert sorted(actual) == sorted(expected)


def test_single_file_is_read_in_parallel_without_shuffling_text_or_collecting_file_list(
    spark, tmp_path
):
    content = b"id;status\n" + b"".join(
        b'%d;"two\nlines"\n' % n for n in range(10_000, 18_000)
    )
    files_df = list_files(spark, f"{deliver(tmp_path, large=content)}/export_files")
    runs_df = RecordReader(
        {"returns": SEMICOLONS}, ReadSizes(range_bytes=len(content) // 64 + 1)
    ).runs(files_df)
    partition_counts = (
        runs_df.groupBy(spark_partition_id()).agg(F.sum(F.size("records"))).collect()
    )
    assert len(partition_counts) == 8 and all(
        700 < record_count < 1300 for _, record_count in partition_counts
    )
    assert get_physical_plan(runs_df).index("_read_ranges") < get_physical_plan(
        runs_df
    ).index("Exchange")
    assert "LocalTableScan" not in get_physical_plan(files_df)


def test_every_record_of_malformed_file_is_loaded_or_quarantined(spark, tmp_path):
    long_field = 'a "quoted"; line\n' * 3000
    quoted = '"' + long_field.replace('"', '""') + '"'
    records = [
        '1;"never closed',
        f"2;{quoted}",
        '3;5" disk',
        '4;"closed" early',
        "5;" + "x" * 99_000,
        '6;"ok"',
        '7;"',
    ]
    folder = deliver(
        tmp_path, file="\r\n".join(["id;status", *records, "8;last"]).encode()
    )
    output = tmp_path / "out"
    actual_df = read_returns_exports(
        spark,
        folder,
        str(output),
        ReadSizes(range_bytes=20_000, max_record_bytes=70_000),
    )
    expected = [(2, 2, long_field), (3, 3, '5" disk'), (6, 6, "ok"), (8, 8, "last")]
    assert_same_rows(actual_df.drop("file_name"), expected)
    assert collect_sorted_rows(
        OutputFolder(spark, output).read("quarantine/returns").drop("file_name")
    ) == [
        (1, "stray_quote", records[0]),
        (4, "stray_quote", records[3]),
        (5, "record_too_long", records[4][:EXCERPT_BYTES]),
        (7, "stray_quote", records[6]),
    ]


def test_audit_distinguishes_duplicate_files_from_files_with_reordered_ranges(
    spark, tmp_path
):
    files = {
        "a": b"h;h\n1;x\n2;y\n",
        "b": b"h;h\n2;y\n1;x\n",
        "c": b"h;h\n1;x\n2;y\n",
        "d": b"",
        "e": b"h;h\n1;x\n2",
    }
    audit_df = export_file_audit(
        spark, deliver(tmp_path, **files), ReadSizes(range_bytes=4)
    )
    assert collect_sorted_rows(audit_df.drop("kind")) == [
        ("returns/a", 12, 2, 2, 0, None),
        ("returns/b", 12, 2, 2, 0, None),
        ("returns/c", 12, 2, 2, 0, "returns/a"),
        ("returns/d", 0, 0, 0, 0, None),
        ("returns/e", 9, 2, 1, 1, None),
    ]
