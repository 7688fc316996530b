import base64
import gzip
import hashlib
import io
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotstar.llm import warc
from slotstar.llm.content_archive import ContentArchive
from slotstar.llm.queries import web_archive_export
from slotstar.llm.tables import PAGES
from slotstar.llm.warc_salvage import salvage_warc
from slotstar.session import settings
from slotstar.sources.inline import inline_table
from slotstar.sources.outputs import OutputFolder
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_extra_columns
from tests.support import LARGE_DATA_CONF, assert_same_rows, read_rows, write_table

# Synthetic test data, including a payload that looks like a WARC record and URLs that would break a header.
BODIES = [
    *EDGE_CASE_TEXTS * 2,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    prose(1, 600_000),
    *["Not found"] * 20,
]
URLS = [
    None,
    "",
    "http://a.example/é 😀",
    "http://a.example/\r\n\r\nPage-ID: 5\u2028",
    "http://a.example/",
]
PAGE_ROWS = [
    (page_id, URLS[page_id % len(URLS)], body) for page_id, body in enumerate(BODIES)
]


def record(warc_type, content_type, block):
    """Build a synthetic third-party record: WARC 1.0 with lowercase header names and a Latin-1 byte."""
    header = f"WARC/1.0\r\nwarc-type: {warc_type}\r\nX-Note:  caf\xe9\r\ncontent-type: {content_type}\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode("latin-1")
        + block
        + b"\r\n\r\n"
    )


THIRD_PARTY_RECORDS = [
    record("warcinfo", "application/warc-fields", b"software: none\r\n\r\n"),
    record("request", "application/http; msgtype=request", b"GET / HTTP/1.0\r\n\r\n"),
    *[
        record(
            "response",
            "application/http; msgtype=response",
            b"HTTP/1.0 200 OK\r\n\r\n\x00\xff\r\n\r\n",
        )
    ]
    * 2,
]


def build_expected_report(rows):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize("pages", ["odd", "typical", "none"])
def test_export_contains_one_response_per_distinct_payload(
    spark, tmp_path, larger_dir, pages
):
    typical_rows = [tuple(row.values()) for row in read_rows(larger_dir, PAGES)]
    rows = {"odd": PAGE_ROWS, "typical": typical_rows, "none": []}[pages]
    write_table(
        tmp_path, PAGES, (dict(zip(("page_id", "url", "html"), row)) for row in rows)
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            web_archive_export(spark, str(tmp_path), str(tmp_path / "out")),
            build_expected_report(rows),
        )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("out/warc/*.warc.gz")
    )
    assert warc_bytes.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(rows)


def test_archive_round_trips_records_and_deduplicates_payloads(spark, tmp_path):
    rows = [*PAGE_ROWS, *[(99, None, "repeated row")] * 2, (None, None, "no id")]
    records_df = warc.build_page_records(
        with_extra_columns(inline_table(spark, rows, PAGES.schema), "payload", "digest")
    )
    archive = ContentArchive(spark, str(tmp_path))
    archive.store(with_extra_columns(records_df, "sha256", "entry"))
    distinct_payloads = {(html or "").encode() for _, _, html in rows}
    assert_same_rows(archive.records(), records_df)
    assert_same_rows(
        archive.payloads(),
        [(hashlib.sha256(payload).digest(), payload) for payload in distinct_payloads],
    )
    type_counts_df = (
        archive.deduplicated_records()
        .groupBy(warc.header_field("head", "WARC-Type"))
        .count()
    )
    assert dict(type_counts_df.collect()) == {
        "response": len(distinct_payloads),
        "revisit": len(rows) - len(distinct_payloads),
    }


@pytest.mark.parametrize(
    "name, pack", [("a b.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_third_party_file_round_trips_byte_for_byte(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(b"".join(map(pack, THIRD_PARTY_RECORDS)))
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store(warc.read_warc(warc.list_files(spark, str(tmp_path))))
    restored_rows = archive.records().orderBy("record_no").collect()
    assert [
        head + payload + b"\r\n\r\n" for _, head, payload in restored_rows
    ] == THIRD_PARTY_RECORDS

    exported_df = warc.read_warc(
        warc.write_warc(archive.deduplicated_records(), str(tmp_path / "out"))
    )
    headers_df = exported_df.select(
        warc.header_field("head", "WARC-Type"), warc.header_field("head", "X-Note")
    )
    assert_same_rows(
        headers_df,
        [
            (warc_type, "café")
            for warc_type in ("warcinfo", "request", "response", "revisit")
        ],
    )


def test_read_fails_on_corrupt_payload(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.store(
        warc.build_page_records(inline_table(spark, [(1, None, "sound")], PAGES.schema))
    )
    # Deliberately corrupt the payload so that it no longer matches its digest.
    corrupt_table = pa.table(
        {"sha256": [hashlib.sha256(b"sound").digest()], "payload": [b"sOund"]}
    )
    pq.write_table(corrupt_table, tmp_path / "payloads" / "damaged.parquet")
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()


@pytest.mark.parametrize(
    "data",
    [THIRD_PARTY_RECORDS[2][:-6], THIRD_PARTY_RECORDS[2][:30], b"not a record\r\n"],
)
def test_parser_rejects_corrupt_files(data):
    with pytest.raises(ValueError):
        list(warc.parse_records(io.BytesIO(data)))


def test_salvage_quarantines_corrupt_ranges_and_resumes_at_next_record(spark, tmp_path):
    # All corruption in this test is synthetic.
    large_record = record("resource", "text/plain", prose(1, 30_000).encode())
    compressed = gzip.compress(THIRD_PARTY_RECORDS[1], mtime=0)
    bad_length_records = [
        THIRD_PARTY_RECORDS[1].replace(b"length: ", b"length: " + digits)
        for digits in (b"1", b"9" * 20)
    ]
    files = {
        "a.warc": (bytes, [*bad_length_records, b"junk", THIRD_PARTY_RECORDS[2][:-6]]),
        "a.warc.gz": (
            gzip.compress,
            [
                gzip.compress(bad_length_records[0]),
                compressed[:-8] + bytes(8),
                b"junk",
                compressed[:-3],
            ],
        ),
    }
    valid_records = [
        THIRD_PARTY_RECORDS[0],
        large_record,
        THIRD_PARTY_RECORDS[2],
        THIRD_PARTY_RECORDS[1],
    ]
    expected_records = []
    expected_quarantine = []
    for file_name, (compress, corrupt_chunks) in files.items():
        chunks = [
            chunk
            for pair in zip(map(compress, valid_records), corrupt_chunks)
            for chunk in pair
        ]
        (tmp_path / file_name).write_bytes(b"".join(chunks))
        end_offsets = list(accumulate(map(len, chunks)))
        expected_records += [
            (file_name, 2 * index, record_bytes[:-4])
            for index, record_bytes in enumerate(valid_records)
        ]
        expected_quarantine += [
            (file_name, *byte_range)
            for byte_range in zip(end_offsets[::2], end_offsets[1::2])
        ]

    output, file_name = OutputFolder(spark), "substring_index(path, '/', -1)"
    recovered_df = salvage_warc(warc.list_files(spark, str(tmp_path)), output)
    assert_same_rows(
        recovered_df.selectExpr(file_name, "record_no", "concat(head, payload)"),
        expected_records,
    )
    assert_same_rows(
        output.read("quarantine/warc").selectExpr(file_name, "offset", "end"),
        expected_quarantine,
    )
