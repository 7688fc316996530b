"""Represent WARC 1.1 records as rows, and read and write WARC files on shared storage.

A record has two binary columns. `head` holds the exact bytes before the payload: the WARC header and,
for an HTTP message, the HTTP header. `payload` holds the rest of the block.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    translate,
)

from slotstar.llm.batches import CHUNK_BYTES
from slotstar.llm.columns import let, null_to_empty
from slotstar.sources import filesystem, task_files
from slotstar.sources.outputs import OutputFolder

PAGE_ID_FIELD = "Page-ID"

_CRLF = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each byte to one character, so any header can be edited losslessly as text.
_HEADER_ENCODING = "ISO-8859-1"

# The Base32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest, as used by WARC tools."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        )

    return translate(let(sha1(payload), hex_to_base32), _SPARK_BASE32, _RFC_BASE32)


def _warc_header(head: Column | str) -> Column:
    return substring_index(decode(head, _HEADER_ENCODING), _BLANK_LINE, 1)


def header_field(head: Column | str, name: str) -> Column:
    """Return a WARC header field decoded as ISO-8859-1, or null if it is missing or empty."""
    return nullif(
        regexp_extract(_warc_header(head), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def _format_header_lines(fields: Mapping[str, Column | str]) -> Column:
    """Format each non-null field as a header line."""
    return concat_ws(
        _CRLF, *(concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    )


def build_page_records(
    pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one response record per row: `record_no` (the `page_id`), `head` and `payload` (the `html` in UTF-8).

    A null `html` becomes an empty payload, a null `url` becomes about:blank, and a null `page_id` omits
    the Page-ID field. Line breaks in a URL are percent-encoded. The record id is derived deterministically
    from the row, so a retried task writes the same bytes and duplicate rows produce identical records.
    Other columns are ignored.
    """
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", payload_digest("payload"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = concat(
        lit(f"HTTP/1.1 200 OK{_CRLF}"),
        _format_header_lines(http_fields),
        lit(_BLANK_LINE),
    )
    row_hash = md5(to_json(struct("page_id", "url", "digest", lit(captured_at))))
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    warc_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": regexp_replace(
            row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length("payload"),
    }
    head = concat(
        lit(f"WARC/1.1{_CRLF}"),
        _format_header_lines(warc_fields),
        lit(_BLANK_LINE),
        http_header,
    )
    return payloads.select(
        col("page_id").alias("record_no"), head.cast("binary").alias("head"), "payload"
    )


def build_revisit_head(head: Column | str, original_head: Column | str) -> Column:
    """Rewrite a response's `head` as a revisit that refers to the response with `original_head`."""
    http_header = substr(
        decode(head, _HEADER_ENCODING),
        length(_warc_header(head)) + len(_BLANK_LINE) + 1,
    )
    overrides = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": header_field(original_head, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": header_field(original_head, "WARC-Target-URI"),
        "WARC-Refers-To-Date": header_field(original_head, "WARC-Date"),
        "WARC-Truncated": "length",
        "Content-Length": length(http_header),
    }
    base_header = regexp_replace(
        _warc_header(head),
        rf"(?i)\r\n(?:WARC-Block-Digest|{'|'.join(overrides)}):[^\r\n]*",
        "",
    )
    return encode(
        concat(
            base_header,
            lit(_CRLF),
            _format_header_lines(overrides),
            lit(_BLANK_LINE),
            http_header,
        ),
        _HEADER_ENCODING,
    )


def _write_file(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/{task_files.new_file_name('warc.gz')}"
    with task_files.create(path) as sink:
        for batch in chain([first_batch], batches):
            for head, payload in zip(batch["head"], batch["payload"]):
                sink.write(
                    gzip.compress(
                        head.as_py() + (payload.as_py() or b"") + b"\r\n\r\n",
                        level,
                        mtime=0,
                    )
                )
    yield pa.record_batch({"path": [path]})


def write_warc(records: DataFrame, folder: str, gzip_level: int = 4) -> DataFrame:
    """Write one file per task, with one gzip member per record, and return the saved manifest of file paths.

    Null payloads are written as empty, and rows with a null head are skipped. Empty input produces no files.
    """
    output = OutputFolder(
        records.sparkSession, filesystem.qualify_path(records.sparkSession, folder)
    )
    valid_records = records.select("head", "payload").filter("head IS NOT NULL")
    return output.save(
        "manifest",
        valid_records.mapInArrow(
            partial(_write_file, output.root, gzip_level), "path string"
        ),
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the head and payload of each record in an uncompressed WARC stream. Corrupt data raises `ValueError`."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}.")
        lines = [line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"This WARC record is cut off or has a wrong length: {header[:400]!r}"
            )
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        http_header, blank_line, payload = (
            block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
        )
        yield header + http_header + blank_line, payload


def _read_files(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in listing):
        with task_files.open_file(path) as source:
            stream = io.BufferedReader(
                pa.CompressedInputStream(source, "gzip")
                if path.endswith(".gz")
                else source
            )
            for record_no, (head, payload) in enumerate(parse_records(stream)):
                rows.append(
                    {
                        "path": path,
                        "record_no": record_no,
                        "head": head,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every WARC file in a folder written by another tool."""
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path")


def read_warc(listing: DataFrame) -> DataFrame:
    """Read the records of each listed `path` (uncompressed or .gz), with their `record_no` in the file.

    The listing comes from `write_warc` or `list_files`. Files are streamed, so only a single record
    must fit in memory. Spark estimates the result's size from the listing, so write it to a table
    before joining. Corrupt data fails the job; use `salvage_warc` to skip past it.
    """
    paths = task_files.repartition_files(listing.select("path"))
    return paths.mapInArrow(
        _read_files, "path string, record_no bigint, head binary, payload binary"
    )
