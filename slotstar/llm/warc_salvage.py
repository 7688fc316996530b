"""Fault-tolerant reader for WARC files, which can be corrupt in real crawls. Unreadable byte ranges are quarantined."""

import io
import zlib
from collections.abc import Generator, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from slotstar.llm.batches import CHUNK_BYTES
from slotstar.llm.warc import parse_records
from slotstar.sources import task_files
from slotstar.sources.outputs import OutputFolder

# Records that declare a larger size are treated as corrupt.
MAX_RECORD_BYTES = 2**30

_READ_BYTES = 16 * 2**10
_RECORD_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_SCAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("path", "reason"), pa.string()),
        **dict.fromkeys(("record_no", "offset", "end"), pa.int64()),
        **dict.fromkeys(("head", "payload"), pa.binary()),
    }
)


class _FileSegment(io.RawIOBase):
    """A stream of a file's raw bytes from `offset`, or of the single decompressed gzip member starting there."""

    def __init__(self, source: pa.NativeFile, offset: int, compressed: bool):
        self._source, self.offset = source, offset
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if compressed else None

    def readable(self) -> bool:
        return True

    def _take(self, size: int) -> bytes:
        data = self._source.read_at(
            min(size, self._source.size() - self.offset), self.offset
        )
        self.offset += len(data)
        return data

    def _inflate(self, size: int) -> bytes:
        data = b""
        while not data and not self._inflater.eof:
            if not (chunk := self._take(_READ_BYTES)):
                raise ValueError("This gzip member is cut off.")
            data = self._inflater.decompress(chunk, size)
            self.offset -= len(
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
        return data

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflate(len(buffer)) if self._inflater else self._take(len(buffer))
        buffer[: len(data)] = data
        return len(data)


class _BoundedReader(io.BufferedReader):
    def read(self, size: int) -> bytes:
        if size > MAX_RECORD_BYTES:
            raise ValueError(f"This WARC record claims {size} bytes.")
        return super().read(size)


def _read_valid_records(
    source: pa.NativeFile, offset: int, compressed: bool
) -> Generator[dict, None, tuple[int, str]]:
    """Yield records from `offset` until corruption or EOF, then return the stop offset and any error message."""
    try:
        while offset < source.size():
            segment, pending_records = _FileSegment(source, offset, compressed), []
            for header, payload in parse_records(_BoundedReader(segment)):
                # Buffer the last record of a gzip member until the member's checksum is verified.
                pending_records.append({"head": header, "payload": payload})
                if len(pending_records) > compressed:
                    yield pending_records.pop(0)
                offset += (
                    0 if compressed else len(header) + len(payload) + len(_RECORD_END)
                )
            yield from pending_records
            offset = segment.offset
    except (ValueError, zlib.error) as error:
        return offset, str(error)
    return offset, ""


def _find(source: pa.NativeFile, marker: bytes, offset: int) -> int:
    for start in range(offset, source.size(), _READ_BYTES):
        if (
            index := source.read_at(
                min(_READ_BYTES + len(marker), source.size() - start), start
            ).find(marker)
        ) >= 0:
            return start + index
    return source.size()


def _scan_file(path: str) -> Iterator[dict]:
    with task_files.open_file(path) as source:
        resume_offset, compressed = 0, path.endswith(".gz")
        while resume_offset < source.size():
            offset, reason = yield from _read_valid_records(
                source, resume_offset, compressed
            )
            resume_offset = _find(
                source, _GZIP_START if compressed else _RECORD_START, offset + 1
            )
            if reason:
                yield {"offset": offset, "end": resume_offset, "reason": reason}


def _scan_files(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in listing for path in batch["path"].to_pylist()):
        for record_no, row in enumerate(_scan_file(path)):
            rows.append({"path": path, "record_no": record_no, **row})
            buffered_bytes += sum(
                len(row.get(name, "")) for name in ("head", "payload", "reason")
            )
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def salvage_warc(listing: DataFrame, output: OutputFolder) -> DataFrame:
    """Read records like `read_warc`, but skip corrupt data and resume at the next record.

    Each skipped byte range consumes a `record_no` and is logged to `quarantine/warc` with its `path`,
    `offset`, exclusive `end` and `reason`. Compressed files resume at the next gzip member, which by
    convention is the next record.
    """
    paths_df = task_files.repartition_files(listing.select("path"))
    scanned_df = output.stage(
        "warc", paths_df.mapInArrow(_scan_files, from_arrow_schema(_SCAN_SCHEMA))
    )
    output.save(
        "quarantine/warc",
        scanned_df.where("reason IS NOT NULL").select(
            "path", "offset", "end", "reason"
        ),
    )
    return scanned_df.where("reason IS NULL").select(
        "path", "record_no", "head", "payload"
    )
