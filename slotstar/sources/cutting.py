"""Find record boundaries in a byte range of a delimited text file, in linear time and bounded memory.

A quote opens a quoted field only at the start of a field, and only if the next unescaped (not doubled) quote
is at the end of a field. Any other quote is a literal and does not escape line breaks. A stray quote therefore
corrupts only its own record, unless the next quote happens to be in a valid closing position.

The end of a record depends only on its first `max_record_bytes`. A reader can therefore start at any
record boundary and produce the same records as a sequential read of the whole file.
"""

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

# Number of bytes retained from an oversized record to help identify it.
EXCERPT_BYTES = 1024

_INITIAL_WINDOW_BYTES = 4096
_LINE_END, _CONTENT, _QUOTE = map(re.compile, (rb"[\r\n]", rb"[^\r\n]", b'"'))


@dataclass(frozen=True)
class RecordSyntax:
    """Separator, encoding and multiline options for a delimited file.

    A file uses the first of `separators` found in its first non-empty line, falling back to the last.
    If `line_breaks` is false, quoted fields cannot span lines and each line is a record.
    """

    separators: tuple[str, ...] = (",",)
    encoding: str = "ISO-8859-1"
    line_breaks: bool = True

    def __post_init__(self) -> None:
        chars = (*self.separators, '"', "\r", "\n")
        if not all(
            len(char.encode()) == 1
            and char.encode().decode(self.encoding, "ignore") == char
            for char in chars
        ):
            raise ValueError(
                "Separators must be single ASCII characters, in an encoding that extends ASCII."
            )


@dataclass(frozen=True)
class ReadSizes:
    """Size limits for reading a file.

    Each task reads `range_bytes` and emits `block_bytes` at a time. Neither setting affects the results.
    A quoted field must close within `max_record_bytes` of its record's start, and no record may be longer.
    """

    range_bytes: int = 64 * 2**20
    block_bytes: int = 256 * 2**10
    max_record_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if min(self.range_bytes, self.block_bytes, self.max_record_bytes) < 1:
            raise ValueError("Ranges, blocks and records need at least one byte.")


DEFAULT_SIZES = ReadSizes()


class Run(NamedTuple):
    """A chunk of consecutive records and its exclusive end offset. If `too_long`, it holds one truncated record."""

    records: list[bytes]
    end: int
    too_long: bool = False


def _record_patterns(separator: str, line_breaks: bool) -> list[re.Pattern]:
    """Compile record patterns for a partial window, which may end inside a quoted field, and for a complete one."""
    if not line_breaks:
        return [re.compile(rb"[^\r\n]++")] * 2
    field_char = rf"[^{re.escape(separator)}\r\n]"
    opening = rf'(?<!{field_char})"(?:[^"]++|"")*+'
    closing = rf'"(?!{field_char})'
    return [
        re.compile(rf'(?:[^"\r\n]++|{opening}(?:{closing}{or_end})|")++'.encode())
        for or_end in (r"|\Z", "")
    ]


class TextFile:
    """An open file with its detected `separator` and `header` (the first record). Empty lines are skipped."""

    def __init__(
        self,
        source: pa.NativeFile,
        syntax: RecordSyntax,
        sizes: ReadSizes = DEFAULT_SIZES,
    ):
        self._source = source
        self.size = source.size()
        self._limit = sizes.max_record_bytes
        self._block_bytes = min(sizes.block_bytes, self._limit)
        has_bom = self._read(0, len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        self._header_start = start = self._find(
            _CONTENT, has_bom * len(codecs.BOM_UTF8), self.size
        )

        first_line = self._read(
            start, self._find(_LINE_END, start, start + self._limit)
        )
        self.separator = next(
            (sep for sep in syntax.separators if sep.encode() in first_line),
            syntax.separators[-1],
        )
        self._unsure, self._sure = _record_patterns(self.separator, syntax.line_breaks)
        self.header = self._record_at(start) if first_line else b""

    def _read(self, start: int, end: int) -> bytes:
        return (
            self._source.read_at(min(end, self.size) - start, start)
            if start < self.size
            else b""
        )

    def blocks(self, start: int, end: int) -> Iterator[bytes]:
        return (
            self._read(pos, min(pos + self._block_bytes, end))
            for pos in range(start, end, self._block_bytes)
        )

    def _find(self, byte_pattern: re.Pattern, start: int, end: int) -> int:
        """Return the offset of the first matching byte in [start, end), or `end` capped at the file size."""
        for block in self.blocks(start, min(end, self.size)):
            if match := byte_pattern.search(block):
                return start + match.start()
            start += len(block)
        return start

    def _record_at(self, start: int, assumed: bytes = b"") -> bytes:
        """Read one record with `assumed` prepended, growing the window until the record fits or exceeds the limit."""
        window_bytes = _INITIAL_WINDOW_BYTES
        while window_bytes <= self._limit and start + window_bytes < self.size:
            window = assumed + self._read(start, start + window_bytes)
            if (match := self._unsure.match(window)).end() < len(window):
                return match[0]
            window_bytes *= 4
        return self._sure.match(assumed + self._read(start, start + self._limit + 1))[0]

    def _single_run(self, start: int) -> Run:
        record = self._record_at(start)
        if len(record) <= self._limit:
            return Run([record], start + len(record))
        return Run(
            [record[:EXCERPT_BYTES]],
            self._find(_LINE_END, start + len(record), self.size),
            too_long=True,
        )

    def runs(self, start: int, end: int) -> Iterator[Run]:
        """Yield chunks of the non-header records that begin in [start, end). `start` must not be inside a record."""
        if start <= self._header_start:
            has_header = self._header_start < min(end, self.size)
            start = self._single_run(self._header_start).end if has_header else end
        while start < min(end, self.size):
            block = self._read(start, min(start + self._block_bytes, end))
            records = self._unsure.findall(block)
            consumed_bytes = len(block) - (
                len(records.pop()) if records and block.endswith(records[-1]) else 0
            )
            chunk = (
                Run(records, start + consumed_bytes)
                if consumed_bytes
                else self._single_run(start)
            )
            if chunk.records:
                yield chunk
            start = chunk.end

    def count(self, start: int, end: int) -> tuple[int, int]:
        """Return the number of records that `runs` yields and the offset at which to start reading the next range."""
        total, next_offset = 0, max(start, end)
        if start <= self._header_start < min(end, self.size):
            next_offset = max(end, self._single_run(self._header_start).end)
        for chunk in self.runs(start, end):
            total = total + len(chunk.records)
            next_offset = max(end, chunk.end)
        return total, next_offset

    def entries(self, start: int, end: int) -> Iterator[int]:
        """Yield a range's candidate start offsets, assuming its first line break is outside quotes, then inside."""
        line_end = self._find(_LINE_END, start - 1, end) if start else 0
        yield max(start, line_end)
        if start and self._find(_QUOTE, line_end, end) < end:
            yield max(
                start, line_end + len(self._record_at(line_end, assumed=b'"')) - 1
            )
