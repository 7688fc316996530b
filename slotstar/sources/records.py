"""Read text files as chunks of records, splitting large files into byte ranges that are read in parallel.

Python only finds the record boundaries; the JVM splits the records into fields. Numbering the records
of a file with multiple ranges takes three steps, none of which shuffles any text:

1. Count the records in every range but the last, for both possible quote states at the start of the range.
2. Accumulate the counts per file to get the offset and number of each range's first record.
3. Read the records that start in each range.

Compressed files are decompressed first, and then read like any other file.
"""

import hashlib
import math
import struct
from collections.abc import Iterable, Iterator, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from slotstar.session import shuffle_width
from slotstar.sources import task_files, unpacking
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes, RecordSyntax, TextFile

DIGEST_WORDS = 4

_ROWS_PER_BATCH = 10_000

# Estimated cost of opening a file, in bytes read, so that no task is assigned too many small files.
_FILE_OPEN_COST_BYTES = 2**20

_FILE_FIELDS = {"file_name": pa.string(), "kind": pa.string()}
_STORED_FILE_FIELDS = {**_FILE_FIELDS, "path": pa.string(), "damage": pa.string()}
_RANGE_FIELDS = {
    **_STORED_FILE_FIELDS,
    **dict.fromkeys(("size_bytes", "start", "end"), pa.int64()),
}
_COUNTED_RANGE_SCHEMA = pa.schema(
    {**_RANGE_FIELDS, "outcomes": pa.map_(pa.int64(), pa.list_(pa.int64()))}
)
_ALIGNED_RANGE_SCHEMA = pa.schema(
    {**_RANGE_FIELDS, "entry": pa.int64(), "first_no": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        "separator": pa.string(),
        "header": pa.string(),
        "first_no": pa.int64(),
        "records": pa.list_(pa.string()),
        "fault": pa.string(),
        "size_bytes": pa.int64(),
        "digest": pa.list_(pa.int64()),
    }
)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, batch_size: int = _ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


@dataclass(frozen=True)
class RecordReader:
    """Reads landed files whose kind is listed in `syntaxes`.

    The counting pass is skipped when `numbered` is false and records cannot contain line breaks.
    """

    syntaxes: Mapping[str, RecordSyntax]
    sizes: ReadSizes = DEFAULT_SIZES
    numbered: bool = True
    with_digests: bool = False

    def _open(self, source: pa.NativeFile, kind: str) -> TextFile:
        return TextFile(source, self.syntaxes[kind], self.sizes)

    def _record_runs(self, text_file: TextFile, byte_range: dict) -> Iterator[dict]:
        encoding = self.syntaxes[byte_range["kind"]].encoding
        layout = {
            "separator": text_file.separator,
            "header": text_file.header.decode(encoding, "replace"),
        }
        offset = (
            byte_range["entry"]
            if "entry" in byte_range
            else next(text_file.entries(byte_range["start"], byte_range["end"]))
        )
        first_record_no = byte_range.get("first_no", 1)
        for chunk in text_file.runs(offset, byte_range["end"]):
            records = [record.decode(encoding, "replace") for record in chunk.records]
            error_code = "record_too_long" if chunk.too_long else None
            yield {
                **layout,
                "first_no": first_record_no,
                "records": records,
                "fault": error_code,
            }
            first_record_no += len(records)

    def _cut(self, text_file: TextFile, byte_range: dict) -> Iterator[dict]:
        file_info = {name: byte_range[name] for name in _FILE_FIELDS}
        if not byte_range["damage"]:
            yield from (
                {**file_info, **chunk}
                for chunk in self._record_runs(text_file, byte_range)
            )
        elif byte_range["start"] == 0:
            error_fields = {
                "first_no": 1,
                "records": [byte_range["damage"]],
                "fault": "damaged_archive",
            }
            yield {
                **file_info,
                "separator": text_file.separator,
                "header": "",
                **error_fields,
            }

        for start in (
            range(
                byte_range["start"], max(byte_range["end"], 1), self.sizes.range_bytes
            )
            if self.with_digests
            else ()
        ):
            end = min(start + self.sizes.range_bytes, text_file.size)
            hasher = hashlib.sha256(start.to_bytes(8))
            for block in text_file.blocks(start, end):
                hasher.update(block)
            yield {
                **file_info,
                "size_bytes": end - start,
                "digest": struct.unpack(f">{DIGEST_WORDS}q", hasher.digest()),
            }

    def _count_ranges(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def count_records(byte_range: dict) -> dict:
            with task_files.open_file(byte_range["path"]) as source:
                text_file = self._open(source, byte_range["kind"])
                offsets = set(text_file.entries(byte_range["start"], byte_range["end"]))
                return {
                    **byte_range,
                    "outcomes": [
                        (offset, text_file.count(offset, byte_range["end"]))
                        for offset in offsets
                    ],
                }

        return _to_record_batches(
            map(count_records, _iter_rows(batches)), _COUNTED_RANGE_SCHEMA
        )

    def _follow(self, byte_ranges: Iterator[dict]) -> Iterator[dict]:
        """For each of a file's counted ranges, in order, yield the next range with its `entry` offset and `first_no`."""
        offset, first_record_no = 0, 1
        for byte_range in byte_ranges:
            count_result = (
                (0, offset)
                if offset >= byte_range["end"]
                else dict(byte_range["outcomes"]).get(offset)
            )
            if count_result is None:
                # A record that hit the size limit can end at an offset that neither quote state predicted.
                with task_files.open_file(byte_range["path"]) as source:
                    count_result = self._open(source, byte_range["kind"]).count(
                        offset, byte_range["end"]
                    )
            first_record_no = first_record_no + count_result[0]
            offset = count_result[1]
            end = min(
                byte_range["end"] + self.sizes.range_bytes, byte_range["size_bytes"]
            )
            yield {
                **byte_range,
                "start": byte_range["end"],
                "end": end,
                "entry": offset,
                "first_no": first_record_no,
            }

    def _chain_ranges(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        by_path = groupby(_iter_rows(batches), itemgetter("path"))
        return _to_record_batches(
            (aligned for _, ranges in by_path for aligned in self._follow(ranges)),
            _ALIGNED_RANGE_SCHEMA,
        )

    def _read_ranges(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for byte_range in _iter_rows(batches):
            with task_files.open_file(byte_range["path"]) as source:
                yield from _to_record_batches(
                    self._cut(self._open(source, byte_range["kind"]), byte_range),
                    _CHUNK_SCHEMA,
                    1,
                )

    def _runs_of_stored(self, files_df: DataFrame) -> DataFrame:
        range_size = lit(self.sizes.range_bytes).cast("bigint")
        starts = explode(
            sequence(lit(0), greatest(files_df["size_bytes"] - 1, lit(0)), range_size)
        )
        ranges_df = files_df.withColumn("start", starts).withColumn(
            "end", least(col("start") + range_size, "size_bytes")
        )
        ranges_df = ranges_df.select(*_RANGE_FIELDS)
        n_ranges, n_boundaries, total_bytes = ranges_df.selectExpr(
            "count(*)", "count_if(start > 0)", "sum(end - start)"
        ).first()
        n_tasks_by_size = math.ceil(
            (total_bytes + n_ranges * _FILE_OPEN_COST_BYTES) / DEFAULT_SIZES.range_bytes
        )
        n_tasks = min(
            n_ranges, max(n_tasks_by_size, shuffle_width(files_df.sparkSession))
        )

        if n_boundaries and (
            self.numbered
            or any(syntax.line_breaks for syntax in self.syntaxes.values())
        ):
            non_final_df = ranges_df.where("end < size_bytes").repartition(
                min(n_tasks, n_boundaries)
            )
            counted_df = non_final_df.mapInArrow(
                self._count_ranges, from_arrow_schema(_COUNTED_RANGE_SCHEMA)
            )
            sorted_df = counted_df.repartition("path").sortWithinPartitions(
                "path", "start"
            )
            initial_df = ranges_df.where("start = 0").selectExpr(
                "*", "0L AS entry", "1L AS first_no"
            )
            ranges_df = initial_df.unionByName(
                sorted_df.mapInArrow(
                    self._chain_ranges, from_arrow_schema(_ALIGNED_RANGE_SCHEMA)
                )
            )
        return ranges_df.repartition(n_tasks).mapInArrow(
            self._read_ranges, from_arrow_schema(_CHUNK_SCHEMA)
        )

    def _runs_of_held(self, files_df: DataFrame) -> DataFrame:
        """Split each file stored inline in `file_bytes` in the task that scans it, then repartition the chunks."""
        scratch_folder = unpacking.new_scratch_folder(files_df.sparkSession)

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_name, kind, source in task_files.open_landed_files(batches):
                size, path, error = unpacking.decompress_file(
                    file_name, source, scratch_folder
                )
                full_range = {
                    "file_name": file_name,
                    "kind": kind,
                    "damage": error,
                    "start": 0,
                    "end": size,
                }
                with (
                    task_files.open_file(path) if path else nullcontext(source)
                ) as content:
                    yield from _to_record_batches(
                        self._cut(self._open(content, kind), full_range),
                        _CHUNK_SCHEMA,
                        1,
                    )

        return files_df.mapInArrow(
            read_chunks, from_arrow_schema(_CHUNK_SCHEMA)
        ).repartition("file_name", "first_no")

    def runs(self, files_df: DataFrame) -> DataFrame:
        """Return one row per chunk: the file's `separator` and `header`, and data `records` numbered from `first_no`.

        A chunk with a `fault` contains either an excerpt of an oversized record or a decompression error.
        If `with_digests` is set, each byte range of every file's decompressed text adds a row with no records,
        only its `size_bytes` and the SHA-256 `digest` of its offset and bytes.
        """
        known_df = files_df.where(files_df["kind"].isin(list(self.syntaxes)))
        paths_df = known_df.where("path IS NOT NULL")
        chunks_df = self._runs_of_held(known_df.where("file_bytes IS NOT NULL"))
        return (
            chunks_df
            if paths_df.isEmpty()
            else self._runs_of_stored(
                unpacking.decompress_stored_files(paths_df)
            ).unionByName(chunks_df)
        )
