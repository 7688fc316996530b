"""Decompress text files to shared scratch storage so that their byte ranges can be read in parallel.

Compressed streams are not splittable, so each file is decompressed block by block in a single task.
This is far cheaper than splitting and parsing its records, which is then distributed across all tasks.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from slotstar.session import pin, scratch_path
from slotstar.sources import filesystem, task_files

# Compression codec and magic bytes for each file extension.
COMPRESSION_FORMATS = {
    "gz": ("gzip", b"\x1f\x8b"),
    "bz2": ("bz2", b"BZh"),
    "zst": ("zstd", b"\x28\xb5\x2f\xfd"),
}

# Arrow's messages for corrupt compressed data. Anything else is a storage error, which fails the task so it is retried.
_CORRUPTION_PATTERN = re.compile(
    r"Truncated compressed stream|zlib inflate failed|(bz2|ZSTD) decompress failed"
)

_BLOCK_BYTES = 2**20
_LISTING_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("file_name", "kind", "path", "damage"), pa.string()),
        "size_bytes": pa.int64(),
    }
)


class DecompressionResult(NamedTuple):
    """The result of decompressing a file. `path` is None if the input is uncompressed or corrupt (see `damage`)."""

    size_bytes: int
    path: str | None = None
    damage: str | None = None


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a folder path for decompressed files that all executors can access. It is created on first write."""
    return filesystem.qualify_path(spark, scratch_path(spark))


def decompress_file(
    file_name: str, source: pa.NativeFile, folder: str
) -> DecompressionResult:
    """Decompress a file into `folder` if both its extension and magic bytes match a codec. Must run in a task.

    A corrupt file is rejected entirely, since a checksum failure does not identify which bytes are wrong.
    """
    codec, magic_bytes = COMPRESSION_FORMATS.get(
        file_name.rpartition(".")[2].lower(), (None, b"")
    )
    if (
        codec is None
        or source.size() < len(magic_bytes)
        or source.read_at(len(magic_bytes), 0) != magic_bytes
    ):
        return DecompressionResult(source.size())
    path = f"{folder}/{task_files.new_file_name('txt')}"
    size = 0
    try:
        with pa.CompressedInputStream(
            source.get_stream(0, source.size()), codec
        ) as stream:
            with task_files.create(path) as target:
                while block := stream.read(_BLOCK_BYTES):
                    size += target.write(block)
    except OSError as error:
        if not _CORRUPTION_PATTERN.match(str(error)):
            raise
        return DecompressionResult(source.size(), damage=str(error))
    return DecompressionResult(size, path)


def decompress_stored_files(files_df: DataFrame) -> DataFrame:
    """Decompress any compressed files, updating `path` and `size_bytes`. Corrupt files only have `damage` set."""
    columns = _LISTING_SCHEMA.names
    listing_df = files_df.withColumn("damage", lit(None).cast("string"))
    is_compressed = lower(substring_index("file_name", ".", -1)).isin(
        list(COMPRESSION_FORMATS)
    )
    compressed_df = listing_df.where(is_compressed).select(columns)
    plain_df = listing_df.where(~is_compressed).select(columns)
    if compressed_df.isEmpty():
        return plain_df
    scratch_folder = new_scratch_folder(files_df.sparkSession)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with task_files.open_file(file["path"]) as source:
                result = decompress_file(file["file_name"], source, scratch_folder)
            yield pa.RecordBatch.from_pylist(
                [{**file, **result._asdict(), "path": result.path or file["path"]}],
                _LISTING_SCHEMA,
            )

    return plain_df.union(
        pin(
            task_files.repartition_files(compressed_df).mapInArrow(
                decompress, from_arrow_schema(_LISTING_SCHEMA)
            )
        )
    )
