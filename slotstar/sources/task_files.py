"""Executor-side file I/O on shared storage, for files that Spark has no suitable reader or writer for.

Each task attempt writes to a unique file name and emits that name as a row. Spark keeps the rows
of only one successful attempt per task, so the resulting file list acts as a commit manifest:
orphaned files from a lost executor are never listed or read.
"""

import uuid
from collections.abc import Iterator
from fnmatch import fnmatch
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

_LISTED_FILE_TYPES = (fs.FileType.File, fs.FileType.Directory)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def new_file_name(extension: str) -> str:
    """Generate a file name that is unique across task attempts and sorts by partition ID."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.{extension}"


def create(path: str) -> pa.NativeFile:
    arrow_fs, fs_path = _resolve(path)
    arrow_fs.create_dir(fs_path.rpartition("/")[0])
    return arrow_fs.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping on mounted storage and range reads elsewhere."""
    arrow_fs, fs_path = _resolve(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(arrow_fs, fs.LocalFileSystem)
        else arrow_fs.open_input_file(fs_path)
    )


def open_landed_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str, pa.NativeFile]]:
    """Yield the name, kind and open handle of each landed file, whether its row has inline bytes or a path."""
    for batch in batches:
        for name, kind, content, path in zip(
            *batch.select(["file_name", "kind", "file_bytes", "path"]).columns
        ):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_file(path.as_py())
            ) as source:
                yield name.as_py(), kind.as_py(), source


def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `path` and `size_bytes` of the immediate children of each input `path`. Folders have a null size.

    Unlike Spark's readers, this also lists empty files and names that start with an underscore or a dot.
    Only the checksum files that Hadoop writes alongside local files are excluded.
    """
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        arrow_fs, fs_path = _resolve(folder)
        entries = arrow_fs.get_file_info(fs.FileSelector(fs_path))
        included = [
            entry
            for entry in entries
            if entry.type in _LISTED_FILE_TYPES
            and not fnmatch(entry.base_name, ".*.crc")
        ]
        paths = pa.array(
            [f"{folder}/{entry.base_name}" for entry in included], pa.string()
        )
        sizes = pa.array(
            [entry.size if entry.is_file else None for entry in included], pa.int64()
        )
        yield pa.record_batch({"path": paths, "size_bytes": sizes})


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing by its file count, since it is small enough to otherwise run as a single task."""
    return files_df.repartition(max(1, files_df.count()))
