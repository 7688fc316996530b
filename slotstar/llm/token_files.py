"""Read and write training token ids as Arrow stream files of fixed-length sequences.

Documents are sorted by id, tokenized, terminated with an EOS token and packed contiguously. Each row
of a file is one sequence:

- `input_ids` and `attention_mask`: fixed-size lists. Only the last sequence in a file is padded;
- `doc_ids` and `doc_ends`: the documents that end in this sequence, and their end offsets within it.

Batches are uncompressed, so memory-mapping a file gives zero-copy access to any sequence. A Parquet
`manifest` lists the files with their first token, first sequence and batch offsets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, xxhash64
from tokenizers import Tokenizer

from slotstar.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    to_list_array,
    chunk_by_size,
)
from slotstar.llm.bulk_tokenizer import BulkTokenizer, supports_segmentation
from slotstar.llm.columns import null_to_empty
from slotstar.llm.sized_ranges import sort_into_ranges
from slotstar.sources import filesystem, task_files
from slotstar.sources.outputs import OutputFolder

_MANIFEST = "manifest"
_TOKENS_PER_BATCH = 2**20
_FILE_SUMMARY_SCHEMA = (
    "file string, n_tokens bigint, n_sequences bigint, batch_offsets array<bigint>"
)


@dataclass(frozen=True)
class _Run:
    """A contiguous run of token ids, with the ids and end offsets of the documents that end in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    doc_ends: np.ndarray

    def __add__(self, other: "_Run") -> "_Run":
        doc_ends = np.append(self.doc_ends, other.doc_ends + len(self.ids))
        return _Run(
            np.append(self.ids, other.ids),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            doc_ends,
        )

    def cut(self, size: int) -> tuple["_Run", "_Run"]:
        n_docs = np.searchsorted(self.doc_ends, size, "right")
        head = _Run(self.ids[:size], self.doc_ids[:n_docs], self.doc_ends[:n_docs])
        return head, _Run(
            self.ids[size:], self.doc_ids[n_docs:], self.doc_ends[n_docs:] - size
        )


@dataclass(frozen=True)
class _FileWriter:
    """Tokenizes the sorted documents of one partition and writes them to a single file."""

    folder: str
    definition: str
    cut_texts: bool
    end_id: int
    id_type: type
    sequence_length: int

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
        tokenizer = BulkTokenizer(self.definition, self.cut_texts)
        for batch in batches:
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), 2 * CHUNK_BYTES
            ):
                ids, offsets = tokenizer.encode(batch["text"][chunk])
                doc_ends = (offsets + np.arange(len(offsets)))[1:]
                yield _Run(
                    np.insert(ids.astype(self.id_type), offsets[1:], self.end_id),
                    batch["doc_id"][chunk],
                    doc_ends,
                )

    def _sequences(self, run: _Run) -> pa.RecordBatch:
        length = self.sequence_length
        padded = np.pad(
            run.ids, (0, -len(run.ids) % length), constant_values=self.end_id
        )
        eos_rows, eos_positions = np.divmod(run.doc_ends - 1, length)
        docs_per_row = np.bincount(eos_rows, minlength=len(padded) // length)
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(run.ids), length
                ),
                "doc_ids": to_list_array(run.doc_ids, docs_per_row),
                "doc_ends": to_list_array(
                    (eos_positions + 1).astype(np.int32), docs_per_row
                ),
            }
        )

    def _batched(self, runs: Iterator[_Run]) -> Iterator[_Run]:
        """Rechunk the runs to a fixed batch size. Only the last batch may be shorter."""
        batch_size = (
            max(1, _TOKENS_PER_BATCH // self.sequence_length) * self.sequence_length
        )
        buffer = None
        for run in runs:
            buffer = run if buffer is None else buffer + run
            while len(buffer.ids) > batch_size:
                full_batch, buffer = buffer.cut(batch_size)
                yield full_batch
        if buffer is not None:
            yield buffer

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = self._batched(self._encoded(batches))
        if (first_run := next(runs, None)) is None:
            return
        file_name = task_files.new_file_name("arrows")
        schema = self._sequences(first_run).schema
        n_tokens, offsets = 0, [schema.serialize().size]
        with task_files.create(f"{self.folder}/{file_name}") as sink, pa.ipc.new_stream(
            sink, schema
        ) as stream:
            for run in chain([first_run], runs):
                stream.write_batch(self._sequences(run))
                n_tokens += len(run.ids)
                offsets.append(sink.tell())
        n_sequences = math.ceil(n_tokens / self.sequence_length)
        summary = {
            "file": file_name,
            "n_tokens": n_tokens,
            "n_sequences": n_sequences,
            "batch_offsets": offsets,
        }
        yield pa.RecordBatch.from_pylist([summary])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    text_bytes_per_file: int = 64 * 2**20,
) -> DataFrame:
    """Write the tokenized documents under `folder` and return the manifest, with one row per file.

    A file's text exceeds `text_bytes_per_file` by at most its last document and any duplicates of that row.
    The manifest is written last and overwrites any previous one, leaving the earlier files orphaned.
    Null or empty text produces only the EOS token `end_id`. Null `doc_id` values sort first. Rows with
    duplicate ids are all written, ordered by text hash. Long texts are never truncated and span multiple
    sequences within one file. Other columns are ignored, and empty input produces no files.
    """
    output = OutputFolder(
        docs.sparkSession, filesystem.qualify_path(docs.sparkSession, folder)
    )
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.uint16 if max_token_id < 2**16 else np.uint32
    writer = _FileWriter(
        output.root,
        tokenizer_json,
        supports_segmentation(tokenizer_json),
        end_id,
        id_type,
        sequence_length,
    )

    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    sort_key = struct("doc_id", xxhash64("text").alias("hash"))
    row_bytes = octet_length("text").cast("bigint") + 1
    sorted_texts = sort_into_ranges(texts, sort_key, row_bytes, text_bytes_per_file)

    running_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_columns = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(running_window) - col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    return output.save(
        _MANIFEST,
        sorted_texts.mapInArrow(writer.write, _FILE_SUMMARY_SCHEMA).withColumns(
            offset_columns
        ),
    )


class TokenFile:
    """Random-access reader for one token file, given its path (including the scheme) and `batch_offsets`."""

    def __init__(self, path: str, batch_offsets: list[int]):
        self._source = task_files.open_file(path)
        self._offsets = batch_offsets
        self._schema = pa.ipc.read_schema(self._source.read_buffer(batch_offsets[0]))
        self._batch_rows = len(self.batch(0))

    def batch(self, batch_idx: int) -> pa.RecordBatch:
        self._source.seek(self._offsets[batch_idx])
        message = self._source.read_buffer(
            self._offsets[batch_idx + 1] - self._offsets[batch_idx]
        )
        return pa.ipc.read_record_batch(message, self._schema)

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self.batch, range(len(self._offsets) - 1))

    def __getitem__(self, sequence_idx: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_idx, row_idx = divmod(sequence_idx, self._batch_rows)
        batch = self.batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )


def _read_documents(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        start = entry["first_token"]
        pending_ids = np.empty(0, "<u4")
        for batch in TokenFile(
            f"{folder}/{entry['file']}", entry["batch_offsets"]
        ).batches():
            sequences = batch["input_ids"]
            doc_ends = batch["doc_ends"]
            row_starts = (
                len(pending_ids)
                + doc_ends.value_parent_indices().to_numpy() * sequences.type.list_size
            )
            offsets = np.append(0, row_starts + doc_ends.flatten().to_numpy())
            unpadded = (
                sequences.flatten().filter(batch["attention_mask"].flatten()).to_numpy()
            )
            ids, pending_ids = np.split(
                np.concatenate([pending_ids, unpadded], dtype="<u4"), offsets[-1:]
            )
            columns = [
                batch["doc_ids"].flatten(),
                start + offsets[:-1],
                to_binary_array(ids.view(np.uint8), 4 * offsets[:-1]),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])
            start += len(ids)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`) and token `ids`, including the EOS token.

    The ids are packed as little-endian unsigned 32-bit integers, so Spark transfers them as one value.
    Spark estimates the result's size from the manifest, so write it to a table before joining.
    """
    output = OutputFolder(spark, filesystem.qualify_path(spark, folder))
    manifest = task_files.repartition_files(output.read(_MANIFEST))
    return manifest.mapInArrow(
        partial(_read_documents, output.root), "doc_id bigint, start bigint, ids binary"
    )
