"""Split a benchmark into words once and store it in blocks that every corpus shard can read."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotstar.llm.batches import hash_values, to_list_array, chunk_by_size
from slotstar.llm.columns import null_to_empty
from slotstar.llm.words import LOWERCASE_ALPHANUMERIC_RULE, Words, split_words
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.task_files import open_file

BLOCK_BYTES = 4 * 2**20

_BLOCK_SCHEMA = "item_ids array<string>, vocabulary array<binary>, ids binary, offsets binary, hashes binary"
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def window_hashes(words: Words, window: int) -> np.ndarray:
    """Hash the n-gram of `window` words starting at each word. Hashes that cross a text boundary are invalid."""
    padded_hashes = np.append(
        hash_values(words.vocabulary)[words.ids], np.zeros(window, np.uint64)
    )
    rolling_hashes = np.zeros(len(words.ids), np.uint64)
    for offset in range(window):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded_hashes[offset : offset - window]
    return rolling_hashes


@dataclass(frozen=True)
class ItemBlock:
    """A block of benchmark items sorted by `item_ids`, with their `words` and n-gram `hashes`."""

    item_ids: pa.Array
    words: Words
    hashes: np.ndarray


def _build_item_blocks(
    window: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            words = split_words(batch["text"][chunk], LOWERCASE_ALPHANUMERIC_RULE)
            text_fields = {
                "item_ids": batch["item_id"][chunk],
                "vocabulary": words.vocabulary.cast(pa.binary()),
            }
            numeric_fields = {
                "ids": words.ids,
                "offsets": words.offsets,
                "hashes": window_hashes(words, window),
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, [len(values)])
                    for name, values in text_fields.items()
                }
                | {name: [values.tobytes()] for name, values in numeric_fields.items()}
            )


@dataclass(frozen=True)
class StoredBenchmark:
    """Block `files` holding all benchmark items, sorted by ID as a string and hashed for one `window` size."""

    files: Sequence[str]
    window: int

    @classmethod
    def of(cls, benchmark: DataFrame, window: int) -> "StoredBenchmark":
        items = benchmark.select(
            col("item_id").cast("string"), null_to_empty("text").alias("text")
        ).distinct()
        blocks = items.orderBy("item_id", "text").mapInArrow(
            partial(_build_item_blocks, window, BLOCK_BYTES), _BLOCK_SCHEMA
        )
        files = (
            OutputFolder(benchmark.sparkSession).save("benchmark", blocks).inputFiles()
        )
        return cls(
            [unquote(uri) for uri in sorted(files, key=lambda uri: (len(uri), uri))],
            window,
        )

    def blocks(self) -> Iterator[ItemBlock]:
        for path in self.files:
            with open_file(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(1, use_threads=False):
                    item_ids, vocabulary, *packed_fields = (
                        column[0] for column in batch.columns
                    )
                    ids, offsets, hashes = map(
                        np.frombuffer,
                        (field.as_py() for field in packed_fields),
                        ("i4", "i8", "u8"),
                    )
                    yield ItemBlock(
                        item_ids.values, Words(ids, offsets, vocabulary.values), hashes
                    )
