"""Compute the SHA-256 of each group's sorted list of integers without materializing the list."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slotstar.llm.batches import to_list_array

_GROUPS_PER_BATCH = 10_000


def _serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = pc.run_end_encode(batch["group"])
        ends = runs.run_ends.to_numpy()
        serialized = pc.binary_join(
            to_list_array(batch["value"].cast(pa.string()), np.diff(ends, prepend=0)),
            ",",
        )
        yield pa.record_batch(
            {
                "group": runs.values,
                "last": batch["value"].take(ends - 1),
                "piece": serialized,
            }
        )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, chunk in chunks:
            hasher.update(f",{chunk}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["group"].to_pylist(), batch["piece"].to_pylist())
    )
    digests = (
        {"group": group, "sha256": compute_digest(chunks)}
        for group, chunks in groupby(rows, itemgetter(0))
    )
    while batch_rows := list(islice(digests, _GROUPS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def compute_list_digests(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the hex `sha256` of each group's distinct integers, sorted ascending and joined by commas.

    `group_col` must be binary, and rows must be distinct and free of nulls. Rows are sorted and serialized
    in range partitions, so a large group is spread over many tasks. Only the hashing is sequential, and it
    processes one chunk at a time.
    """
    pairs = df.select(
        df[group_col].alias("group"), df[value_col].cast("bigint").alias("value")
    )
    chunks = pairs.orderBy("group", "value").mapInArrow(
        _serialize_chunks, "group binary, last bigint, piece string"
    )
    sorted_chunks = chunks.repartition("group").sortWithinPartitions("group", "last")
    return sorted_chunks.mapInArrow(
        _hash_chunks, "group binary, sha256 string"
    ).withColumnRenamed("group", group_col)
