"""Bloom filters over all of a table's hashes, or only the duplicates, used to prune rows before a shuffle.

The hash space is partitioned into shards of bounded size, and one task per shard builds both filters.
The filter broadcast to the executors is folded to at most `max_bytes`. Folding only adds false
positives, so the size limit can increase shuffle volume but never affects correctness.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from slotstar.llm.batches import to_list_array
from slotstar.session import pin

FILTER_BYTES = 128 * 2**20

_HASHES_PER_WORD = 4
_HASHES_PER_SHARD = _HASHES_PER_WORD * 2**20
_HASH_BATCH_SIZE = 4096
_SPARSE_BITS_PER_WORD = 8


def _get_shard_indices(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign shards by the top 20 bits, so that sorted hashes are also sorted by shard."""
    return ((hashes >> 44) * num_shards >> 20).astype(np.int32)


class BloomFilter:
    """Blocked Bloom filter with a power-of-two number of 64-bit words per shard. Each hash sets four bits in one word."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def _address(
        self, hashes: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        num_shards, width = self.words.shape
        hashes = hashes.view(np.uint64)
        bitmasks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12, 18)]
        )
        return (
            _get_shard_indices(hashes, num_shards),
            (hashes >> 24 & width - 1).astype(np.int64),
        ), bitmasks

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self._address(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, bitmasks = self._address(hashes)
        return self.words[word_indices] & bitmasks == bitmasks

    def shrink(self, max_width: int) -> None:
        """Fold the filter by ORing its two halves together while it is too wide or sparse."""
        while (width := self.words.shape[1]) > 1 and (
            width > max_width or self._is_sparse()
        ):
            self.words = self.words[:, : width // 2] | self.words[:, width // 2 :]

    def _is_sparse(self) -> bool:
        return np.bitwise_count(self.words).mean() < _SPARSE_BITS_PER_WORD


def build_bloom_filter(
    hashes: DataFrame, twice: bool, max_bytes: int = FILTER_BYTES
) -> Broadcast:
    """Build a `BloomFilter` from a single bigint column and broadcast its words. If `twice`, include only duplicates."""
    hashes = pin(hashes)
    sc = hashes.sparkSession.sparkContext
    num_hashes = hashes.count()
    num_shards = max(math.ceil(num_hashes / _HASHES_PER_SHARD), sc.defaultParallelism)
    width = 2 ** (num_hashes // num_shards // _HASHES_PER_WORD).bit_length()

    def group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group hashes by shard, emitting each at most twice per batch to limit skew from hot keys."""
        for batch in batches:
            unique_hashes, counts = np.unique(
                batch[0].to_numpy().view(np.uint64), return_counts=True
            )
            capped_hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
            shard_ids, sizes = np.unique(
                _get_shard_indices(capped_hashes, num_shards), return_counts=True
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "hashes": to_list_array(capped_hashes.view(np.int64), sizes),
                }
            )

    def build_shard_filter(shard_table: pa.Table) -> pa.Table:
        seen_filter, duplicate_filter = (
            BloomFilter(np.zeros((1, width), np.uint64)) for _ in range(2)
        )
        shard_hashes = pc.list_flatten(shard_table["hashes"]).to_numpy()
        for start in range(0, len(shard_hashes), _HASH_BATCH_SIZE):
            unique_hashes, counts = np.unique(
                shard_hashes[start : start + _HASH_BATCH_SIZE], return_counts=True
            )
            duplicate_filter.add(
                unique_hashes[(counts > 1) | seen_filter.may_hold(unique_hashes)]
            )
            seen_filter.add(unique_hashes)
        shard_filter = duplicate_filter if twice else seen_filter
        shard_filter.shrink(max_bytes // 8 // num_shards)
        return pa.table(
            {"shard": shard_table["shard"][:1], "words": [shard_filter.words.tobytes()]}
        )

    hashes_by_shard = hashes.coalesce(num_shards).mapInArrow(
        group_by_shard, "shard int, hashes array<bigint>"
    )
    filter_rows = (
        hashes_by_shard.groupBy("shard")
        .applyInArrow(build_shard_filter, "shard int, words binary")
        .collect()
    )
    words = np.zeros(
        (num_shards, max((len(row["words"]) // 8 for row in filter_rows), default=1)),
        np.uint64,
    )
    for shard_id, filter_bytes in filter_rows:
        words[shard_id] = np.resize(
            np.frombuffer(filter_bytes, np.uint64), words.shape[1]
        )
    return sc.broadcast(words)


def _build_bloom_predicate(key_col: str, keys_df: DataFrame, twice: bool) -> Column:
    key_hash = xxhash64(key_col)
    broadcast_words = build_bloom_filter(keys_df.select(key_hash), twice)

    def probe(hashes: pa.Array) -> pa.Array:
        return pa.array(BloomFilter(broadcast_words.value).may_hold(hashes.to_numpy()))

    return arrow_udf(probe, "boolean")(key_hash)


def might_contain(keys_df: DataFrame, key_col: str) -> Column:
    """Return a predicate matching every `key_col` value present in `keys_df`, with few false positives."""
    return _build_bloom_predicate(key_col, keys_df, twice=False)


def might_contain_duplicate(keys_df: DataFrame, key_col: str) -> Column:
    """Return a predicate matching every `key_col` value duplicated in `keys_df`, with few false positives."""
    return _build_bloom_predicate(key_col, keys_df, twice=True)
