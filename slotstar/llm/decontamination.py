"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of bounded size and builds a word-level suffix array for one
shard at a time. Every suffix of every benchmark item is binary-searched in every shard, unless a Bloom
filter rules out its first window. Documents are never shuffled, and the benchmark is read in blocks
from shared storage, so it can be arbitrarily large.

Suffixes that start with the same window map to the same suffix array range and are handled as one *phrase*.
An instruction shared by many items and documents therefore costs O(items + documents), not O(items * documents).
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from slotstar.llm.batches import (
    count_per_segment,
    interval_coverage_mask,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    chunk_by_size,
    expand_ranges,
    to_struct_array,
    make_text_udf,
)
from slotstar.llm.benchmark_blocks import ItemBlock, StoredBenchmark, window_hashes
from slotstar.llm.bloom import BloomFilter
from slotstar.llm.columns import null_to_empty, with_struct_fields
from slotstar.llm.suffix_array import Extensions, SuffixArray
from slotstar.llm.words import LOWERCASE_ALPHANUMERIC_RULE, split_words

SHARD_BYTES = 8 * 2**20

_MATCHES_PER_BATCH = 100_000

# Sentinel for the end of an item and for words outside the shard's vocabulary. It never matches.
_NO_WORD = -1

_FINDINGS_SCHEMA = """n_words bigint, n_hit bigint, passages array<struct<start: bigint, end: bigint>>,
    n_items bigint, items_sha256 string, longest_match bigint"""
_MATCHES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, item_id string, item_start bigint"
)


class _Shard:
    """An index over concatenated texts. Each text ends in a unique sentinel, so matches cannot cross text boundaries."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = words = split_words(texts, LOWERCASE_ALPHANUMERIC_RULE)
        self.bounds = lengths_to_offsets(words.counts + 1)
        self.index = SuffixArray(
            np.insert(
                words.ids,
                words.offsets[1:],
                len(words.vocabulary) + np.arange(len(texts)),
            )
        )
        self.windows = BloomFilter(
            np.zeros((1, 2 ** (len(words.ids) // 4).bit_length()), np.uint64)
        )
        self.windows.add(window_hashes(words, window))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def _group_keys_by_value_set(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group keys that have the same set of values, and yield (keys, sorted values) for each group.

    Keys and values must be small integers because each pair is packed into one int64.
    """
    keys, values = np.divmod(np.unique(keys << 32 | values), 2**32)
    unique_keys, first_indices = np.unique(keys, return_index=True)
    keys_by_value_set = defaultdict(list)
    for key, value_set in zip(
        unique_keys.tolist(), np.split(values, first_indices[1:])
    ):
        keys_by_value_set[value_set.tobytes()].append(key)
    return (
        (group_keys, np.frombuffer(value_set, np.int64))
        for value_set, group_keys in keys_by_value_set.items()
    )


class _Occurrences:
    """Windows of an item block that occur in a shard, at offsets `starts` in the block and `places` in the shard."""

    def __init__(self, shard: _Shard, block: ItemBlock, window: int):
        self._shard = shard
        self._item_ids = block.item_ids
        words = block.words
        shard_word_ids = (
            pc.index_in(words.vocabulary, shard.words.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        self._test = np.insert(shard_word_ids[words.ids], words.offsets[1:], _NO_WORD)

        window_sizes = np.minimum(words.counts, window)
        window_counts = np.clip(words.counts - window + 1, words.counts > 0, None)
        window_offsets = expand_ranges(words.offsets[:-1], window_counts)
        item_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        is_candidate = (window_sizes[item_indices] < window) | shard.windows.may_hold(
            block.hashes[window_offsets]
        )
        starts = (window_offsets + item_indices)[is_candidate]
        item_indices = item_indices[is_candidate]
        low, high = shard.index.find(self._test, starts, window_sizes[item_indices])

        self.starts = starts[low < high]
        self._items = item_indices[low < high]
        self._window = window
        self._item_starts = self.starts - self._items - words.offsets[self._items]
        self._start_sizes = window_sizes[self._items]
        matched_ranges = np.stack([low, high - low, window_sizes[item_indices]])[
            :, low < high
        ]
        (range_starts, range_lengths, phrase_sizes), self._start_phrases = np.unique(
            matched_ranges, axis=1, return_inverse=True
        )
        self.places = shard.index.order[expand_ranges(range_starts, range_lengths)]
        self._place_phrases = offsets_to_parent_indices(
            lengths_to_offsets(range_lengths)
        )
        self._place_sizes = phrase_sizes[self._place_phrases]

    @cached_property
    def _extensions(self) -> Extensions:
        symbols = self._shard.index.symbols
        return Extensions(
            symbols,
            self.places,
            self._place_sizes,
            self._test,
            self.starts,
            self._start_sizes,
        )

    def longest(self) -> np.ndarray:
        """Return, for each position in `places`, the length of the longest match that starts with its phrase."""
        lengths = self._place_sizes.copy()
        is_full_window = self._place_sizes == self._window
        if is_full_window.any():
            starts = self.starts[self._start_sizes == self._window]
            lengths[is_full_window] = self._extensions.longest(
                self.places[is_full_window], starts
            )
        return lengths

    def quoted_items(self) -> Iterator[tuple[list[int], pa.Array]]:
        """Group texts that match the same items, and yield their indices with the distinct item IDs in order."""
        item_sets = []
        item_set_by_phrase = np.empty(len(self.starts), np.int64)
        for phrases, item_indices in _group_keys_by_value_set(
            self._start_phrases, self._items
        ):
            item_set_by_phrase[phrases] = len(item_sets)
            item_sets.append(item_indices)
        for text_indices, set_indices in _group_keys_by_value_set(
            self._shard.text_at(self.places), item_set_by_phrase[self._place_phrases]
        ):
            item_indices = np.unique(
                np.concatenate([item_sets[set_idx] for set_idx in set_indices])
            )
            if len(item_ids := self._item_ids.take(item_indices).drop_null().unique()):
                yield text_indices, item_ids

    def matches(self, doc_ids: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield batches of maximal matches between the block and the shard.

        Position pairs preceded by the same word are not left-maximal and are skipped without being enumerated.
        """
        shard_keys = (
            self._place_phrases << 32
            | self._shard.index.symbols[self.places - 1] - _NO_WORD
        )
        order = np.argsort(shard_keys)
        phrase_keys = self._start_phrases << 32
        block_keys = phrase_keys | self._test[self.starts - 1] - _NO_WORD
        range_bounds = np.searchsorted(
            shard_keys[order],
            np.stack(
                [phrase_keys, block_keys, block_keys + 1, phrase_keys + 2**32], axis=1
            ),
        )
        range_starts, range_ends = range_bounds.reshape(-1, 2).T
        for chunk in chunk_by_size(range_ends - range_starts, _MATCHES_PER_BATCH):
            counts = (range_ends - range_starts)[chunk]
            positions = self.places[order[expand_ranges(range_starts[chunk], counts)]]
            start_indices = (
                chunk.start + offsets_to_parent_indices(lengths_to_offsets(counts))
            ) // 2
            text_indices = self._shard.text_at(positions)
            lengths = self._extensions.lengths(positions, self.starts[start_indices])
            doc_columns = {
                "doc_id": doc_ids.take(text_indices),
                "start": positions - self._shard.bounds[text_indices],
                "length": lengths,
            }
            item_columns = {
                "item_id": self._item_ids.take(self._items[start_indices]),
                "item_start": self._item_starts[start_indices],
            }
            yield pa.record_batch(doc_columns | item_columns)


def _find_occurrences(
    shard: _Shard, benchmark: StoredBenchmark
) -> Iterator[_Occurrences]:
    block_occurrences = (
        _Occurrences(shard, block, benchmark.window) for block in benchmark.blocks()
    )
    return (occurrences for occurrences in block_occurrences if len(occurrences.starts))


class _ItemDigest:
    """Tracks the `count` and incremental SHA-256 `state` of distinct IDs received in sorted order."""

    def __init__(self) -> None:
        self.count = 0
        self.state = hashlib.sha256()
        self._last = None

    def add(self, item_ids: pa.Array, joined_ids: bytes) -> None:
        """Add IDs, also given comma-separated as `joined_ids`. Skip the first if it duplicates the last ID added."""
        first_is_duplicate = item_ids[0].as_py() == self._last
        self.state.update(
            joined_ids.removeprefix(self._last.encode())
            if first_is_duplicate
            else b"," * bool(self.count) + joined_ids
        )
        self.count, self._last = (
            self.count + len(item_ids) - first_is_duplicate,
            item_ids[-1].as_py(),
        )


def _scan_shard(benchmark: StoredBenchmark, texts: pa.Array) -> pa.Array:
    shard = _Shard(texts, benchmark.window)
    digests = defaultdict(_ItemDigest)
    match_lengths = np.zeros(shard.bounds[-1], np.int64)
    for occurrences in _find_occurrences(shard, benchmark):
        np.maximum.at(match_lengths, occurrences.places, occurrences.longest())
        for text_indices, item_ids in occurrences.quoted_items():
            joined_ids = (
                pc.binary_join(to_list_array(item_ids, [len(item_ids)]), ",")[0]
                .as_py()
                .encode()
            )
            for text_idx in text_indices:
                digests[text_idx].add(item_ids, joined_ids)

    match_starts = np.flatnonzero(match_lengths)
    empty_digest = _ItemDigest()
    is_matched = interval_coverage_mask(
        match_starts, match_starts + match_lengths[match_starts], len(match_lengths)
    )
    starts, ends = np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2).T
    parent_indices = shard.text_at(starts)
    text_digests = [
        digests.get(text_idx, empty_digest) for text_idx in range(len(texts))
    ]
    passages = to_struct_array(
        start=starts - shard.bounds[parent_indices],
        end=ends - shard.bounds[parent_indices],
    )
    return to_struct_array(
        n_words=shard.words.counts,
        n_hit=count_per_segment(is_matched, shard.bounds),
        passages=to_list_array(
            passages, np.bincount(parent_indices, minlength=len(texts))
        ),
        n_items=pa.array([digest.count for digest in text_digests], pa.int64()),
        items_sha256=pa.array(
            [digest.state.hexdigest() for digest in text_digests], pa.string()
        ),
        longest_match=np.maximum.reduceat(match_lengths, shard.bounds[:-1]),
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match each `text` against `benchmark` (`item_id`, `text`) and add overlap metrics and a contamination flag.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A match
    is a maximal common sequence of at least `window` words, or the whole of a shorter item. Added columns:

    - `n_words`, `n_hit` and `longest_match`: the word count, matched word count and longest match length;
    - `passages`: each span of matched words, as word offsets `start` and `end` (exclusive);
    - `n_items` and `items_sha256`: the count and digest of the distinct matching item IDs, which are
      sorted as strings and joined with commas before hashing;
    - `contaminated`: true if there is a match and at least `min_percent` percent of the words are matched.

    Null and empty texts on either side have no words and never match. Items with a null ID can match but
    are not counted. Rows are processed independently, so null IDs and duplicate rows do not affect results.
    Very long texts and items are not split, and increase the size of their shard or block accordingly. Neither
    long matches nor passages shared by many items need quadratic memory. An empty benchmark flags no
    documents, and an empty input returns an empty DataFrame.
    """
    scan_fn = partial(_scan_shard, StoredBenchmark.of(benchmark, window))
    scanned_df = with_struct_fields(
        docs_df, make_text_udf(scan_fn, _FINDINGS_SCHEMA, shard_bytes)("text")
    )
    return scanned_df.withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def locate_matches(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per `find_contamination` match: `doc_id`, `start`, `length`, `item_id` and `item_start`.

    Offsets and lengths are in words. A passage produces a row for every pair of document and item positions
    where it occurs, so this is intended for inspecting documents that were already flagged. Tasks emit rows
    in batches of bounded size. Other input columns are ignored.
    """
    stored_benchmark = StoredBenchmark.of(benchmark, window)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), shard_bytes
            ):
                for occurrences in _find_occurrences(
                    _Shard(batch["text"][chunk], window), stored_benchmark
                ):
                    yield from occurrences.matches(batch["doc_id"][chunk])

    return docs_df.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    ).mapInArrow(match_batches, _MATCHES_SCHEMA)
