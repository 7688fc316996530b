"""Word shingling, MinHash signatures and exact Jaccard similarity for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from slotstar.llm.batches import (
    count_per_segment,
    hash_values,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
)
from slotstar.llm.words import LOWERCASE_ALPHANUMERIC_RULE, split_words

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_COLUMN_BATCH_SIZE = 4096


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


@dataclass(frozen=True)
class ShingleSets:
    """One non-empty sorted set of 64-bit shingle hashes per text, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of `width`-word shingles. A shorter text yields one shingle; one with no words is hashed as is."""
        words = split_words(texts, LOWERCASE_ALPHANUMERIC_RULE)
        padded_starts = lengths_to_offsets(words.counts + width)
        padded_hashes = np.zeros(padded_starts[-1] + width, np.uint64)
        padded_hashes[padded_starts[:-1]] = hash_values(texts)
        padded_hashes[expand_ranges(padded_starts[:-1], words.counts)] = hash_values(
            words.vocabulary
        )[words.ids]
        rolling_hashes = np.zeros(padded_starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * _GOLDEN + padded_hashes[shift : shift - width]
            )

        counts = np.maximum(words.counts - width + 1, 1)
        values = _mix_bits(rolling_hashes[expand_ranges(padded_starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for segment in np.split(values, offsets[1:-1]):
            segment.sort()
        is_first_occurrence = values != np.roll(values, 1)
        is_first_occurrence[offsets[:-1]] = True
        return cls(
            values[is_first_occurrence],
            lengths_to_offsets(count_per_segment(is_first_occurrence, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, run: slice) -> "ShingleSets":
        offsets = self.offsets[run.start : run.stop + 1]
        return ShingleSets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have the same digest."""
        return [
            xxh3_128_digest(self.values[start:end])
            for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def signatures(self, length: int) -> np.ndarray:
        """Return `length` 16-bit MinHash labels per set. Two sets' match rate approximates their Jaccard similarity."""
        keys = self.values.astype(np.uint32)
        multipliers = (
            _mix_bits(np.arange(1, length + 1, dtype=np.uint64) * _GOLDEN).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(keys * factor, self.offsets[:-1])
                for factor in multipliers
            ],
            axis=1,
        )
        return _mix_bits(min_hashes.astype(np.uint64)).astype(np.uint16)

    def similarities(self) -> np.ndarray:
        """Return the exact pairwise Jaccard similarity matrix. Its diagonal is not meaningful.

        Only shingles that appear in multiple sets become columns of the incidence matrix, and the columns
        are processed in batches of bounded size.
        """
        order = np.argsort(self.values)
        values = self.values[order]
        rows = offsets_to_parent_indices(self.offsets)[order]
        sizes = self.sizes
        is_run_start = np.concatenate([[True], values[1:] != values[:-1], [True]])
        is_shared = ~(is_run_start[:-1] & is_run_start[1:])
        rows = rows[is_shared]
        columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

        n_common = np.zeros((len(sizes), len(sizes)))
        for first_column in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
            chunk = slice(
                *np.searchsorted(
                    columns, [first_column, first_column + _COLUMN_BATCH_SIZE]
                )
            )
            incidence = np.zeros(
                (len(sizes), columns[chunk][-1] - first_column + 1), np.float32
            )
            incidence[rows[chunk], columns[chunk] - first_column] = 1
            n_common += incidence @ incidence.T
        return n_common / (sizes[:, None] + sizes - n_common)
