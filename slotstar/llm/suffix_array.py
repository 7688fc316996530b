"""Suffix array over the word ids of one shard, with vectorised search for test suffixes."""

import numpy as np

from slotstar.llm.batches import interval_coverage_mask


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    bits = int(symbols.max()).bit_length() + 1
    prefix_length = 63 // bits
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys[: max(0, size - offset)] |= symbols[offset:] + 1

    order, tied = np.arange(size), np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = (
            np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0)) + 1
        )

        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


class SuffixArray:
    """Suffix array over non-negative `symbols`. The last symbol is a sentinel that no test sequence may contain."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound of each target symbol at `depth`, in a range of suffixes that match up to `depth`."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
            active = active[low[active] < high[active]]
        return low

    def find(
        self, test: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching the first `lengths` symbols of each `test` suffix at `starts`.

        Each range is narrowed by binary search one symbol at a time, stopping early if it becomes empty.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active = np.arange(len(starts))
        for depth in range(lengths.max(initial=0)):
            active = active[(depth < lengths[active]) & (low[active] < high[active])]
            targets = test[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high


class Extensions:
    """Exact longest common extension queries for the matches from `find`, each in logarithmic time.

    A match is made up of matched windows, so only those windows and the symbol after each are retained
    from the corpus and the test sequence. Their substrings of length 1, 2, 4, ... are then ranked
    (Karp, Miller and Rosenberg, 1972).
    """

    def __init__(
        self,
        symbols: np.ndarray,
        corpus_starts: np.ndarray,
        corpus_lengths: np.ndarray,
        test: np.ndarray,
        test_starts: np.ndarray,
        test_lengths: np.ndarray,
    ):
        self._test_offset = len(symbols)
        combined = np.concatenate([symbols, test])
        starts = np.concatenate([corpus_starts, test_starts + self._test_offset])
        self._kept = np.flatnonzero(
            interval_coverage_mask(
                starts,
                starts + np.concatenate([corpus_lengths, test_lengths]) + 1,
                len(combined),
            )
        )
        corpus_idx, test_idx = self._among_kept(corpus_starts, test_starts)

        self._ranks, keys = [], combined[self._kept]
        while (
            not self._ranks
            or np.isin(self._ranks[-1][corpus_idx], self._ranks[-1][test_idx]).any()
        ):
            ranks = np.unique(keys, return_inverse=True)[1]
            width = 2 ** len(self._ranks)
            self._ranks.append(ranks.astype(np.int32))
            keys = ranks * (len(ranks) + 1)
            keys[:-width] += ranks[width:] + 1

    def _among_kept(
        self, corpus_starts: np.ndarray, test_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self._kept, corpus_starts), np.searchsorted(
            self._kept, test_starts + self._test_offset
        )

    def _agreement(self, corpus_idx: np.ndarray, test_idx: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(corpus_idx), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths += (
                ranks[corpus_idx + lengths] == ranks[test_idx + lengths]
            ) * 2**level
        return lengths

    def lengths(self, corpus_starts: np.ndarray, test_starts: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair of corpus and test suffixes."""
        return self._agreement(*self._among_kept(corpus_starts, test_starts))

    def longest(self, corpus_starts: np.ndarray, test_starts: np.ndarray) -> np.ndarray:
        """Return the length of each corpus suffix's longest match with any of the test suffixes.

        Only its two neighbours in sorted order need to be compared.
        """
        corpus_idx, test_idx = self._among_kept(corpus_starts, test_starts)
        test_idx = test_idx[np.argsort(self._ranks[-1][test_idx])]
        successor = np.searchsorted(
            self._ranks[-1][test_idx], self._ranks[-1][corpus_idx]
        )
        return np.maximum(
            *(
                self._agreement(corpus_idx, test_idx.take(i, mode="clip"))
                for i in (successor - 1, successor)
            )
        )
