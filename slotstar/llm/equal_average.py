"""Exact nearest-neighbor codebook lookup using equal-average search (Guan and Kamel, 1992; Ra and Kim, 1993).

Two points in d dimensions whose component sums differ by g have a squared distance of at least g^2 / d.
Entries are sorted by sum, and the search expands outward from the query point's sum. It stops in each
direction once that lower bound strictly exceeds the best distance, so ties are never pruned.
"""

from typing import NamedTuple

import numpy as np


class NearestResult(NamedTuple):
    """The nearest entry index and squared distance for each point, plus the total number of distances computed."""

    index: np.ndarray
    distance: np.ndarray
    compared: int


def _select_exact_dtype(*arrays: np.ndarray) -> type:
    """Return float64 if it represents every product in the search exactly, otherwise object (arbitrary-precision ints)."""
    max_abs = max(
        max(int(array.max(initial=0)), -int(array.min(initial=0))) for array in arrays
    )
    return np.float64 if (2 * max_abs * arrays[0].shape[1]) ** 2 < 2**53 else object


def find_nearest_entries(
    points: np.ndarray, entries: np.ndarray, stride: int = 16
) -> NearestResult:
    """Find the nearest codebook entry for each point, breaking ties by lowest index.

    Both arrays hold one integer vector per row, and `entries` must not be empty. Entries are scanned in
    blocks of `stride`, and points that start in the same block are processed as one batch.
    """
    dtype = _select_exact_dtype(points, entries)
    dimension = entries.shape[1]
    points, entries = points.astype(dtype), entries.astype(dtype)
    point_sums = points.sum(axis=1)
    entry_sums = entries.sum(axis=1)
    point_norms = (points * points).sum(axis=1)
    entry_norms = (entries * entries).sum(axis=1)
    sum_order = np.argsort(entry_sums)
    blocks = [
        np.sort(sum_order[i : i + stride]) for i in range(0, len(entries), stride)
    ]
    start_blocks = np.searchsorted(
        entry_sums[sum_order[stride::stride]], point_sums, "right"
    )
    best_index = np.zeros(len(points), np.int64)
    best_distance = np.full(len(points), np.inf, dtype)
    num_comparisons = 0

    def search_block(active: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Prune active points by the lower bound, compare the rest with one block, and return their indices."""
        candidate_sums = entry_sums[candidates]
        active_sums = point_sums[active]
        gap = np.maximum(
            np.maximum(
                candidate_sums.min() - active_sums, active_sums - candidate_sums.max()
            ),
            0,
        )
        active = active[gap * gap <= dimension * best_distance[active]]
        partial_distances = entry_norms[candidates] - points[active] @ (
            2 * entries[candidates].T
        )
        nearest = partial_distances.argmin(axis=1)
        entry_index = candidates[nearest]
        distance = (
            partial_distances[np.arange(len(nearest)), nearest] + point_norms[active]
        )
        is_better = (distance < best_distance[active]) | (
            distance == best_distance[active]
        ) & (entry_index < best_index[active])
        best_index[active[is_better]], best_distance[active[is_better]] = (
            entry_index[is_better],
            distance[is_better],
        )
        return active

    for start_block in np.unique(start_blocks):
        active = dict.fromkeys(
            (False, True), np.flatnonzero(start_blocks == start_block)
        )
        for i in np.argsort(
            np.abs(np.arange(len(blocks)) - start_block), kind="stable"
        ):
            if len(active[is_upward := bool(i > start_block)]):
                active[is_upward] = search_block(active[is_upward], blocks[i])
                num_comparisons += len(active[is_upward]) * len(blocks[i])
    return NearestResult(
        best_index,
        best_distance if dtype is object else best_distance.astype(np.int64),
        num_comparisons,
    )
