"""LSH forest (Bawa, Condie and Ganesan, WWW 2005): recall estimation and executor-side operations.

A document's signature is one path of MinHash labels per tree. Sorting the paths lays out a prefix
trie in which the documents under any node are contiguous. Two documents are candidates at a given depth if
their paths share a prefix of that length in any tree.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotstar.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    chunk_by_size,
    get_bytes_and_offsets,
    to_struct_array,
)
from slotstar.llm.minhash import ShingleSets

LABEL_BYTES = 2

SKETCH_SCHEMA = "digest binary, size bigint, signature binary"
LINK_SUMMARY_SCHEMA = "doc_id bigint, anchor bigint, n_links bigint, weakest double"


def _min_connected_ids(adjacency: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the smallest id in each document's connected component, given a symmetric adjacency matrix."""
    while not np.array_equal(
        doc_ids, min_ids := np.where(adjacency, doc_ids, doc_ids[:, None]).min(axis=1)
    ):
        doc_ids = min_ids
    return doc_ids


@dataclass(frozen=True)
class Forest:
    """An LSH forest that links documents whose `shingle_words`-word shingles have Jaccard similarity >= `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 24
    height: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.recall(self.threshold, 1) < self.target_recall
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], with trees enough to reach the target recall."
            )

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that a pair with the given `similarity` is a candidate at `depth`."""
        return 1 - (1 - similarity**depth) ** self.trees

    def sufficient_depth(
        self, histogram: Mapping[float, int], searched_depth: int
    ) -> int:
        """Return the greatest depth that meets the target recall, estimated from the results at `searched_depth`.

        `histogram` counts linked documents by their minimum link similarity. Counts are scaled by inverse
        recall to account for missed documents, and one extra document is assumed exactly at the threshold.
        """
        expected_counts = [
            (self.threshold, 1.0),
            *(
                (s, count / self.recall(s, searched_depth))
                for s, count in histogram.items()
            ),
        ]
        allowed_misses = (1 - self.target_recall) * sum(
            count for _, count in expected_counts
        )
        for depth in range(searched_depth, 1, -1):
            if (
                sum(count * (1 - self.recall(s, depth)) for s, count in expected_counts)
                <= allowed_misses
            ):
                return depth
        return 1

    @property
    def shallowest(self) -> int:
        """The depth that meets the target recall even if every link is exactly at the threshold."""
        return self.sufficient_depth({}, self.height)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a `SKETCH_SCHEMA` struct for each text."""
        sets = ShingleSets.of(texts, self.shingle_words)
        signatures = pa.array(
            [labels.tobytes() for labels in sets.signatures(self.trees * self.height)],
            pa.binary(),
        )
        return to_struct_array(
            digest=pa.array(sets.digests(), pa.binary()),
            size=sets.sizes,
            signature=signatures,
        )

    def prune(self, sorted_paths: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop each `path` whose prefix at the shallowest depth is unique.

        The first and last paths of a batch are always kept, since they may match a path in an adjacent batch.
        """
        for batch in sorted_paths:
            paths = get_bytes_and_offsets(batch["path"])[0].reshape(
                -1, self.height * LABEL_BYTES
            )
            prefixes = paths[:, : self.shallowest * LABEL_BYTES]
            matches_previous = np.concatenate(
                [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
            )
            yield batch.filter(matches_previous[:-1] | matches_previous[1:])

    def most_central(self, text_lists: pa.Array) -> pa.Array:
        """Return the medoid of each list: the text with the highest total similarity to the others."""

        def find_medoid(texts: pa.Array) -> str:
            similarity = ShingleSets.of(texts, self.shingle_words).similarities()
            return texts[
                (similarity.sum(axis=1) - similarity.diagonal()).argmax()
            ].as_py()

        return pa.array(
            [find_medoid(texts.values) for texts in text_lists], pa.string()
        )

    def is_near(
        self, require_clique: bool, texts: pa.Array, pivots: pa.Array
    ) -> pa.Array:
        """Return whether each text is linked to its pivot.

        With `require_clique`, a text must be so close to the pivot that any two such texts are also linked.
        Two texts that lack m and m' of the pivot's p shingles and have a and a' extra shingles have a
        similarity of at least (p - m - m') / (p + a + a'). Each text is allowed half of the slack.
        """
        encoded_pivots = pivots.dictionary_encode()
        sets, pivot_sets = (
            ShingleSets.of(array, self.shingle_words)
            for array in (texts, encoded_pivots.dictionary)
        )
        pivot_shingles = [
            pivot_sets[i : i + 1].values for i in encoded_pivots.indices.to_pylist()
        ]
        overlap_masks = [
            np.isin(sets[i : i + 1].values, shingles, assume_unique=True)
            for i, shingles in enumerate(pivot_shingles)
        ]
        n_common = np.array([mask.sum() for mask in overlap_masks])
        pivot_sizes = np.array([len(shingles) for shingles in pivot_shingles])
        n_missing = pivot_sizes - n_common
        n_extra = sets.sizes - n_common
        if require_clique:
            return pa.array(
                2 * (n_missing + self.threshold * n_extra)
                < (1 - self.threshold) * pivot_sizes
            )
        return pa.array(n_common / (pivot_sizes + n_extra) >= self.threshold)

    def _matched_depths(self, signatures: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix in any tree for each pair of signatures."""
        prefix_matches = np.ones((self.trees, len(signatures), len(signatures)), bool)
        depths = np.zeros(prefix_matches.shape[1:], np.int16)
        for labels in signatures.reshape(-1, self.trees, self.height).T.copy():
            prefix_matches &= labels[:, :, None] == labels[:, None, :]
            depths += prefix_matches.any(axis=0)
        return depths

    def _verify_tiles(self, tiles: pa.RecordBatch, depths: range) -> pa.RecordBatch:
        members = tiles["members"].flatten()
        doc_ids = members.field("doc_id").to_numpy()
        copies = members.field("copies").to_numpy()
        sets = ShingleSets.of(members.field("text"), self.shingle_words)
        signatures = sets.signatures(self.trees * self.height)

        anchor_ids = doc_ids.copy()
        n_links = np.zeros_like(copies)
        min_similarity = np.ones(len(members))
        offsets = lengths_to_offsets(tiles["members"].value_lengths().to_numpy())
        for tile, split in zip(
            map(slice, offsets, offsets[1:]), tiles["split"].to_numpy()
        ):
            positions = np.arange(tile.stop - tile.start)
            side = positions < split if split else positions
            matched_depths = self._matched_depths(signatures[tile])
            is_candidate = (
                (side[:, None] != side)
                & (matched_depths >= depths.start)
                & (matched_depths < depths.stop)
            )
            if is_candidate.any():
                similarity = sets[tile].similarities()
                adjacency = is_candidate & (similarity >= self.threshold)
                anchor_ids[tile] = _min_connected_ids(adjacency, doc_ids[tile])
                n_links[tile] = adjacency @ copies[tile]
                min_similarity[tile] = np.where(adjacency, similarity, 1).min(axis=1)
        summary = {
            "doc_id": doc_ids,
            "anchor": anchor_ids,
            "n_links": n_links,
            "weakest": min_similarity,
        }
        return pa.record_batch(summary).filter(n_links > 0)

    def verify(
        self, depths: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify candidates whose longest common prefix length is in `depths`, yielding `LINK_SUMMARY_SCHEMA` batches.

        Each row is a tile: its `members` before `split` are compared with the rest or, if `split` is 0,
        with each other. Pairs never leave the task. The output has a row per linked member with its link
        count, its minimum link similarity, and an `anchor` document in the same connected component.
        """
        for batch in batches:
            text_bytes = pc.binary_length(
                batch["members"].flatten().field("text")
            ).to_numpy()
            tile_offsets = lengths_to_offsets(text_bytes)[
                lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            ]
            for chunk in chunk_by_size(np.diff(tile_offsets), CHUNK_BYTES):
                yield self._verify_tiles(batch[chunk], depths)
