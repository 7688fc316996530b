"""A uniform shuffle into shards of exact sizes (Gustedt, "Efficient sampling of random permutations", 2008).

Under a uniformly random permutation, the row counts sent from each source to each target form a matrix
with a multivariate hypergeometric distribution. That matrix is sampled first. Each source then permutes
its rows and splits them according to its row of the matrix, and each target permutes the rows it receives.

Sources are the input partitions, and targets are consecutive blocks within the shards. No task therefore
has to process a whole shard, and the rows are shuffled only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
)

from slotstar.functions.constants import typed_literal
from slotstar.llm.columns import unique_column_name
from slotstar.operators.sampling import sampling_hash
from slotstar.session import pin, shuffle_width

# Larger partitions are split into several sources, which bounds the permutation a task holds in memory.
SOURCE_ROWS = 2**22


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items from categories of the given `counts`, returning multivariate hypergeometric counts.

    NumPy's sampler is limited to a billion items. Here items are added or removed by independent Bernoulli trials
    until the total matches. All items are treated identically, so every subset of that size is equally likely.
    """
    sample_counts = np.zeros_like(counts)
    while delta := sample_size - sample_counts.sum():
        pool = counts - sample_counts if delta > 0 else sample_counts
        sample_counts += np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sample_counts


@dataclass(frozen=True)
class CommunicationMatrix:
    """The number of rows each source sends to each target, given the source and target sizes."""

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Return one source's row count per target, without materialising the full matrix.

        Target capacity is split recursively between the two halves of the sources. Each split has
        its own seed, so every source involved in it samples the same result.
        """
        low = 0
        high = len(self.source_sizes)
        counts = self.target_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = draw_without_replacement(
                rng, counts, self.source_sizes[low:middle].sum()
            )
            low, high, counts = (
                (low, middle, lower_counts)
                if source < middle
                else (middle, high, counts - lower_counts)
            )
        return counts

    def targets(self, source: int) -> np.ndarray:
        """Return the target of each row in a source. Permuting the targets is equivalent to permuting the rows."""
        sorted_targets = np.repeat(
            np.arange(len(self.target_sizes), dtype=np.int32), self.row(source)
        )
        return np.random.default_rng([self.seed, source, source + 1]).permutation(
            sorted_targets
        )


def _even_sizes(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _assign_target_shard(
    row_id_col: str, sources: np.ndarray, matrix: CommunicationMatrix, source_rows: int
) -> Column:
    def look_up_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_targets = lru_cache(1)(matrix.targets)
        for row_ids in batches:
            source_ids, offsets = np.divmod(row_ids.to_numpy(), source_rows)
            targets = np.empty(len(offsets), np.int32)
            for source_id in np.unique(source_ids):
                targets[source_ids == source_id] = get_targets(
                    int(np.searchsorted(sources, source_id))
                )[offsets[source_ids == source_id]]
            yield pa.array(targets)

    return arrow_udf(look_up_targets, "int")(row_id_col)


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, source_rows: int = SOURCE_ROWS
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard row counts differ by at most one, with larger shards first, and every such assignment is equally
    likely. The result is ordered by shard and slot, ready to be written. The same seed and input partitions
    give the same assignment. The partitions are checkpointed, so task retries are deterministic.
    `source_rows` must be a power of two.

    Column values are never inspected: nulls, empty or very long texts, ties and duplicate rows get no
    special handling, and duplicates are distributed like any other rows. With fewer rows than shards,
    the trailing shards are empty. Empty input produces empty output.
    """
    if shards < 1 or seed < 0 or source_rows.bit_count() != 1:
        raise ValueError(
            "Shuffling needs at least one shard, a seed of 0 or more and a power of two as source size."
        )
    row_id_col = unique_column_name(df, "_row_no")
    block_col = unique_column_name(df, "_block")
    with_row_ids = pin(df.withColumn(row_id_col, monotonically_increasing_id()))
    source_counts = sorted(
        with_row_ids.groupBy(expr(f"{row_id_col} div {source_rows}")).count().collect()
    )
    sources, source_sizes = np.array(source_counts, np.int64).reshape(-1, 2).T

    blocks_per_shard = math.ceil(
        max(len(sources), shuffle_width(df.sparkSession)) / shards
    )
    block_sizes = np.array(
        [
            _even_sizes(size, blocks_per_shard)
            for size in _even_sizes(source_sizes.sum(), shards)
        ]
    )
    block_offsets = typed_literal(
        (block_sizes.cumsum(axis=1) - block_sizes).ravel().tolist(), "array<bigint>"
    )
    matrix = CommunicationMatrix(source_sizes, block_sizes.ravel(), seed)

    with_blocks = with_row_ids.withColumn(
        block_col, _assign_target_shard(row_id_col, sources, matrix, source_rows)
    )
    shuffle_window = Window.partitionBy(block_col).orderBy(
        sampling_hash(row_id_col, seed, "slot")
    )
    position_columns = {
        "shard": expr(f"int({block_col} div {blocks_per_shard})"),
        "slot": block_offsets[col(block_col)] + row_number().over(shuffle_window) - 1,
    }
    return (
        with_blocks.repartitionById(block_sizes.size, block_col)
        .withColumns(position_columns)
        .drop(row_id_col, block_col)
    )
