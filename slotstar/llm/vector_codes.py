"""Compress vectors to one byte per subvector with product quantisation (Jégou, Douze and Schmid, 2011).

All computation uses integer arithmetic, so results do not depend on partitioning or summation order.
Each training iteration scans the vectors once, and each task emits only partial aggregates per centroid.
Vectors are never shuffled, and only the codebooks (at most 256 centroids each) are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    conv,
    desc,
    forall,
    size,
    substring,
    when,
)

from slotstar.functions.constants import typed_literal
from slotstar.llm.batches import to_binary_array, to_struct_array
from slotstar.llm.columns import with_struct_fields
from slotstar.llm.equal_average import find_nearest_entries

_MAX_INT64 = 2**63 - 1


@dataclass(frozen=True)
class Quantisation:
    """Product quantisation settings.

    Each component x is converted to floor(`scale` * x). Vectors are split into `parts` subvectors, each
    with a codebook of up to `entries` centroids trained for `rounds` iterations.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256 or min(self.parts, self.scale) < 1:
            raise ValueError(
                "A code needs at least one part, 1 to 256 entries per part and a positive scale."
            )

    def accepts(self, vector: Column) -> Column:
        """Check that a vector is non-empty and every scaled component fits in int64. Null if a component is null."""
        fits_int64 = forall(
            vector,
            lambda component: F.abs(component.cast("double")) * self.scale < 2.0**63,
        )
        return (size(vector) > 0) & fits_int64

    def cut(self, vectors: pa.Array, dimension: int) -> np.ndarray:
        """Split valid vectors into integer subvectors indexed by (part, vector, component), zero-padding the end."""
        components = (
            vectors.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(vectors), dimension)
        )
        scaled = np.pad(
            np.floor(components * self.scale).astype(np.int64),
            ((0, 0), (0, -dimension % self.parts)),
        )
        return scaled.reshape(
            len(vectors), self.parts, math.ceil(dimension / self.parts)
        ).swapaxes(0, 1)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`) indexed by (part, centroid, component), for vectors of a fixed `dimension`."""

    quantisation: Quantisation
    dimension: int
    entries: np.ndarray

    def accepts(self, vector: Column) -> Column:
        return (size(vector) == self.dimension) & self.quantisation.accepts(vector)

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, in the original units."""
        centroids = typed_literal(
            (self.entries / self.quantisation.scale).tolist(),
            "array<array<array<double>>>",
        )
        hex_bytes = (
            F.hex(substring(code, part + 1, 1)) for part in range(len(self.entries))
        )
        subvectors = (
            centroids[part][conv(byte, 16, 10).cast("int")]
            for part, byte in enumerate(hex_bytes)
        )
        return F.slice(concat(*subvectors), 1, self.dimension)

    def _encode(self, vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        subvectors = self.quantisation.cut(vectors.drop_null(), self.dimension)
        assignments = [
            find_nearest_entries(*pair) for pair in zip(subvectors, self.entries)
        ]
        codes = (
            np.stack([nearest.index for nearest in assignments], axis=1)
            .astype(np.uint8)
            .ravel()
        )
        errors = sum(nearest.distance.astype(object) for nearest in assignments)
        encoded = to_struct_array(
            code=to_binary_array(
                codes, np.arange(0, len(codes), len(assignments))
            ).cast(pa.binary()),
            error=pa.array(errors, pa.int64(), mask=errors > _MAX_INT64),
        )
        return encoded.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    def _totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one partition's `total` and `count` of the values assigned to each `cell` of the flattened centroids."""
        totals = np.zeros(self.entries.shape, object)
        counts = np.zeros(self.entries.shape, np.int64)
        for batch in batches:
            for part, points in enumerate(
                self.quantisation.cut(batch["embedding"], self.dimension)
            ):
                assignments = find_nearest_entries(points, self.entries[part]).index
                cluster_ids, sizes = np.unique(assignments, return_counts=True)
                # Sum the high and low 32 bits separately to avoid int64 overflow.
                halves = np.divmod(points[np.argsort(assignments)], 2**32)
                high, low = (
                    np.add.reduceat(half, sizes.cumsum() - sizes).astype(object)
                    for half in halves
                )
                totals[part, cluster_ids] += high * 2**32 + low
                counts[part, cluster_ids] += sizes[:, None]
        cells = np.flatnonzero(counts)
        total = pa.array(totals.ravel()[cells], pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": cells, "total": total, "count": counts.ravel()[cells]}
        )

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Return the codebooks after one k-means iteration.

        Each centroid becomes the floored mean of its subvectors. Centroids of empty clusters are unchanged.
        """
        valid_vectors = vectors.select("embedding").filter(
            self.accepts(col("embedding"))
        )
        partial_sums = valid_vectors.mapInArrow(
            self._totals, "cell bigint, total decimal(38,0), count bigint"
        )
        cells, totals, counts = (
            partial_sums.groupBy("cell")
            .agg(F.sum("total"), F.sum("count"))
            .toArrow()
            .to_pydict()
            .values()
        )
        centroids = self.entries.copy()
        centroids.flat[cells] = [
            int(total) // count for total, count in zip(totals, counts)
        ]
        return replace(self, entries=centroids)

    def compress(self, vectors: DataFrame) -> DataFrame:
        """Add each `embedding`'s `code` (one byte per subvector) and squared reconstruction `error`.

        Both are null for vectors that training would ignore, and `error` is also null if it overflows int64.
        Rows are encoded independently, including duplicates, and empty input produces empty output.
        """
        vector = when(self.accepts(col("embedding")), col("embedding"))
        return with_struct_fields(
            vectors, arrow_udf(self._encode, "code binary, error bigint")(vector)
        )


def train_codebooks(
    vectors: DataFrame, quantisation: Quantisation = Quantisation()
) -> Codebooks:
    """Fit the codebooks to all rows of `vec_id` and `embedding`. Other columns are ignored.

    Centroids are initialised from the vectors with the smallest ids, with null ids last and ties broken
    by embedding. A subvector equidistant from several centroids is assigned to the first. Rows are not
    deduplicated. A vector is ignored if it is null or empty, has a component that is null, non-finite or
    too large for int64, or does not have the most common length (the shortest, if several are tied).
    If no vectors remain, the codebooks are empty.
    """
    valid_vectors = vectors.select("vec_id", "embedding").filter(
        quantisation.accepts(col("embedding"))
    )
    length_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    dimension, _ = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    sorted_vectors = valid_vectors.filter(size("embedding") == dimension).orderBy(
        asc_nulls_last("vec_id"), "embedding"
    )
    seed_vectors = (
        sorted_vectors.limit(quantisation.entries)
        .toArrow()["embedding"]
        .combine_chunks()
    )

    codebooks = Codebooks(
        quantisation, dimension, quantisation.cut(seed_vectors, dimension)
    )
    for _ in range(quantisation.rounds):
        codebooks = codebooks.refined(vectors)
    return codebooks
