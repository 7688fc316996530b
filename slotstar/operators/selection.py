"""Exact order statistics and quantiles without sorting.

Values are counted in bins, and bins containing a target rank are subdivided until that rank is a
bin's minimum or maximum. Each pass is one scan that shuffles only bin counts and narrows the search
roughly 1,000-fold: a million values take two passes, and a trillion take four.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, struct, when

# The range is unknown on the first pass, so it bins by log distance from an estimate: this many bins per factor of e.
_BINS_PER_MAGNITUDE = 128
_BINS_PER_SPLIT = 4096


class _Bin(NamedTuple):
    """A bin of values from `low` to `high`, covering ranks `first` to `last` within a group."""

    group: Hashable
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


class OrderStatistics(NamedTuple):
    """A group's size and its value at each requested rank."""

    size: int
    values: dict[int, float]


def _histograms(binned: DataFrame) -> dict[Hashable, list[tuple]]:
    """Collect the (min, max, count) of each non-empty bin per `parent`, in ascending order."""
    histograms = defaultdict(list)
    bin_stats = binned.groupBy("parent", "bin").agg(
        F.min("value"), F.max("value"), count("*")
    )
    for parent, _, *stats in zip(*bin_stats.toArrow().to_pydict().values()):
        histograms[parent].append(tuple(stats))
    return {parent: sorted(bins) for parent, bins in histograms.items()}


def _find_bin(
    group: Hashable, histogram: list[tuple], first_rank: int, rank: int
) -> _Bin:
    for low, high, size in histogram:
        if first_rank <= rank < first_rank + size:
            return _Bin(group, low, high, first_rank, first_rank + size - 1)
        first_rank += size
    raise ValueError(f"Group {group!r} has no position {rank}.")


def _split(values: DataFrame, parents: Sequence[_Bin]) -> dict[_Bin, list[tuple]]:
    """Compute an equal-width histogram within each of the disjoint `parents`."""
    value = col("value")
    bin_exprs = [
        when(
            col("group").eqNullSafe(parent.group)
            & value.between(parent.low, parent.high),
            struct(
                lit(parent_idx).alias("parent"),
                floor(
                    (value - parent.low)
                    / float(parent.high - parent.low)
                    * _BINS_PER_SPLIT
                ).alias("bin"),
            ),
        )
        for parent_idx, parent in enumerate(parents)
    ]
    binned = (
        values.withColumn("place", coalesce(*bin_exprs))
        .filter("place IS NOT NULL")
        .select("place.*", "value")
    )
    return {
        parents[parent_idx]: histogram
        for parent_idx, histogram in _histograms(binned).items()
    }


def select_order_statistics(
    df: DataFrame,
    group_col: str,
    value_col: str,
    get_ranks: Callable[[int], Iterable[int]],
    estimate: float = 0.0,
) -> dict[Hashable, OrderStatistics]:
    """Return each group's values at the requested ranks (1-based, ascending).

    `get_ranks` maps a group's size to its target ranks. Groups may be any size but must be few, since
    their bin counts are collected to the driver. Values must be finite and `df` must be deterministic.
    The closer `estimate` is to the target values, the fewer passes are needed.
    """
    values = df.select(col(group_col).alias("group"), col(value_col).alias("value"))
    distance = f"double(value) - {estimate!r}D"
    log_bin = (
        f"signum({distance}) * floor(log1p(abs({distance})) * {_BINS_PER_MAGNITUDE})"
    )
    histograms = _histograms(
        values.selectExpr("`group` AS parent", f"{log_bin} AS bin", "value")
    )
    results = {
        key: OrderStatistics(sum(size for _, _, size in bins), {})
        for key, bins in histograms.items()
    }
    pending = [
        (rank, _find_bin(key, histograms[key], 1, rank))
        for key, stats in results.items()
        for rank in set(get_ranks(stats.size))
    ]
    while True:
        unresolved = []
        for rank, rank_bin in pending:
            resolved_value = rank_bin.value_at(rank)
            if resolved_value is None:
                unresolved.append((rank, rank_bin))
            else:
                results[rank_bin.group].values[rank] = resolved_value
        if not unresolved:
            return results
        sub_bins = _split(values, list({rank_bin for _, rank_bin in unresolved}))
        pending = [
            (rank, _find_bin(rank_bin.group, sub_bins[rank_bin], rank_bin.first, rank))
            for rank, rank_bin in unresolved
        ]


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Sequence[float]
) -> dict[Hashable, list[float]]:
    """Compute exact quantiles per group, linearly interpolating quantile q at rank 1 + q * (n - 1)."""

    def get_ranks(size: int) -> list[float]:
        return [1 + q * (size - 1) for q in quantiles]

    def get_bounding_ranks(size: int) -> list[int]:
        return [
            round_fn(rank)
            for rank in get_ranks(size)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(values: dict[int, float], rank: float) -> float:
        lower = values[math.floor(rank)]
        upper = values[math.ceil(rank)]
        return lower + (rank % 1) * (upper - lower)

    order_stats = select_order_statistics(df, group_col, value_col, get_bounding_ranks)
    return {
        key: [interpolate(values, rank) for rank in get_ranks(size)]
        for key, (size, values) in order_stats.items()
    }
