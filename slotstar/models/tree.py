"""Binary classification tree for categorical factors (CART; Breiman, Friedman, Olshen and Stone, 1984).

Each depth runs one Spark aggregation to compute class counts per active node and category. Sorting a
factor's categories by event rate and testing each split point finds the optimal subset, so every
split is exact. Spark ML's binary classification tree can miss that subset.

The result is equivalent to growing the full tree and then pruning it, but most nodes are never built.
The minority-class rows of each cell (a combination of factor levels) are irreducible errors. A node is
not expanded if it would be pruned even after an ideal split that removed all its reducible errors.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    try_element_at,
    when,
)

from slotstar.functions.constants import typed_literal
from slotstar.functions.evaluation import evaluate_once

ROOT = 1

# Nodes are aggregated in batches, so no job collects more than this many rows per category.
NODES_PER_JOB = 256


@dataclass(frozen=True)
class TreeParams:
    """Stopping criteria and pruning parameters.

    A split is kept only if it removes more than a `complexity` fraction of the root's errors per added leaf.
    The penalty is reduced until pruning costs at most `max_accuracy_loss` in training accuracy.
    """

    min_split_rows: int = 20
    min_leaf_rows: int = 7
    max_depth: int = 30
    complexity: float = 0.01
    max_accuracy_loss: float = 0.01


DEFAULT_TREE_PARAMS = TreeParams()


@dataclass(frozen=True)
class Node:
    """A node's training class counts and, for internal nodes, its split."""

    events: int
    others: int
    factor: str | None = None
    left_levels: tuple[str, ...] = ()

    @property
    def rows(self) -> int:
        return self.events + self.others

    @property
    def errors(self) -> int:
        return min(self.events, self.others)

    @property
    def predicts_event(self) -> bool:
        return self.events >= self.others


# Nodes by id. The children of node k are 2k (left) and 2k + 1 (right).
Tree = Mapping[int, Node]


def predicts_event(tree: Tree, node_id: int = ROOT) -> Column:
    """Return a boolean column that is true where the tree predicts the event. Unknown categories go right."""
    node = tree[node_id]
    if node.factor is None:
        return lit(node.predicts_event)
    goes_left = col(node.factor).isin(list(node.left_levels))
    return when(goes_left, predicts_event(tree, 2 * node_id)).otherwise(
        predicts_event(tree, 2 * node_id + 1)
    )


def _leaf_id_expr(tree: Tree, factors: Sequence[str], depth: int) -> Column:
    """Return each cell's leaf id. The tree is encoded as a literal, so the query plan does not grow with it."""
    splits = {
        node_id: {"factor": factors.index(node.factor), "left": node.left_levels}
        for node_id, node in tree.items()
        if node.factor is not None
    }
    split_lookup = typed_literal(
        splits, "map<string, struct<factor: int, left: array<string>>>"
    )

    def descend(node_id: Column, _: Column) -> Column:
        split = try_element_at(split_lookup, node_id.cast("string"))
        goes_right = ~array_contains(
            split["left"], get(array(*factors), split["factor"])
        )
        return coalesce(2 * node_id + goes_right.cast("int"), node_id)

    return aggregate(array_repeat(lit(0), depth), lit(ROOT).cast("bigint"), descend)


class _Counts(NamedTuple):
    """Class counts for a set of cells. `unavoidable` is the irreducible error: the sum of per-cell minority counts."""

    events: int = 0
    others: int = 0
    unavoidable: int = 0

    def __add__(self, other: "_Counts") -> "_Counts":
        return _Counts(*(a + b for a, b in zip(self, other)))

    def __sub__(self, part: "_Counts") -> "_Counts":
        return _Counts(*(a - b for a, b in zip(self, part)))

    @property
    def rows(self) -> int:
        return self.events + self.others

    @property
    def impurity(self) -> float:
        return 2.0 * self.events * self.others / self.rows


# One node's class counts, indexed by factor and then by level.
_Histogram = Sequence[Mapping[str, _Counts]]


def _histograms(
    cells: DataFrame, factors: Sequence[str], tree: Tree, leaves: Sequence[int]
) -> dict[int, _Histogram]:
    """Compute histograms for the given leaves with one scan and one shuffle of partial sums."""
    depth = max(leaves).bit_length() - 1
    assigned = cells.withColumn(
        "node", evaluate_once(_leaf_id_expr(tree, factors, depth))
    )
    filtered = assigned.filter(
        array_contains(typed_literal(leaves, "array<bigint>"), col("node"))
    )
    exploded = filtered.select(
        "node", "events", "others", posexplode(array(*factors)).alias("factor", "level")
    )
    sums = (
        expr(f"sum({count})") for count in ("events", "others", "least(events, others)")
    )
    level_counts = (
        exploded.filter("events + others > 0")
        .groupBy("node", "factor", "level")
        .agg(*sums)
    )

    histograms = defaultdict(lambda: [{} for _ in factors])
    for node_id, factor_idx, level, *counts in level_counts.collect():
        histograms[node_id][factor_idx][level] = _Counts(*counts)
    return histograms


def _candidate_splits(
    histogram: _Histogram, whole: _Counts, min_leaf_rows: int
) -> Iterator[tuple]:
    """Yield valid splits as (Gini impurity, factor index, split index, sorted levels, left child counts)."""
    for factor_idx, counts in enumerate(histogram):
        levels = [
            level
            for _, level in sorted(
                (-stats.events / stats.rows, level) for level, stats in counts.items()
            )
        ]
        for split_idx, left in enumerate(accumulate(map(counts.get, levels)), 1):
            if min(left.rows, whole.rows - left.rows) >= max(min_leaf_rows, 1):
                yield left.impurity + (
                    whole - left
                ).impurity, factor_idx, split_idx, levels, left


def _cost_complexity(tree: Tree, leaf_penalty: float = 0.0) -> float:
    return sum(
        node.errors + leaf_penalty for node in tree.values() if node.factor is None
    )


def _prune(tree: Tree, leaf_penalty: float, node_id: int = ROOT) -> Tree:
    """Return the smallest subtree that minimises the error count plus `leaf_penalty` per leaf."""
    node = tree[node_id]
    leaf = {node_id: Node(node.events, node.others)}
    if node.factor is None:
        return leaf
    branch = {
        node_id: node,
        **_prune(tree, leaf_penalty, 2 * node_id),
        **_prune(tree, leaf_penalty, 2 * node_id + 1),
    }
    return (
        branch
        if _cost_complexity(branch, leaf_penalty) < _cost_complexity(leaf, leaf_penalty)
        else leaf
    )


class _PartialTree:
    """A partially grown `tree`. `untried` maps each leaf that may still be split to its irreducible error count."""

    def __init__(self, cells: DataFrame, factors: Sequence[str], params: TreeParams):
        self._cells = cells
        self._factors = factors
        self._growth = params
        self.tree: dict[int, Node] = {}
        self.untried: dict[int, int] = {}
        histogram = _histograms(cells, factors, self.tree, [ROOT])[ROOT]
        self._add_leaf(ROOT, sum(histogram[0].values(), _Counts()))
        if self.untried:
            self._split(ROOT, histogram)

    def _add_leaf(self, node_id: int, counts: _Counts) -> None:
        leaf = self.tree[node_id] = Node(counts.events, counts.others)
        can_split = (
            leaf.rows >= self._growth.min_split_rows
            and node_id < 2**self._growth.max_depth
        )
        if can_split and leaf.errors > counts.unavoidable:
            self.untried[node_id] = counts.unavoidable

    def _split(self, node_id: int, histogram: _Histogram) -> None:
        node = self.tree[node_id]
        totals = _Counts(node.events, node.others, self.untried.pop(node_id))
        if best_split := min(
            _candidate_splits(histogram, totals, self._growth.min_leaf_rows),
            default=None,
        ):
            _, factor_idx, split_idx, levels, left = best_split
            self.tree[node_id] = replace(
                node,
                factor=self._factors[factor_idx],
                left_levels=tuple(sorted(levels[:split_idx])),
            )
            self._add_leaf(2 * node_id, left)
            self._add_leaf(2 * node_id + 1, totals - left)

    def grow(self, leaves: Sequence[int]) -> None:
        """Apply the best valid split, if any, to each of the given untried leaves."""
        for batch in (
            leaves[i : i + NODES_PER_JOB] for i in range(0, len(leaves), NODES_PER_JOB)
        ):
            histograms = _histograms(self._cells, self._factors, self.tree, batch)
            for node_id in batch:
                self._split(node_id, histograms[node_id])

    def at_best(self) -> Tree:
        """Return the tree with an ideal split at every untried leaf, a lower bound on the cost of splitting them."""
        ideal_tree = dict(self.tree)
        for node_id, min_errors in self.untried.items():
            ideal_tree[node_id] = replace(ideal_tree[node_id], factor="")
            ideal_tree[2 * node_id], ideal_tree[2 * node_id + 1] = Node(
                min_errors, min_errors
            ), Node(0, 0)
        return ideal_tree

    def promising(self, leaf_penalty: float) -> list[int]:
        """Return untried leaves whose ideal split would survive pruning. If none would, the pruned tree is final."""
        pruned = _prune(self.at_best(), leaf_penalty)
        return [node_id for node_id in self.untried if 2 * node_id in pruned]


def fit_tree(
    cells: DataFrame, factors: Sequence[str], params: TreeParams = DEFAULT_TREE_PARAMS
) -> Tree:
    """Grow and prune a tree on `cells`, which has non-null string `factors` and class counts `events` and `others`.

    A combination of levels may appear in multiple cells. This gives the same tree but slows down fitting.
    """
    builder = _PartialTree(cells, factors, params)
    leaf_penalty = params.complexity * builder.tree[ROOT].errors
    error_tolerance = params.max_accuracy_loss * builder.tree[ROOT].rows
    while True:
        while leaves := builder.promising(leaf_penalty):
            builder.grow(leaves)
        # The full tree's error count is bounded below by the ideal tree's and above by the current tree's.
        pruned = _prune(builder.tree, leaf_penalty)
        if (
            _cost_complexity(pruned)
            <= _cost_complexity(builder.at_best()) + error_tolerance
        ):
            return pruned
        if _cost_complexity(pruned) > _cost_complexity(builder.tree) + error_tolerance:
            leaf_penalty /= 2
        else:
            builder.grow(list(builder.untried))
