"""Check that optimized fitting runs few Spark jobs and yields the same tree as growing it fully and then pruning."""

import itertools
import random
from collections import defaultdict

import pytest

from slotstar.models import births, logistic, tree
from slotstar.models.tree import TreeParams, Node, fit_tree
from slotstar.plans import inputs
from slotstar.sources.inline import inline_table
from tests.support import get_physical_plan

FACTORS = ("a", "b", "c")


def classes(cells):
    return sum(cell[-2] for cell in cells), sum(cell[-1] for cell in cells)


def grow_full_tree(cells, params, node_id=1):
    leaf, splits = Node(*classes(cells)), []
    for index in range(len(FACTORS)):
        counts = {
            cell[index]: classes(
                [other for other in cells if other[index] == cell[index]]
            )
            for cell in cells
        }
        levels = [
            level
            for _, level in sorted(
                (-e / (e + o), level) for level, (e, o) in counts.items()
            )
        ]
        for cut in range(1, len(levels)):
            children = [
                [cell for cell in cells if (cell[index] in levels[:cut]) == left]
                for left in (True, False)
            ]
            if min(sum(classes(child)) for child in children) >= params.min_leaf_rows:
                splits.append(
                    (
                        sum(2.0 * e * o / (e + o) for e, o in map(classes, children)),
                        index,
                        cut,
                        levels,
                        children,
                    )
                )
    if (
        not splits
        or not leaf.errors
        or leaf.rows < params.min_split_rows
        or node_id >= 2**params.max_depth
    ):
        return {node_id: leaf}
    _, index, cut, levels, (left, right) = min(splits)
    split = Node(leaf.events, leaf.others, FACTORS[index], tuple(sorted(levels[:cut])))
    return (
        {node_id: split}
        | grow_full_tree(left, params, 2 * node_id)
        | grow_full_tree(right, params, 2 * node_id + 1)
    )


def grow_and_prune_tree(cells, params):
    full_tree = grow_full_tree(cells, params)
    leaf_penalty = params.complexity * full_tree[1].errors
    max_errors = (
        tree._cost_complexity(full_tree) + params.max_accuracy_loss * full_tree[1].rows
    )
    while (
        tree._cost_complexity(pruned_tree := tree._prune(full_tree, leaf_penalty))
        > max_errors
    ):
        leaf_penalty /= 2
    return pruned_tree


def random_case(seed):
    rng, cells = random.Random(seed), []
    effects = defaultdict(lambda: rng.gauss(0, 1))
    noise = rng.choice([0, 0.5, 3])
    for levels in itertools.product("pqrs", "tuv", "xyz"):
        size, odds = rng.choice([1, 4, 30, 200]), 2 ** (
            sum(effects[level] for level in levels) + rng.gauss(0, noise)
        )
        events = sum(rng.random() < odds / (1 + odds) for _ in range(size))
        cells.append((*levels, events, size - events))
    param_grid = (
        [2, 20, 300],
        [1, 7, 60],
        [2, 30],
        [0, 0.01, 0.05, 0.3],
        [0, 0.01, 0.05, 1],
    )
    return cells, TreeParams(*map(rng.choice, param_grid))


def plain_histograms(cells, factors, nodes, leaves):
    histograms = {leaf: [defaultdict(tree._Counts) for _ in factors] for leaf in leaves}
    for *levels, events, others in cells:
        node_id = 1
        while node_id in nodes and (node := nodes[node_id]).factor:
            node_id = 2 * node_id + (
                levels[factors.index(node.factor)] not in node.left_levels
            )
        for counts, level in zip(histograms.get(node_id, ()), levels):
            counts[level] += tree._Counts(events, others, min(events, others))
    return histograms


def test_skipping_nodes_never_changes_the_tree(monkeypatch):
    monkeypatch.setattr(tree, "_histograms", plain_histograms)
    for cells, params in map(random_case, range(600)):
        assert fit_tree(cells, FACTORS, params) == grow_and_prune_tree(cells, params)


def test_spark_tree_matches_reference_with_partially_aggregated_cells_and_small_node_batches(
    spark, monkeypatch
):
    cells, _ = random_case(1)
    partials = [
        row
        for *levels, e, o in cells
        for row in ((*levels, e, o // 2), (*levels, 0, o - o // 2))
    ]
    monkeypatch.setattr(tree, "NODES_PER_JOB", 2)
    actual = fit_tree(
        inline_table(
            spark, partials, "a string, b string, c string, events long, others long"
        ),
        FACTORS,
    )
    assert len(actual) > 5 and actual == grow_and_prune_tree(cells, TreeParams())


@pytest.fixture
def complete(spark, data_root):
    return inputs.recoded_births(spark, str(data_root / "sf0.1")).filter("complete")


def test_tree_fit_shuffles_once_per_depth_and_explores_at_most_one_extra_level(
    complete, monkeypatch
):
    plans, collect = [], type(complete).collect
    monkeypatch.setattr(
        type(complete),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or collect(df),
    )
    depth = max(births.fit_home_tree(complete)).bit_length() - 1
    assert 0 < depth <= len(plans) <= depth + 1 and {
        plan.count("Exchange") for plan in plans
    } == {1}


def test_logistic_fit_initialized_from_observed_odds_converges_within_three_passes(
    complete, monkeypatch
):
    calls = []
    sum_over_cells = logistic._sum_over_cells
    monkeypatch.setattr(
        logistic,
        "_sum_over_cells",
        lambda *args: calls.append(1) or sum_over_cells(*args),
    )
    births.fit_place_of_birth(complete)
    assert len(calls) <= 3
