"""Tests that compare the prefix trie with a dict-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from slotstar.llm import prefix_trie
from slotstar.llm.list_digests import compute_list_digests
from slotstar.llm.prefix_trie import build_prefix_trie
from slotstar.llm.queries import describe_trie, shared_prefix_report
from slotstar.llm.tables import CONVERSATIONS
from slotstar.session import settings
from slotstar.sources.inline import inline_table
from tests.llm.support import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
)


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_reference_trie(conversations):
    """Return the expected `describe_trie` rows for a mapping of conversation ID to its (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, ids in conv_ids_by_node.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaf_counts[ancestor] += not children[node]
            saved_tokens[ancestor] += (len(ids) - 1) * len(node[-1][1] if node else "")
    return [
        (
            *(min(ids), len(node), min(conv_ids_by_node[node[:-1]]) if node else None),
            *(len(ids), len(children[node]), leaf_counts[node], saved_tokens[node]),
            hash_ids(
                conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
            ),
        )
        for node, ids in conv_ids_by_node.items()
    ]


def make_turns_df(spark, rows):
    return inline_table(spark, rows, CONVERSATIONS.schema).repartition(3)


def build_trie_from_conversations(spark, conversations, **options):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    ids = inline_table(spark, zip(conversations), "conv_id bigint")
    return build_prefix_trie(make_turns_df(spark, rows), ids, **options)


def generate_branching_conversations(seed, count):
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "héé😀"), ("assistant", "hi"), ("", "")]
    ids = rng.sample(range(-(10**12), 10**12), count)
    return {
        conv_id: rng.choices(turns, [6, 2, 1, 1], k=rng.randrange(8)) for conv_id in ids
    }


@pytest.mark.parametrize(
    ("shards", "skeleton_nodes"), [(1, 1000), (7, 1000), (40, 1000), (7, 14), (7, 0)]
)
def test_trie_is_independent_of_shard_boundaries(spark, shards, skeleton_nodes):
    conversations = generate_branching_conversations(shards, 400)
    trie = build_trie_from_conversations(
        spark, conversations, shards=shards, skeleton_nodes=skeleton_nodes
    )
    assert_same_rows(describe_trie(trie), build_reference_trie(conversations))


def test_trie_matches_reference_with_one_shard_per_path(spark):
    conversations = generate_branching_conversations(0, 12)
    assert_same_rows(
        describe_trie(build_trie_from_conversations(spark, conversations, shards=24)),
        build_reference_trie(conversations),
    )


def test_report_matches_reference_for_full_table(spark, larger_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_rows(larger_dir, CONVERSATIONS), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_same_rows(
        shared_prefix_report(spark, larger_dir), build_reference_trie(conversations)
    )


def test_conversations_can_be_reconstructed_from_terminal_nodes(spark):
    conversations = generate_branching_conversations(5, 60)
    trie = build_trie_from_conversations(spark, conversations)
    nodes = {
        row.node_id: row
        for row in trie.nodes.join(trie.turns, "turn_id", "left").collect()
    }

    def reconstruct_turns(node):
        return (
            [*reconstruct_turns(nodes[node.parent_id]), (node.role, node.text)]
            if node.depth
            else []
        )

    assert {
        conv_id: reconstruct_turns(nodes[node_id])
        for conv_id, node_id in trie.ends.collect()
    } == conversations
    assert sum(node.n_ends for node in nodes.values()) == len(conversations)


def test_handles_nulls_duplicate_rows_long_texts_and_column_collisions(spark):
    long_text = "long " * 400_000
    rows = [
        (1, 0, "user", "b"),
        (1, None, None, "a"),
        (2, 5, "", "a"),
        (2, 7, "user", None),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "ab", "c")] * 2 + [
        (4, 0, "a", "bc"),
        (5, 0, "", long_text),
        (6, 0, "", long_text + "."),
    ]
    rows += [
        (conv_id, turn, "user", text)
        for conv_id in (7, 8)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected = {
        1: [("", "a"), ("user", "b")],
        2: [("", "a"), ("user", "")],
        3: [("ab", "c")] * 2,
        4: [("a", "bc")],
    }
    expected |= {5: [("", long_text)], 6: [("", long_text + ".")]}
    expected |= dict.fromkeys(
        (7, 8), [("user", text or "") for text in EDGE_CASE_TEXTS]
    )
    turns = with_extra_columns(
        make_turns_df(spark, rows), "path", "depth", "turn_id", "step", "n_tokens"
    )
    assert_same_rows(
        describe_trie(build_prefix_trie(turns)), build_reference_trie(expected)
    )


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [(1, 0, "user", text) for text in "abc"] + [
        (2, 0, "user", text) for text in "cba"
    ]
    nodes = build_prefix_trie(make_turns_df(spark, rows)).nodes
    assert collect_sorted_rows(nodes.select("depth", "n_convs")) == [
        (depth, 2) for depth in range(4)
    ]


def test_handles_conversations_with_thousands_of_turns(spark):
    turns = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'' AS role", "'x y' AS text"
    )
    nodes = build_prefix_trie(turns, n_tokens=F.size(split("text", " "))).nodes
    expected = [
        (depth, 2, 1, 2 * min(20_001 - depth, 20_000)) for depth in range(20_001)
    ]
    assert_same_rows(
        nodes.select("depth", "n_convs", "n_leaves", "saved_tokens"), expected
    )


def test_empty_input_has_no_root_and_empty_conversations_have_only_root(spark):
    assert describe_trie(build_trie_from_conversations(spark, {})).collect() == []
    assert collect_sorted_rows(
        describe_trie(build_trie_from_conversations(spark, {10: [], 9: []}))
    ) == [(9, 0, None, 2, 0, 1, 0, hash_ids([9, 10]))]


def test_common_prefix_and_duplicate_conversations_do_not_skew_shards(
    spark, monkeypatch
):
    text_expr = "CASE WHEN id % 3 = 0 THEN 'same' WHEN id % 3 = 1 AND turn = 0 THEN 'hello' ELSE string(id) END AS text"
    turn_keys = spark.range(30_000).selectExpr("id", "explode(array(0, 1)) AS turn")
    turns = turn_keys.selectExpr("id AS conv_id", "turn", "'user' AS role", text_expr)
    pinned_dfs = []
    original_pin = prefix_trie.pin
    monkeypatch.setattr(
        prefix_trie,
        "pin",
        lambda df: pinned_dfs.append(original_pin(df)) or pinned_dfs[-1],
    )
    with settings(spark, LARGE_DATA_CONF):
        root = build_prefix_trie(turns, shards=16).nodes.filter("depth = 0").first()
    shard_sizes = [size for _, size in pinned_dfs[1].groupBy("shard").count().collect()]
    assert (root.n_convs, root.n_children, root.n_leaves) == (30_000, 10_002, 20_001)
    assert len(shard_sizes) == 16 and max(shard_sizes) < 2 * median(shard_sizes)
    assert pinned_dfs[2].filter("in_skeleton").count() <= 16 * 5


def test_list_digests_are_correct_across_partitions_and_batches(spark):
    df = spark.range(-30_000, 30_000).selectExpr(
        "binary(string(if(id % 3 = 0, pmod(id, 7), 9))) AS list", "id"
    )
    ids_by_key = defaultdict(list)
    for key, value in df.collect():
        ids_by_key[key].append(value)
    with settings(spark, LARGE_DATA_CONF):
        assert dict(compute_list_digests(df, "list", "id").collect()) == {
            key: hash_ids(ids) for key, ids in ids_by_key.items()
        }
