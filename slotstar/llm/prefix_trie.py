"""A prefix trie of conversation turns, built from sorted shards and a broadcast skeleton.

A conversation's *path* is its concatenated turn digests, so no text is shuffled. Paths are deduplicated
and range-sorted into shards, which makes the conversations under each node contiguous. A node that
continues into another shard is then a prefix of that shard's *splitter*, its first path. The trie of the
splitters is the *skeleton*, and is broadcast. A single pass over a shard fully computes all other nodes.
For skeleton nodes it produces partial counts, which are defined so that they can simply be summed.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from slotstar.llm.columns import null_to_empty
from slotstar.session import pin, shuffle_width

ID_BYTES = 16
TURNS_PER_SHARD = 1_000_000

# Splitters are truncated to keep the skeleton within this many nodes. This does not affect results:
# paths with the same truncated prefix just stay in the same shard.
SKELETON_NODES = 2**20

_NODES_PER_BATCH = 10_000
_COUNT_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node_id", "parent_id", "turn_id"), pa.binary()),
        **dict.fromkeys(
            ("depth", "n_tokens", "conv_id", "parent_conv_id", *_COUNT_COLUMNS),
            pa.int64(),
        ),
        "in_skeleton": pa.bool_(),
    }
)

# Maps each node id in the splitter trie to the last shard containing a conversation under that node.
Skeleton = Mapping[bytes, int]


class PrefixTrie(NamedTuple):
    """The trie's `nodes`, `ends` (final `node_id` per `conv_id`) and `turns` (`role` and `text` per `turn_id`).

    A node has a `node_id`, `parent_id` and `depth`, the `turn_id` and `n_tokens` of its last turn, and:

    - `conv_id` and `parent_conv_id`: the minimum conversation id under the node and under its parent;
    - `n_convs` and `n_ends`: the number of conversations with this prefix, and the number that end here;
    - `n_children` and `n_leaves`: the number of children, and of leaves in its subtree (including itself);
    - `saved_tokens`: tokens saved in its subtree by computing each node once instead of once per conversation.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


@dataclass(slots=True)
class _Node:
    """A trie node with running counts over the paths seen so far in one shard."""

    path_hash: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    parent_id: bytes | None = None
    turn_id: bytes | None = None
    depth: int = 0
    n_tokens: int = 0
    node_id: bytes = field(init=False)
    conv_id: float = math.inf
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    in_skeleton: bool = False
    waiting: list["_Node"] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.node_id = self.path_hash.digest()[:ID_BYTES]

    def child(self, turn_id: bytes, n_tokens: int = 0) -> "_Node":
        path_hash = self.path_hash.copy()
        path_hash.update(turn_id)
        return _Node(path_hash, self.node_id, turn_id, self.depth + 1, n_tokens)


def _split_turn_ids(path: bytes) -> list[bytes]:
    return [
        path[offset : offset + ID_BYTES] for offset in range(0, len(path), ID_BYTES)
    ]


def _build_skeleton(splitters: Iterable[tuple[int, bytes]]) -> Skeleton:
    last_shard = {}
    for shard, path in sorted(splitters):
        last_shard[(node := _Node()).node_id] = shard
        for turn_id in _split_turn_ids(bytes(path)):
            last_shard[(node := node.child(turn_id)).node_id] = shard
    return last_shard


def _pop_branch_nodes(
    branch: list[_Node], target_length: int, shard: int, skeleton: Skeleton
) -> Iterator[_Node]:
    """Pop the current branch down to `target_length` nodes, rolling each popped node's counts up to its parent.

    A node is counted as a child, as a leaf and as computed once only in its last shard. It is buffered until
    its parent's minimum `conv_id` is known, unless that value has to come from aggregating the skeleton.
    """
    while len(branch) > target_length:
        node = branch.pop()
        node.in_skeleton = node.node_id in skeleton
        is_last_shard = skeleton.get(node.node_id, shard) == shard
        node.n_leaves += is_last_shard and not node.n_children
        node.saved_tokens += (node.n_convs - is_last_shard) * node.n_tokens
        while node.waiting:
            node.waiting[-1].parent_conv_id = node.conv_id
            yield node.waiting.pop()

        if branch:
            parent = branch[-1]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += is_last_shard
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
        if branch and node.parent_id not in skeleton:
            parent.waiting.append(node)
        else:
            yield node


def _walk_paths(
    paths: Iterable[dict], shard: int, skeleton: Skeleton
) -> Iterator[_Node]:
    """Yield the nodes for one shard's sorted paths. Only the current path's branch is on the stack at any time."""
    branch = [_Node()]
    for row in paths:
        turn_ids = _split_turn_ids(row["path"])
        common_length = 0
        while (
            common_length < min(len(turn_ids), len(branch) - 1)
            and branch[common_length + 1].turn_id == turn_ids[common_length]
        ):
            common_length += 1
        yield from _pop_branch_nodes(branch, common_length + 1, shard, skeleton)
        for turn_id, n_tokens in zip(
            turn_ids[common_length:], row["n_tokens"][common_length:]
        ):
            branch.append(branch[-1].child(turn_id, n_tokens))
        branch[-1].conv_id = row["conv_id"]
        branch[-1].n_convs = branch[-1].n_ends = row["copies"]
    yield from _pop_branch_nodes(branch, 0, shard, skeleton)


def _build_shard_nodes(
    skeleton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, paths in groupby(rows, itemgetter("shard")):
        nodes = map(
            attrgetter(*_NODE_SCHEMA.names), _walk_paths(paths, shard, skeleton.value)
        )
        while chunk := list(islice(nodes, _NODES_PER_BATCH)):
            yield pa.record_batch(
                [
                    pa.array(column, dtype)
                    for column, dtype in zip(zip(*chunk), _NODE_SCHEMA.types)
                ],
                _NODE_SCHEMA,
            )


def _content_id(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 2 * ID_BYTES))


def _build_paths(steps: DataFrame) -> DataFrame:
    """Return each `conv_id` with its `path` and the `n_tokens` of each turn on that path."""
    sorted_steps = steps.groupBy("conv_id").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    path = unhex(array_join(transform("steps.turn_id", F.hex), ""))
    return sorted_steps.select("conv_id", path.alias("path"), "steps.n_tokens")


def _build_nodes(paths: DataFrame, shards: int, skeleton_nodes: int) -> DataFrame:
    aggregations = F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    path_prefix = substring("path", 1, ID_BYTES * (skeleton_nodes // shards))
    partitioned = (
        paths.groupBy("path", "n_tokens")
        .agg(*aggregations)
        .repartitionByRange(shards, path_prefix)
    )
    # Range boundaries are sampled, so materialise the partitioning before collecting the splitters.
    sharded = pin(
        partitioned.sortWithinPartitions("path").withColumn(
            "shard", spark_partition_id()
        )
    )
    skeleton = paths.sparkSession.sparkContext.broadcast(
        _build_skeleton(sharded.groupBy("shard").agg(F.min(path_prefix)).collect())
    )
    shard_nodes = pin(
        sharded.mapInArrow(
            partial(_build_shard_nodes, skeleton), from_arrow_schema(_NODE_SCHEMA)
        )
    )

    partials = shard_nodes.where("in_skeleton").groupBy(
        "node_id", "parent_id", "turn_id", "depth", "n_tokens"
    )
    skeleton_totals = partials.agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    nodes = shard_nodes.where("NOT in_skeleton").unionByName(
        skeleton_totals, allowMissingColumns=True
    )
    parents = broadcast(
        skeleton_totals.selectExpr("node_id AS parent_id", "conv_id AS smallest")
    )
    with_parents = nodes.join(parents, "parent_id", "left")
    return with_parents.withColumn(
        "parent_conv_id", coalesce("parent_conv_id", "smallest")
    ).select(*_NODE_SCHEMA.names[:-1])


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    shards: int | None = None,
    skeleton_nodes: int = SKELETON_NODES,
) -> PrefixTrie:
    """Build a prefix trie from rows of `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Each distinct prefix of turns is a node, and the empty prefix is the root. Two turns are equal if their
    roles and full texts match, compared by 128 bits of SHA-256. Every `conv_id` in `conversations` is also
    included, even if it has no turns. `n_tokens` must depend only on a turn's role and text, and defaults to
    the character count. `shards` only controls parallelism, and by default scales with the input size.

    A null role or text is treated as empty, and a null `turn` sorts first. Turns with the same number, including
    duplicate rows, are all kept and ordered by digest. Rows with a null `conv_id` are dropped. A conversation
    takes one row of 24 bytes per turn, regardless of text length. With no conversations, even the root is absent.
    """
    filled_turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    hashed_turns = filled_turns.withColumn(
        "turn_id", _content_id(concat_ws(":", length("role"), "role", "text"))
    )
    token_count = coalesce(
        length("text") if n_tokens is None else n_tokens, lit(0)
    ).cast("bigint")
    steps = hashed_turns.select(
        "conv_id",
        struct("turn", "turn_id", token_count.alias("n_tokens")).alias("step"),
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    paths = pin(_build_paths(steps.where("conv_id IS NOT NULL")))

    if shards is None:
        total_turns = paths.agg(F.sum(size("n_tokens"))).first()[0] or 0
        shards = max(
            shuffle_width(turns.sparkSession), math.ceil(total_turns / TURNS_PER_SHARD)
        )
    return PrefixTrie(
        nodes=_build_nodes(paths, shards, skeleton_nodes),
        ends=paths.select("conv_id", _content_id(col("path")).alias("node_id")),
        turns=hashed_turns.where("conv_id IS NOT NULL")
        .select("turn_id", "role", "text")
        .distinct(),
    )
