"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH forest paths are range-partitioned and sorted into tries, and singleton paths are pruned.
   Nodes skewed by boilerplate are split by their documents' rarest shingles, without losing any links.
3. Documents that share trie nodes are packed into blocks of bounded size. Only their texts are shuffled.
   In an oversized bucket, documents close to a pivot text are known to be linked and skip pairwise comparison.
4. Blocks that share a node form a tile, in which one task verifies the candidates exactly. The search
   starts with full paths and shortens the prefix until the estimated recall reaches the target.
5. Duplicate classes are the connected components of the tiles' spanning links.

Document pairs are never materialized as rows, and an oversized node is spread over as many tiles as needed.
Work is quadratic only in the documents of an oversized node that are neither exact duplicates nor close to
the pivot, yet have so little unique text (under a ninth, at a threshold of 0.8) that the node's common
shingles alone could link two of them.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from slotstar.llm.batches import make_text_udf
from slotstar.llm.bloom import might_contain
from slotstar.llm.columns import null_to_empty, unique_column_name
from slotstar.llm.lsh_forest import (
    LABEL_BYTES,
    LINK_SUMMARY_SCHEMA,
    SKETCH_SCHEMA,
    Forest,
)
from slotstar.llm.prefix_filter import find_rare_prefixes
from slotstar.operators.components import connected_components
from slotstar.operators.joins import null_safe_join, with_group_total
from slotstar.session import pin, shuffle_width

_SHINGLES_PER_BLOCK = 500_000
_SIMILARITY_STEPS = 200


def _text_key() -> Column:
    """Hash the text to distinguish rows with the same `doc_id`."""
    return xxhash64(null_to_empty("text"))


def _node_key(depth: int) -> Column:
    """Hash the `path` prefix to identify its trie node at `depth`. A hash collision only adds a tile."""
    return xxhash64(substring("path", 1, depth * LABEL_BYTES)).alias("node")


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce the partitions accumulated by unions, since even an empty Python task has overhead."""
    return df.coalesce(shuffle_width(df.sparkSession))


def _find_shared_paths(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Return the (`doc_id`, `path`) entries across all trees that may share a node with another document."""
    path_bytes = forest.height * LABEL_BYTES
    paths = array(
        *(
            substring("signature", 1 + tree * path_bytes, path_bytes)
            for tree in range(forest.trees)
        )
    )
    entries = signatures.select("doc_id", explode(paths).alias("path"))
    sorted_paths = entries.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path"
    )
    return pin(sorted_paths.mapInArrow(forest.prune, "doc_id bigint, path binary"))


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` on `doc_id` and `text_key`. A Bloom filter keeps most unmatched texts out of the shuffle."""
    return pin(
        texts.filter(might_contain(df, "doc_id"))
        .join(df, ["doc_id", "text_key"])
        .distinct()
    )


def _split_oversized_nodes(
    paths: DataFrame,
    texts: DataFrame,
    representatives: DataFrame,
    forest: Forest,
    block_size: int,
) -> DataFrame:
    """Replace the paths of distinctive documents in nodes larger than a block with their rare shingles.

    Every document that shares any node with a member of an oversized node also gets its rare shingles as
    paths. Each linked pair that the tries would find therefore still shares a node, at every depth.

    A path that can link its document only to smaller documents is not `active`. Inactive paths are never
    paired with each other, only with active paths whose `size` is within their `reach`.
    """
    entries = paths.select("doc_id", _node_key(forest.shallowest))

    def find_docs_in_nodes(nodes: DataFrame) -> DataFrame:
        return (
            null_safe_join(entries, nodes, ["node"], "semi").select("doc_id").distinct()
        )

    skewed_docs = pin(
        find_docs_in_nodes(
            entries.groupBy("node").count().filter(col("count") > block_size)
        )
    )
    if skewed_docs.isEmpty():
        return paths.selectExpr(
            "*", "true AS active", "bigint(NULL) AS size", "bigint(NULL) AS reach"
        )
    neighbours = find_docs_in_nodes(
        entries.join(skewed_docs, "doc_id").select("node").distinct()
    ).join(representatives, "doc_id")
    neighbour_texts = _join_texts(
        pin(neighbours.select("doc_id", "text_key", "size")), texts
    )
    prefixes = pin(find_rare_prefixes(neighbour_texts, forest, block_size))

    doc_flags = prefixes.drop("shared", "reaches").join(
        skewed_docs.withColumn("crowded", lit(True)), "doc_id", "left"
    )
    retained = paths.join(doc_flags, "doc_id", "left").filter(
        "(crowded AND distinctive) IS NOT TRUE"
    )
    retained = retained.selectExpr(
        "doc_id",
        "path",
        "(crowded AND reach < size) IS NOT TRUE AS active",
        "size",
        "reach",
    )
    shingles = prefixes.select(
        "doc_id",
        "size",
        inline(arrays_zip("shared", "reaches")).alias("shingle", "reach"),
    )
    rare_paths = shingles.selectExpr(
        "doc_id",
        "unhex(hex(shingle)) AS path",
        "reach >= size AS active",
        "size",
        "reach",
    )
    return pin(_coalesce_partitions(retained.unionByName(rare_paths)))


def _assign_groups(
    paths: DataFrame, representatives: DataFrame, forest: Forest, block_size: int
) -> DataFrame:
    """Assign a bucket (`home`) and a block `load` to each representative that shares a node.

    The bucket key is the minimum id hash among the documents it shares a node with, so neighbours are usually
    co-located. Documents with no active path there get a separate bucket, to avoid pairing their blocks together.
    """
    entries = paths.select(
        "doc_id", _node_key(forest.shallowest), "active", "size", "reach"
    )
    node_stats = entries.groupBy("node").agg(
        expr("min(xxhash64(doc_id)) FILTER (WHERE active) AS home"),
        expr("count_if(active) AS actives"),
        expr("min(size) FILTER (WHERE active) AS smallest"),
        expr("max(reach) FILTER (WHERE NOT active) AS furthest"),
    )
    shared_entries = null_safe_join(
        entries,
        node_stats.filter("actives > 1 OR smallest <= furthest"),
        ["node"],
        "inner",
    )
    by_doc = shared_entries.filter(
        "if(active, actives > 1 OR size <= furthest, smallest <= reach)"
    ).groupBy("doc_id")
    bucket_key = expr(
        "coalesce(min(home) FILTER (WHERE active), xxhash64(min(home))) AS home"
    )
    bucketed_docs = by_doc.agg(bucket_key).join(representatives, "doc_id")
    load = greatest("size", lit(_SHINGLES_PER_BLOCK // block_size)).alias("load")
    return pin(
        bucketed_docs.select(
            "doc_id", "text_key", "copies", "home", load, lit(False).alias("in_core")
        )
    )


def _split_groups_by_load(bucketed_docs: DataFrame) -> DataFrame:
    """Hash-partition each bucket's core and non-core documents into as many `parts` as their loads require."""
    with_totals = with_group_total(bucketed_docs, "load", ["home", "in_core"], "parts")
    n_parts = ceil(col("parts") / _SHINGLES_PER_BLOCK)
    return with_totals.withColumns(
        {"parts": n_parts, "part": pmod(F.hash("doc_id"), n_parts)}
    )


def _place(
    texts: DataFrame, bucketed_docs: DataFrame, forest: Forest, count_links: bool
) -> DataFrame:
    """Add `text`, `block` and `group` to the bucketed documents. Blocks in the same group need not be paired.

    The core of an oversized bucket is one group: the documents so close to the pivot that their links
    (or, if links are not counted, their common class) are guaranteed. Every other block is its own group.
    """
    members = _join_texts(pin(_split_groups_by_load(bucketed_docs)), texts)
    skewed_docs = members.filter("parts > 1")
    samples = (
        skewed_docs.filter("part = 0")
        .groupBy("home")
        .agg(sort_array(collect_list("text")).alias("texts"))
    )
    medoid_udf = arrow_udf(forest.most_central, "string")
    with_pivot = null_safe_join(
        skewed_docs,
        samples.select("home", medoid_udf("texts").alias("pivot")),
        ["home"],
    )
    is_near = make_text_udf(partial(forest.is_near, count_links), "boolean")(
        "text", null_to_empty("pivot")
    )
    with_core_flag = pin(
        with_pivot.withColumn("in_core", col("pivot").isNotNull() & is_near).drop(
            "pivot", "parts", "part"
        )
    )

    block = xxhash64("home", "in_core", "part")
    key_columns = {
        "block": block,
        "group": when(col("in_core"), col("home")).otherwise(block),
    }
    return (
        members.filter("parts = 1")
        .unionByName(_split_groups_by_load(with_core_flag))
        .withColumns(key_columns)
    )


def _derive_core_links(assigned_docs: DataFrame) -> DataFrame:
    """Derive each document's `anchor` and `n_links` within its core from the core's minimum id and size."""
    core_docs = assigned_docs.filter("in_core").select("doc_id", "copies", "home")
    totals = core_docs.groupBy("home").agg(
        F.min("doc_id").alias("anchor"), F.sum("copies").alias("total")
    )
    return null_safe_join(core_docs, totals, ["home"]).selectExpr(
        "doc_id", "anchor", "total - copies AS n_links"
    )


def _build_block_pairs(
    blocks: DataFrame, block_paths: DataFrame, depth: int
) -> DataFrame:
    """Build a tile per non-core block, and per pair of blocks from different groups that share a node at `depth`."""
    nodes = block_paths.select(_node_key(depth), "group", "active", "block").distinct()
    other_nodes = nodes.toDF("node", "other_group", "other_active", "other")
    candidates = nodes.filter("active").join(
        other_nodes.drop("other").distinct(), "node"
    )
    candidates = candidates.filter(
        "if(other_active, group < other_group, group <> other_group)"
    )
    pairs = candidates.join(other_nodes, ["node", "other_group", "other_active"])
    pairs = pairs.selectExpr(
        "least(block, other) AS block", "greatest(block, other) AS other"
    ).distinct()
    pair_members = pairs.join(blocks, "block").join(
        blocks.selectExpr("block AS other", "members AS others"), "other"
    )
    pair_tiles = pair_members.select(
        concat("members", "others").alias("members"), size("members").alias("split")
    )
    return (
        blocks.filter("NOT in_core")
        .select("members", lit(0).alias("split"))
        .unionByName(pair_tiles)
    )


def _min_similarity_histogram(links: DataFrame, forest: Forest) -> dict[float, int]:
    """Count documents by their minimum link similarity, rounded down."""
    rounded = greatest(
        floor(F.min("weakest") * _SIMILARITY_STEPS) / _SIMILARITY_STEPS,
        lit(forest.threshold),
    )
    return dict(
        links.groupBy("doc_id")
        .agg(rounded.alias("similarity"))
        .groupBy("similarity")
        .count()
        .collect()
    )


def _find_links(
    assigned_docs: DataFrame, paths: DataFrame, forest: Forest
) -> DataFrame:
    """Find links, shortening the matched prefix until the target recall is met. No pair is verified at two depths."""
    members = collect_list(struct("doc_id", "copies", "text")).alias("members")
    blocks = pin(assigned_docs.groupBy("block", "in_core").agg(members))
    block_paths = pin(
        paths.join(assigned_docs, "doc_id")
        .select("group", "block", "path", "active")
        .distinct()
    )

    pass_results = []
    depths = range(forest.height, forest.height + 1)
    while depths:
        tiles = _coalesce_partitions(
            _build_block_pairs(blocks, block_paths, depths.start)
        )
        pass_results.append(
            pin(tiles.mapInArrow(partial(forest.verify, depths), LINK_SUMMARY_SCHEMA))
        )
        links = reduce(DataFrame.unionByName, pass_results)
        depths = range(
            forest.sufficient_depth(
                _min_similarity_histogram(links, forest), depths.start
            ),
            depths.start,
        )
    return _coalesce_partitions(
        links.drop("weakest").unionByName(pin(_derive_core_links(assigned_docs)))
    )


def _assign_duplicate_classes(
    docs: DataFrame, forest: Forest, block_size: int, count_links: bool
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, `n_links`, number of `rows` and the `text_key` of its canonical row.

    If `count_links` is false, more verification is skipped and `n_links` is not meaningful.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        _text_key().alias("text_key"),
        null_to_empty("text").alias("text"),
    )
    texts = texts.filter("doc_id IS NOT NULL")
    with_sketch = texts.select(
        "doc_id",
        "text_key",
        make_text_udf(forest.sketch, SKETCH_SCHEMA)("text").alias("sketch"),
    )
    sketches = pin(with_sketch.select("doc_id", "text_key", "sketch.*"))

    canonical_aggs = [
        F.min("text_key").alias("text_key"),
        min_by("digest", "text_key").alias("digest"),
    ]
    members = pin(
        sketches.groupBy("doc_id").agg(
            *canonical_aggs, F.max("size").alias("size"), count("*").alias("rows")
        )
    )
    representative_aggs = [
        min_by(name, "doc_id").alias(name) for name in ("doc_id", "text_key", "size")
    ]
    representatives = pin(
        members.groupBy("digest").agg(*representative_aggs, count("*").alias("copies"))
    )
    signatures = (
        sketches.select("digest", "signature")
        .dropDuplicates(["digest"])
        .join(representatives, "digest")
    )

    paths = _split_oversized_nodes(
        _find_shared_paths(signatures, forest),
        texts,
        representatives,
        forest,
        block_size,
    )
    assigned_docs = _place(
        texts,
        _assign_groups(paths, representatives, forest, block_size),
        forest,
        count_links,
    )
    links = _find_links(assigned_docs, paths, forest)

    components = connected_components(links.selectExpr("doc_id AS a", "anchor AS b"))
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    linked_docs = degrees.join(
        components.selectExpr("node AS doc_id", "component"), "doc_id"
    )
    classes = representatives.join(linked_docs, "doc_id", "left").selectExpr(
        "digest",
        "coalesce(component, doc_id) AS class_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    return null_safe_join(members, classes, ["digest"])


def jaccard_join(
    docs: DataFrame, forest: Forest = Forest(), block_size: int = 256
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id` and `n_links`. Other input columns are ignored.

    `n_links` counts the other documents whose similarity meets the forest's threshold, including exact
    duplicates. `class_id` is the smallest id in the document's connected component. Every link is
    verified on the full sets of 64-bit shingle hashes. `block_size` only controls the work per task.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A text
    shorter than a shingle matches texts with the same words, and a text without words matches only
    identical texts; null is treated as empty. A very long text is compared in full, in its own block. Rows
    with the same `doc_id` count as one document, represented by the text with the lowest hash. Rows with
    a null `doc_id` are dropped. Empty input produces empty output.
    """
    return _assign_duplicate_classes(docs, forest, block_size, count_links=True).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: Forest = Forest(), block_size: int = 256
) -> DataFrame:
    """Keep one unchanged row per `jaccard_join` class, choosing the smallest `doc_id`.

    All rows with a null `doc_id` are kept. Only duplicates and rows with repeated ids are shuffled.
    """
    class_id_col = unique_column_name(docs, "_class_id")
    text_key_col = unique_column_name(docs, "_text_key")
    classified = _assign_duplicate_classes(
        docs, forest, block_size, count_links=False
    ).filter("class_id <> doc_id OR rows > 1")
    typed_doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType)
    duplicates = pin(
        classified.select(typed_doc_id, "class_id", "text_key").toDF(
            "doc_id", class_id_col, text_key_col
        )
    )
    is_candidate = col("doc_id").isNotNull() & might_contain(duplicates, "doc_id")

    should_keep = col(class_id_col).isNull() | (col(class_id_col) == col("doc_id")) & (
        col(text_key_col) == _text_key()
    )
    retained = (
        docs.filter(is_candidate)
        .join(duplicates, "doc_id", "left")
        .filter(should_keep)
        .drop(class_id_col, text_key_col)
    )
    deduplicated = retained.groupBy("doc_id").agg(
        min_by(struct("*"), to_json(struct("*"))).alias("row")
    )
    return docs.filter(~is_candidate).unionByName(deduplicated.select("row.*"))
