"""Deduplicate lines shared by many documents, such as menus, footers and notices.

Two Bloom filters, tracking line hashes seen once and seen twice, identify candidate duplicates.
Candidates are counted by hash first. Only the text of those that may be frequent enough is shuffled, to
get exact counts and choose the document that keeps each line. Only documents with lines to drop
are shuffled for rewriting.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    split,
    xxhash64,
)

from slotstar.llm.batches import hash_values, to_list_array, make_text_udf
from slotstar.llm.bloom import (
    FILTER_BYTES,
    BloomFilter,
    might_contain,
    build_bloom_filter,
)
from slotstar.llm.columns import null_to_empty, unique_column_name, with_struct_fields
from slotstar.llm.words import WHITESPACE
from slotstar.operators.joins import null_safe_join
from slotstar.session import pin

_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


def _keys(lines: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim(lines, WHITESPACE))


def _extract_line_keys(texts: pa.Array, min_length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the line keys of at least `min_length` characters, and the index of each key's source text."""
    lines = pc.split_pattern(texts, "\n")
    keys = _keys(lines.flatten())
    meets_min_length = pc.greater_equal(pc.utf8_length(keys), min_length)
    return (
        keys.filter(meets_min_length),
        lines.value_parent_indices().filter(meets_min_length).to_numpy(),
    )


def _hash_line_keys(min_length: int, texts: pa.Array) -> pa.Array:
    keys, text_indices = _extract_line_keys(texts, min_length)
    return to_list_array(
        hash_values(keys).view(np.int64),
        np.bincount(text_indices, minlength=len(texts)),
    )


def _find_candidate_keys(
    min_length: int, twice_seen: Broadcast, texts: pa.Array
) -> pa.Array:
    keys, text_indices = _extract_line_keys(texts, min_length)
    is_candidate = BloomFilter(twice_seen.value).may_hold(hash_values(keys))
    return to_list_array(
        keys.filter(is_candidate),
        np.bincount(text_indices[is_candidate], minlength=len(texts)),
    )


def _remove_lines(texts: pa.Array, lost_keys: pa.Array) -> pa.Array:
    results = []
    for lines, drop_keys in zip(pc.split_pattern(texts, "\n"), lost_keys):
        retained_lines = lines.values
        if drop_keys.is_valid:
            retained_lines = retained_lines.filter(
                pc.invert(pc.is_in(_keys(retained_lines), drop_keys.values))
            )
        results.append(
            (
                "\n".join(retained_lines.to_pylist()),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return pa.array(results, _RESULT_TYPE)


def _prune_rare_candidates(candidates: DataFrame, min_documents: int) -> DataFrame:
    """Drop most candidates seen fewer than `min_documents` times. Counting by hash can only overestimate."""
    hashed = pin(candidates).withColumn("hash", xxhash64("key"))
    frequent_hashes = (
        hashed.groupBy("hash").count().filter(col("count") >= min_documents)
    )
    return hashed.filter(might_contain(frequent_hashes, "hash")).drop("hash")


def _find_lines_to_drop(
    docs: DataFrame,
    min_length: int,
    min_documents: int,
    newest_first: bool,
    filter_bytes: int,
) -> DataFrame:
    """Return each affected `doc_id` with the line keys to drop. The list is bounded by the document's size."""
    docs_with_id = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    line_hashes_udf = make_text_udf(
        partial(_hash_line_keys, min_length), "array<bigint>"
    )
    twice_seen = build_bloom_filter(
        docs_with_id.select(explode(line_hashes_udf("text"))),
        twice=True,
        max_bytes=filter_bytes,
    )

    candidate_keys_udf = make_text_udf(
        partial(_find_candidate_keys, min_length, twice_seen), "array<string>"
    )
    occurrences = docs_with_id.select(
        "doc_id", explode(candidate_keys_udf("text")).alias("key")
    )
    candidates = pin(_prune_rare_candidates(occurrences, min_documents).distinct())
    canonical_doc_id = F.max("doc_id") if newest_first else F.min("doc_id")
    key_stats = candidates.groupBy("key").agg(
        canonical_doc_id.alias("keeper"), count("*").alias("holders")
    )
    shared_lines = null_safe_join(
        candidates, key_stats.filter(col("holders") >= min_documents), ["key"], "inner"
    )
    return pin(
        shared_lines.filter("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(collect_list("key"))
    )


def dedup_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    newest_first: bool = True,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Remove shared lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A to Z
    lowercased. A key of at least `min_length` characters that appears in at least `min_documents` documents
    is kept in only one of them: the one with the largest `doc_id`, or the smallest if `newest_first`
    is false. The result is exact regardless of `filter_bytes`; see `bloom`.

    Null or empty text counts as one empty line and is unchanged. A text with every line removed becomes
    empty. Rows with the same `doc_id` count as one document and are all returned. Rows with a null `doc_id`
    are neither counted nor changed. Very long texts and lines are compared in full. Empty input produces
    empty output.
    """
    if min_documents < 2:
        raise ValueError("A shared line is one that at least two documents hold.")
    drop_keys_col = unique_column_name(docs, "_lost")
    lines_to_drop = _find_lines_to_drop(
        docs, min_length, min_documents, newest_first, filter_bytes
    ).toDF("doc_id", drop_keys_col)
    is_candidate = (
        col("doc_id").isNotNull()
        & col("text").isNotNull()
        & might_contain(lines_to_drop, "doc_id")
    )

    rewrite_udf = make_text_udf(
        _remove_lines, "struct<text: string, n_lines: bigint, n_dropped: bigint>"
    )
    rewritten = with_struct_fields(
        docs.filter(is_candidate).join(lines_to_drop, "doc_id", "left"),
        rewrite_udf("text", drop_keys_col),
    ).drop(drop_keys_col)
    line_count = size(split(null_to_empty("text"), "\n")).cast("bigint")
    unchanged = docs.filter(~is_candidate).withColumns(
        {"n_lines": line_count, "n_dropped": lit(0).cast("bigint")}
    )
    return unchanged.unionByName(rewritten)
