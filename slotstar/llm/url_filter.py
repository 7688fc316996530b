"""Allow or block URLs using large lists of host and path rules.

Spark sorts the rules by the 64-bit xxhash of their text and stores them in shards of bounded size.
Tasks memory-map the shards, binary-search a whole batch of digests at once, and verify each match
against the stored text. URLs are never shuffled and rules are never broadcast, so skew towards a
single host adds no cost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from slotstar.functions.evaluation import evaluate_once
from slotstar.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    to_struct_array,
)
from slotstar.llm.columns import ascii_lower, null_to_empty, with_struct_fields
from slotstar.session import pin
from slotstar.sources import filesystem, task_files

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class RuleIndex:
    """Shard paths in digest order, their first digests, and the host depth and path lengths for candidate rules."""

    paths: list[str]
    first_digests: list[int]
    most_labels: int
    path_lengths: list[int]
    digest: Callable[[Column], Column]


def _write_shard(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if shard_batches := list(batches):
        shard = pa.concat_batches(shard_batches)
        path = f"{folder}/{task_files.new_file_name('arrow')}"
        with task_files.create(path) as sink, pa.ipc.new_file(
            sink, shard.schema
        ) as writer:
            writer.write_batch(shard)
        yield pa.record_batch({"first_digest": shard["digest"][:1], "path": [path]})


def build_rule_index(
    rules: DataFrame,
    folder: str,
    rules_per_shard: int = 1_000_000,
    digest: Callable[[Column], Column] = xxhash64,
) -> RuleIndex:
    """Write rules (`host`, `path`, `verdict`) under `folder` as shards sorted by digest, and return the index.

    A null or empty path matches every path. Rules that can never match are dropped: those with a missing
    host, a slash in the host, or a non-empty path with no leading slash. If a rule is listed with both
    verdicts, block takes precedence. Any other verdict raises `ValueError`.
    """
    host = ascii_lower(col("host")).alias("host")
    path = null_to_empty("path").alias("path")
    can_match = col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    usable_rules = rules.select(
        host, path, null_to_empty("verdict").alias("verdict")
    ).filter(can_match)
    has_valid_verdict = F.min(col("verdict").isin(ALLOW, BLOCK)).alias("known")
    distinct_rules = pin(
        usable_rules.groupBy("host", "path").agg(
            F.max("verdict").alias("verdict"), has_valid_verdict
        )
    )
    size_aggs = F.max(size(split("host", r"\."))), collect_set(F.length("path"))
    n_rules, all_valid, max_labels, path_lengths = distinct_rules.agg(
        count("*"), F.min("known"), *size_aggs
    ).first()
    if n_rules and not all_valid:
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}.")

    rule = concat("host", "path")
    entries = distinct_rules.select(
        digest(rule).alias("digest"), rule.alias("rule"), "verdict"
    )
    shards = entries.repartitionByRange(
        n_rules // rules_per_shard + 1, "digest"
    ).sortWithinPartitions("digest")
    write_shard = partial(
        _write_shard, filesystem.qualify_path(rules.sparkSession, folder)
    )
    shard_metadata = sorted(
        shards.mapInArrow(write_shard, "first_digest bigint, path string").collect()
    )
    first_digests, paths = (
        [row[column] for row in shard_metadata] for column in ("first_digest", "path")
    )
    return RuleIndex(
        paths, first_digests, max_labels or 1, sorted(path_lengths), digest
    )


def _build_candidate_rules(index: RuleIndex) -> Column:
    """Return the digest and text of every rule that would match `host` and `path`, in order of precedence."""
    depths = sequence(lit(1), least(lit(index.most_labels), size(split("host", r"\."))))
    lengths = F.filter(
        lit(index.path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_candidate(depth: Column, length: Column) -> Column:
        rule = concat(
            call_function("substring_index", "host", lit("."), -depth),
            left("path", length),
        )
        return struct(
            F.length(rule).alias("length"), depth.alias("depth"), rule.alias("rule")
        )

    candidates = flatten(
        transform(
            depths,
            lambda depth: transform(
                lengths, lambda length: build_candidate(depth, length)
            ),
        )
    )
    sorted_rules = sort_array(candidates, asc=False)["rule"]
    return transform(
        sorted_rules,
        lambda rule: struct(index.digest(rule).alias("digest"), rule.alias("rule")),
    )


def _probe_shard(
    shard: pa.RecordBatch, digests: np.ndarray, texts: pa.Array, probe_idx: np.ndarray
) -> pa.StructArray:
    """Look up the candidates at `probe_idx` in the shard and return the matches with their rule and verdict."""
    shard_digests = shard["digest"].to_numpy()
    starts, ends = (
        np.searchsorted(shard_digests, digests[probe_idx], side)
        for side in ("left", "right")
    )
    entries = shard.take(expand_ranges(starts, ends - starts))
    candidate_idx = np.repeat(probe_idx, ends - starts)
    digest_matches = to_struct_array(
        candidate=candidate_idx, rule=entries["rule"], verdict=entries["verdict"]
    )
    return digest_matches.filter(pc.equal(entries["rule"], texts.take(candidate_idx)))


def _find_first_matching_rule(candidates: Column, index: RuleIndex) -> Column:
    """Return the `rule` and `verdict` of the first candidate found in the index, or nulls if none is found."""
    paths = index.paths
    shard_starts = np.array(index.first_digests[1:], np.int64)

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        load_shard = cache(
            lambda shard_id: pa.ipc.open_file(
                task_files.open_file(paths[shard_id])
            ).get_batch(0)
        )
        for candidate_lists in batches:
            digests, texts = candidate_lists.flatten().flatten()
            if not len(digests):
                yield pa.nulls(
                    len(candidate_lists),
                    pa.struct({"rule": pa.string(), "verdict": pa.string()}),
                )
                continue
            digests = digests.to_numpy()
            shard_ids = np.searchsorted(shard_starts, digests, "right")
            matches = [
                _probe_shard(
                    load_shard(i), digests, texts, np.flatnonzero(shard_ids == i)
                )
                for i in np.unique(shard_ids)
            ]
            candidate_idx, rule, verdict = (
                pa.concat_arrays(matches).sort(by="candidate").flatten()
            )
            row_idx = offsets_to_parent_indices(
                lengths_to_offsets(candidate_lists.value_lengths().to_numpy())
            )[candidate_idx.to_numpy()]
            first_match = pc.index_in(
                np.arange(len(candidate_lists)), pa.array(row_idx)
            )
            yield to_struct_array(
                rule=rule.take(first_match), verdict=verdict.take(first_match)
            )

    return arrow_udf(look_up, "rule string, verdict string")(candidates)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default_verdict: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host`, `path`, matching `rule` (or null) and `verdict`.

    The host runs from the first "://" to the next "/", "?" or "#" and is ASCII-lowercased. The path runs
    from there to "?" or "#". A rule matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties broken by the longer host.

    A null URL, or one without "://", has an empty host and path. Like any unmatched URL, it gets
    `default_verdict`. Long hosts and paths are never truncated. Rows are classified independently,
    and empty input produces empty output.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = with_struct_fields(
        pages, struct(ascii_lower(host).alias("host"), path.alias("path"))
    )
    with_candidates = parsed.withColumn(
        "rule", evaluate_once(_build_candidate_rules(index))
    )
    classified = with_struct_fields(
        with_candidates, _find_first_matching_rule(col("rule"), index)
    )
    return classified.withColumn("verdict", coalesce("verdict", lit(default_verdict)))
