import hashlib
import random
import time
import tracemalloc
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotstar.llm import benchmark_blocks, decontamination
from slotstar.llm.benchmark_blocks import StoredBenchmark
from slotstar.llm.decontamination import find_contamination, locate_matches
from slotstar.llm.queries import contamination_report
from slotstar.llm.suffix_array import SuffixArray
from slotstar.llm.tables import BENCHMARK
from slotstar.sources.inline import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_lowercase,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, read_rows

RESULT_COLUMNS = (
    "doc_id",
    "n_words",
    "n_hit",
    "n_items",
    "items_sha256",
    "contaminated",
)


def count_and_hash_ids(item_ids):
    return (
        len(item_ids),
        hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
    )


def brute_force_contamination(texts, items):
    """Yield the expected contamination rows by looking up every document n-gram in the benchmark n-grams."""
    ngram_index = defaultdict(set)
    for item_id, item in items:
        words = tokenize_lowercase(item)
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts:
        words = tokenize_lowercase(text)
        hits = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hits |= set(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hits), *count_and_hash_ids(
            matched_ids - {None}
        ), bool(hits) and 20 * len(hits) >= len(words)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=80), st.integers(1, 5))
def test_suffixes_are_sorted(symbols, repeats):
    symbols = symbols * repeats + [3]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize("shard_bytes", [200, 2**23])
def test_contamination_matches_brute_force_for_any_shard_size(spark, shard_bytes):
    long_item = prose(1, 40).split()
    ngram = " ".join(long_item[5:18])
    items = [
        (9, " ".join(long_item)),
        (10, ngram),
        (10, ngram),
        (2, "One!"),
        (3, None),
        (4, "?"),
        (None, "no id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(long_item[:12]),
            " ".join(long_item[12:24]),
            " ".join(long_item),
            "it has NO ID",
        ),
        *(f"{prose(2, n_words)} {ngram}" for n_words in (247, 248)),
        f"{ngram.replace(' ', ', ')}\n{ngram} {prose(3, 200_000)} {ngram}",
    ]
    benchmark = inline_table(spark, items, BENCHMARK.schema)
    result = find_contamination(
        documents(spark, enumerate(texts)), benchmark, shard_bytes=shard_bytes
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS),
        brute_force_contamination(enumerate(texts), items),
    )


def test_locates_all_maximal_matches(spark):
    rng = random.Random(4)
    texts, items = (
        [rng.choices("ab", k=length) for length in lengths]
        for lengths in ([60] * 8, [25] * 4)
    )
    texts.append(["a"] * 60)
    items += [["a"] * 25, [*"abb"], [*"abbab"]]
    benchmark = inline_table(spark, enumerate(map(" ".join, items)), BENCHMARK.schema)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    rows_by_id = collect_by_id(find_contamination(docs, benchmark, window=6))
    matches = locate_matches(docs, benchmark, 6).collect()
    for doc_id, words in enumerate(texts):
        expected = []
        for start, (item_id, item), item_start in product(
            range(60), enumerate(items), range(25)
        ):
            length = [*map(str.__eq__, words[start:], item[item_start:]), False].index(
                False
            )
            if length >= min(6, len(item)) and not (
                start and item_start and words[start - 1] == item[item_start - 1]
            ):
                expected.append((start, length, str(item_id), item_start))
        assert sorted(
            match[1:] for match in matches if match.doc_id == doc_id
        ) == sorted(expected)
        hits = {
            pos
            for start, length, *_ in expected
            for pos in range(start, start + length)
        }
        assert [
            pos for passage in rows_by_id[doc_id].passages for pos in range(*passage)
        ] == sorted(hits)
        assert rows_by_id[doc_id].longest_match == max(match[1] for match in expected)


def test_searches_all_benchmark_blocks(spark):
    benchmark = spark.range(10_000).selectExpr(
        "id AS item_id", "concat('question number ', id) AS text"
    )
    docs = documents(
        spark, [(1, " ".join(f"question number {n}" for n in range(0, 10_000, 10)))]
    )
    assert find_contamination(docs, benchmark).select(
        *RESULT_COLUMNS[3:5]
    ).first() == count_and_hash_ids(range(0, 10_000, 10))


def test_deduplicates_item_ids_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(benchmark_blocks, "BLOCK_BYTES", 30)
    items = [(n // 5 or None, f"item {n}") for n in range(60)]
    texts = list(
        enumerate(" ".join(text for _, text in items[::step]) for step in (1, 2, 7, 99))
    )
    result = find_contamination(
        documents(spark, texts), inline_table(spark, items, BENCHMARK.schema)
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS), brute_force_contamination(texts, items)
    )


def profile_shard_scan(spark, texts, items):
    """Scan one shard and return its findings, CPU time in seconds and peak Python and NumPy memory in bytes."""
    benchmark = StoredBenchmark.of(
        inline_table(spark, enumerate(items), BENCHMARK.schema), 13
    )
    start_time = time.thread_time()
    tracemalloc.start()
    findings = decontamination._scan_shard(benchmark, pa.array(texts))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return (
        findings.to_pylist(),
        time.thread_time() - start_time,
        peak_bytes + findings.nbytes,
    )


def test_memory_is_bounded_when_all_items_and_documents_share_a_prefix(spark):
    items, texts = (
        [f"{prose(0, 30)} {prose(base_seed + n, 20)}" for n in range(4000)]
        for base_seed in (1, 5000)
    )
    findings, _, peak_bytes = profile_shard_scan(spark, texts, items)
    assert {(finding["n_items"], finding["items_sha256"]) for finding in findings} == {
        count_and_hash_ids(range(4000))
    }
    assert peak_bytes < 100 * 2**20


@pytest.mark.parametrize(
    "quote", [prose(1, 40_000), "la " * 40_000], ids=["prose", "one_word"]
)
def test_long_quote_is_fully_matched_within_time_limit(spark, quote):
    (finding,), cpu_seconds, _ = profile_shard_scan(
        spark, [f"before {quote} after"], [quote]
    )
    assert (finding["longest_match"], finding["passages"]) == (
        40_000,
        [{"start": 1, "end": 40_001}],
    ) and cpu_seconds < 5


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, [(None, "a quote")] * 2), "passages", "contaminated", "item_id"
    )
    benchmark = inline_table(spark, [(1, "A quote.")], BENCHMARK.schema)
    assert (
        find_contamination(docs, benchmark).select("contaminated", "item_id").collect()
        == [(True, "extra")] * 2
    )
    assert (
        find_contamination(docs, benchmark.limit(0)).filter("contaminated").collect()
        == []
    )
    assert find_contamination(docs.limit(0), benchmark).collect() == []


def test_report_matches_brute_force_without_shuffle(spark, larger_dir, corpus):
    items = [(row["item_id"], row["text"]) for row in read_rows(larger_dir, BENCHMARK)]
    expected = list(brute_force_contamination(corpus.items(), items))
    report = contamination_report(spark, larger_dir).drop("longest_match")
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        report
    )
    assert_same_rows(report, expected)
