import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slotstar.llm.jaccard_join import drop_near_duplicates, jaccard_join
from slotstar.llm.lsh_forest import Forest
from slotstar.llm.minhash import ShingleSets
from slotstar.llm.prefix_filter import find_rare_prefixes
from slotstar.llm.queries import near_duplicate_classes
from slotstar.session import settings
from slotstar.sources.inline import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_lowercase,
    prose,
    with_extra_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows


def shingles(text):
    words = tokenize_lowercase(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else {text or ""}
    )


def brute_force_jaccard_join(texts_by_id):
    """Return the expected (doc_id, class_id, n_links) rows by comparing all pairs of texts."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    classes = {doc_id: {doc_id} for doc_id in shingle_sets}
    n_links = dict.fromkeys(shingle_sets, 0)
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            n_links[a], n_links[b], merged = (
                n_links[a] + 1,
                n_links[b] + 1,
                classes[a] | classes[b],
            )
            classes.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(classes[doc_id]), n_links[doc_id]) for doc_id in shingle_sets]


def mutate_text(text, rng, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    chain_words = prose(1, 400).split()
    boundary_words = prose(2, 55).split()
    samples = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(boundary_words[:length]) for length in (44, 54, 55)),
        *(mutate_text(prose(3, 150), rng, rng.randint(0, 3)) for _ in range(120)),
        *(f"{prose(4, 70)} {prose(100 + n, 30)}" for n in range(60)),
        *(
            f"{prose(4, 70)} {prose(100 + n, length)}"
            for n in range(4)
            for length in (5, 10, 11, 17, 29, 54, 55)
        ),
        prose(4, 70),
        *(
            f"{prose(7, rng.randint(150, 170))} {prose(200 + n // 3, rng.randint(0, 45))}"
            for n in range(90)
        ),
        *[prose(5, 30), prose(5, 30).upper().replace("É", "é") + "!"] * 20,
        *(mutate_text(prose(6, 30_000), rng, 100) for _ in range(2)),
    ]
    rng.shuffle(samples)
    return dict(enumerate(samples))


@pytest.mark.parametrize("block_size", [7, 256])
def test_classes_and_link_counts_match_brute_force(spark, texts, block_size):
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            jaccard_join(documents(spark, texts.items()), block_size=block_size),
            brute_force_jaccard_join(texts),
        )


def test_dedup_keeps_min_id_per_class_when_large_buckets_are_partially_compared(
    spark, texts
):
    deduplicated = drop_near_duplicates(
        documents(spark, texts.items()), block_size=7
    ).select("doc_id")
    assert_same_rows(
        deduplicated,
        [
            (doc_id,)
            for doc_id, class_id, _ in brute_force_jaccard_join(texts)
            if doc_id == class_id
        ],
    )


def test_dense_cluster_has_exact_link_counts_without_pairwise_comparison(spark):
    class NoVerificationForest(Forest):
        def verify(self, depths, batches):
            assert not list(batches)
            yield from ()

    docs = spark.range(5000).selectExpr(
        "id AS doc_id", f"concat('{prose(1, 200)} ', id) AS text"
    )
    assert jaccard_join(docs, NoVerificationForest()).groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, 4999, 5000)]


def make_counting_forest(spark):
    """Return an LSH forest and an accumulator that counts the texts passed to its `verify` method."""
    n_verified = spark.sparkContext.accumulator(0)

    class CountingForest(Forest):
        def verify(self, depths, batches):
            for batch in batches:
                n_verified.add(len(batch["members"].flatten()))
                yield from Forest.verify(self, depths, [batch])

    return CountingForest(), n_verified


@pytest.mark.parametrize(
    "with_template", [False, True], ids=["pages_alone", "with_the_bare_template"]
)
def test_template_heavy_pages_are_not_compared_pairwise(spark, with_template):
    forest, n_verified = make_counting_forest(spark)
    pages = [f"{prose(0, 170)} {prose(1 + n, 30)}" for n in range(6000)] + [
        prose(0, 170)
    ] * with_template
    expected = [
        (n, 0, 1 if n < 6000 else 6000) if with_template else (n, n, 0)
        for n in range(len(pages))
    ]
    assert_same_rows(jaccard_join(documents(spark, enumerate(pages)), forest), expected)
    assert n_verified.value <= 5 * len(pages) * with_template


def test_shared_template_alone_does_not_generate_candidates(spark):
    forest, n_verified = make_counting_forest(spark)
    # Every tenth page has a near-duplicate; all others share only the template.
    pages = [
        f"{prose(0, 70)} {prose(1 + n - (n % 10 == 1), 30)} {n}" for n in range(4000)
    ]
    expected = [(n, n - (n % 10 == 1), int(n % 10 < 2)) for n in range(4000)]
    assert_same_rows(jaccard_join(documents(spark, enumerate(pages)), forest), expected)
    assert n_verified.value < len(pages)


@pytest.mark.parametrize("max_holders", [2, 20])
def test_rare_prefixes_of_near_duplicates_overlap_if_either_is_distinctive(
    spark, texts, max_holders
):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    rows = [(doc_id, text, len(shingle_sets[doc_id])) for doc_id, text in texts.items()]
    docs = inline_table(spark, rows, "doc_id bigint, text string, size bigint")
    prefixes = collect_by_id(find_rare_prefixes(docs, Forest(), max_holders))
    distinctive_ids = [doc_id for doc_id, row in prefixes.items() if row.distinctive]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a in distinctive_ids
        for b in shingle_sets
        if a != b
    )
    links = [
        (a, b)
        for a, b, overlap in pairs
        if 9 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    assert links and all(
        set(prefixes[a].shared) & set(prefixes[b].shared) for a, b in links
    )


def test_report_matches_brute_force(spark, larger_dir, corpus):
    assert_same_rows(
        near_duplicate_classes(spark, larger_dir), brute_force_jaccard_join(corpus)
    )


def test_prefix_depth_is_reduced_only_for_low_similarity_pairs():
    forest = Forest()
    assert forest.sufficient_depth({0.97: 10_000}, forest.height) == forest.height
    assert (
        forest.sufficient_depth({0.8: 10_000}, forest.height)
        == forest.shallowest
        < forest.height
    )
    assert forest.recall(forest.threshold, forest.shallowest) >= forest.target_recall
    with pytest.raises(ValueError):
        Forest(threshold=0.1)


def test_pairs_at_similarity_threshold_require_shorter_prefixes(spark):
    paired_texts = [
        " ".join(prose(n, 54).split()[:length])
        for n in range(600)
        for length in (44, 54)
    ]
    docs = documents(spark, enumerate(paired_texts))
    assert jaccard_join(docs).filter("n_links = 1").count() == 1200
    assert (
        1080
        <= jaccard_join(docs, Forest(target_recall=0.9)).filter("n_links = 1").count()
        < 1200
    )


def test_minhash_agreement_approximates_jaccard_similarity():
    words = prose(9, 304).split()
    shingle_sets = ShingleSets.of(
        pa.array([" ".join(words[:204]), " ".join(words[100:])]), 5
    )
    signature_a, signature_b = shingle_sets.signatures(4000)
    assert shingle_sets.similarities()[0, 1] == 1 / 3
    assert np.mean(signature_a == signature_b) == pytest.approx(1 / 3, abs=0.03)


def test_dedup_keeps_one_row_per_class_with_duplicate_rows_and_nulls(spark):
    text = prose(1, 200)
    other_text = prose(2, 50)
    rng = random.Random(1)
    rows = [
        (3, text),
        (3, text),
        (4, mutate_text(text, rng, 1)),
        (5, other_text),
        (5, other_text),
        (7, None),
        (8, ""),
    ]
    docs = with_extra_columns(
        documents(spark, rows + [(None, text)] * 2), "class_id", "_class_id", "row"
    )
    expected = [(3, text), (5, other_text), (7, None), (None, text), (None, text)]
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, "extra", "extra", "extra") for row in expected],
    )
    assert_same_rows(
        jaccard_join(docs), [(3, 3, 1), (4, 3, 1), (5, 5, 0), (7, 7, 1), (8, 7, 1)]
    )


def test_rows_with_same_id_are_treated_as_one_document(spark):
    assert (
        drop_near_duplicates(
            documents(spark, [(1, prose(1, 30)), (1, prose(2, 30))])
        ).count()
        == 1
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
