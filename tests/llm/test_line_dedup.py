import hashlib
from collections import defaultdict

import pytest

from slotstar.llm.line_dedup import _prune_rare_candidates, dedup_lines
from slotstar.llm.queries import shared_line_report
from slotstar.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows

FOOTER = "This made-up footer is shared by many of the documents"


def brute_force_line_dedup(rows, select_owner=max):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owners = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or owners.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows():
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *(
            f"{prose(n, 12)}\n{FOOTER}\n\n \t{FOOTER.upper()}\r\n{prose(-n, 12)}\n"
            for n in range(1, 40)
        ),
        *["é" * 39, "é" * 40, "É" * 40 + "\n" + "É" * 40] * 5,
        *["A line that only four documents hold, though twice each\n" * 2] * 4,
        "\n".join([*(prose(n, 9) for n in range(100, 20_000)), FOOTER]),
        FOOTER,
    ]
    duplicate_rows = [
        (-1, "The same row five times is still only a single document")
    ] * 5
    return [
        *enumerate(texts),
        *duplicate_rows,
        (-2, FOOTER),
        (-2, FOOTER),
        (-2, None),
        (None, FOOTER),
    ]


@pytest.mark.parametrize("filter_bytes", [64, 2**20])
def test_dedup_is_exact_even_with_saturated_filter(spark, rows, filter_bytes):
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            dedup_lines(documents(spark, rows), filter_bytes=filter_bytes),
            brute_force_line_dedup(rows),
        )


def test_min_doc_id_retains_line_when_newest_first_is_false(spark, rows):
    assert_same_rows(
        dedup_lines(documents(spark, rows), newest_first=False),
        brute_force_line_dedup(rows, min),
    )


def test_rare_lines_are_pruned_before_text_is_shuffled(spark):
    candidates = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id < 1000, -1 - id div 5, id div 4) || '' AS key"
    )
    counts = _prune_rare_candidates(candidates, 5).selectExpr(
        "count_if(doc_id < 1000)", "count_if(doc_id >= 1000)"
    )
    n_frequent, n_rare = counts.first()
    assert n_frequent == 1000 and n_rare < 800


def test_handles_column_collisions_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, enumerate([FOOTER] * 5)), "n_lines", "_lost", "key"
    )
    result = dedup_lines(docs).select("n_lines", "n_dropped", "_lost", "key")
    assert_same_rows(
        result, [(1, 0, "extra", "extra")] + [(1, 1, "extra", "extra")] * 4
    )
    assert dedup_lines(docs.limit(0)).collect() == []


def test_report_matches_brute_force(spark, larger_dir, corpus):
    deduplicated = brute_force_line_dedup(corpus.items())
    expected = [
        (doc_id, *counts, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in deduplicated
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(shared_line_report(spark, larger_dir), expected)
