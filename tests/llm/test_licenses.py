import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotstar.llm.license_rules import RULES, parse_rules
from slotstar.llm.licenses import scan_licenses
from slotstar.llm.queries import license_report
from slotstar.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_lowercase,
    with_extra_columns,
)
from tests.support import get_physical_plan, write_table

NOTICES = {
    "Released under the MIT License.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License")': ["apache-2.0"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "GNU Affero General\n * Public License": ["agpl"],
    "the GNU General Public License as published by the Free Software Foundation; either\n"
    "# version 2 of the License, or (at your option) any later version.": [
        "gpl-2.0-or-later"
    ],
    "// SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note": [
        "gpl-2.0",
        "linux-syscall-note",
    ],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-4.0",
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction': [
        "mit"
    ],
    "Kaffee mit Milch, an Apache helicopter, and a submit license button": [],
}


def brute_force_license_matches(text, rules):
    """Run every rule without the keyword prefilter and return the matches before and after overlap suppression."""
    normalized = "".join(f"{word} " for word in tokenize_lowercase(text))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern}) ", normalized)
    ]

    def contains(outer, inner):
        return (
            outer[0] <= inner[0]
            and inner[1] <= outer[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    outermost = [a for a in matches if not any(contains(b, a) for b in matches)]
    detections = [
        a
        for a in outermost
        if not any(b[2] < a[2] and b[0] < a[1] and a[0] < b[1] for b in outermost)
    ]
    return sorted(matches), sorted(detections)


def assert_matches_brute_force(spark, texts, rules):
    for row in scan_licenses(documents(spark, enumerate(texts)), rules).collect():
        actual = tuple(
            sorted(match[:3] for match in row[column])
            for column in ("matches", "detections")
        )
        assert actual == brute_force_license_matches(row.text, rules)
        assert row.n_words == len(tokenize_lowercase(row.text))


def test_assigns_most_specific_label_to_each_notice(spark):
    rows = scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.labels for row in rows} == NOTICES
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)


def test_builtin_rules_match_brute_force(spark):
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *NOTICES, " é ".join(NOTICES)], RULES
    )


def test_overlaps_are_resolved_by_containment_and_then_priority(spark):
    rules = parse_rules(
        "one b b c\ntwo a a b\nthree c c(?: c)+ a\nfour a a b\nfive d a b c d\nsix d d a\nseven a a"
    )
    rng = random.Random(1)
    assert_matches_brute_force(
        spark, [" ".join(rng.choices("abcd", k=60)) for _ in range(40)], rules
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.data())
@pytest.mark.parametrize("score", sorted({rule.score for rule in RULES}))
def test_every_match_contains_rule_keyword(score, data):
    for rule in (rule for rule in RULES if rule.score == score):
        assert rule.keyword in data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        ).split(" "), rule


def test_every_rule_matches_generated_examples_in_jvm(spark):
    texts = []
    for rule in RULES:
        example_settings = settings(
            max_examples=2, deadline=None, database=None, derandomize=True
        )
        example_settings(
            given(st.from_regex(rule.pattern, fullmatch=True))(
                lambda text: texts.append(text)
            )
        )()
    assert_matches_brute_force(spark, texts, RULES)
    assert {
        match[2]
        for text in texts
        for match in brute_force_license_matches(text, RULES)[0]
    } == set(range(len(RULES)))


def test_long_text_with_many_notices_is_fully_scanned(spark):
    result = scan_licenses(
        documents(spark, [(1, "GNU General Public License v3. " * 20_000)])
    )
    assert result.selectExpr(
        "size(detections)", "element_at(detections, -1).end"
    ).first() == (20_000, 100_000)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, [(None, "MIT license")] * 2), "labels", "matches", "_record"
    )
    assert [(row.labels, row["_record"]) for row in scan_licenses(docs).collect()] == [
        (["mit"], "extra")
    ] * 2
    assert scan_licenses(docs.limit(0)).collect() == []


def test_report_includes_base_phrases_suppressed_by_longer_notices(
    spark, tmp_path, corpus
):
    texts = [*corpus.values(), *EDGE_CASE_TEXTS, *NOTICES, " ".join(NOTICES)]
    write_table(
        tmp_path,
        DOCUMENTS,
        ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
    )
    report = license_report(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    for doc_id, row in collect_by_id(report).items():
        words = tokenize_lowercase(texts[doc_id])
        starts = range(len(words))
        matches = {
            i: label
            for label, phrase in phrases.items()
            for i in starts
            if words[i : i + len(phrase)] == phrase
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        labels = sorted({*matches.values()})
        assert row[1:6] == (len(words), len(matches), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))


def test_case_folding_is_ascii_only(spark):
    template = "Creative Commons Attribution-ShareAli{}e 4.0 International"
    rows_by_id = collect_by_id(
        scan_licenses(documents(spark, enumerate(map(template.format, "K\u212a"))))
    )
    assert ["cc-by-sa-4.0" in rows_by_id[doc_id].labels for doc_id in (0, 1)] == [
        True,
        False,
    ]
