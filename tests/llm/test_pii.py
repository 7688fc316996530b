"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from slotstar.llm.identifiers import protected_words
from slotstar.llm.pii import Policy, find_revealing_terms, sanitise
from slotstar.llm.queries import personal_data_report
from slotstar.llm.screens import split_by_bloom_filter
from slotstar.llm.taxonomy import HYPERNYMS, build_ancestor_map
from slotstar.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    capture_executed_plans,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def village(spark):
    """Build a corpus where "quillby" and "lighthouse" are quasi-identifiers for one email address.

    Many other documents mention a different kind of building.
    """
    templates = [
        "write to {} at the quillby lighthouse",
        "the Quillby lighthouse: {}",
        "{} at quillby",
        "to {} quillby",
    ]
    background_texts = [f"write to the light windmill at {n}" for n in range(60)]
    return documents(
        spark,
        enumerate(
            [
                *(text.format("ada@x.example") for text in templates),
                "at QUILLBY!",
                *background_texts,
            ]
        ),
    )


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = [
        *"..--++@  ()_é😀\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "4111111111111111",
        "555 0100",
        "x@y.z",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8 999.1.2.3.4",
            "+1234567 +12345678",
            "4111-1111-1111-1112 4111111111111111",
        ),
        f"{'9' * 400}.1.1.1 {'0' * 400}.1.1.1",
        *("".join(rng.choices(parts, k=60)) for _ in range(500)),
    ]
    rows_by_id = collect_by_id(sanitise(documents(spark, enumerate(texts))))
    assert {span.kind for row in rows_by_id.values() for span in row.spans} >= set(
        REFERENCE_PATTERNS
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in rows_by_id[doc_id].spans if span.kind != "term"
        ] == brute_force(text)
        assert rows_by_id[doc_id].spans or rows_by_id[doc_id].sanitised == text


def test_long_runs_and_many_mentions_avoid_stack_overflow_and_quadratic_time(spark):
    many_mentions = "".join(f"{prose(n, 3)} 10.0.0.1, " for n in range(30_000))
    texts = [
        "1 " * 300_000,
        "a" * 500_000 + " @",
        "x@" + "a." * 100_000 + "b",
        many_mentions,
    ]
    result = sanitise(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "spans.kind", "sanitised"
    )
    counts = [
        (row.kind.count("email"), row.sanitised.count("[ip]"))
        for _, row in sorted(collect_by_id(result).items())
    ]
    assert counts == [(0, 0), (0, 0), (1, 0), (0, 30_000)]


def test_disclosure_is_mutual_information_over_information_content(village):
    disclosures = {
        term: rest
        for term, *rest in find_revealing_terms(
            village, Policy(max_disclosure=0.9)
        ).collect()
    }
    assert disclosures["quillby"] == [
        pytest.approx(math.log((4 / 5) / (4 / 65)) / -math.log(4 / 65)),
        "[removed]",
    ]
    assert disclosures["lighthouse"] == [1.0, "building"]
    assert not {"write", "to", "the", "at", "light"} & set(disclosures)


def test_revealing_terms_are_replaced_even_when_entity_is_absent(spark, village):
    with settings(spark, LARGE_DATA_CONF):
        rows_by_id = collect_by_id(sanitise(village, Policy(max_disclosure=0.9)))
    assert rows_by_id[1].sanitised == "the [removed] building: [email]"
    assert rows_by_id[4].sanitised == "at [removed]!" and rows_by_id[4].spans == [
        ("term", 3, 10, "[removed]")
    ]
    assert all(
        row.sanitised == row.text for doc_id, row in rows_by_id.items() if doc_id > 4
    )


def brute_force_disclosures(texts, policy):
    """Map each revealing term to its (disclosure, replacement) by counting all entity-term co-occurrences."""
    ancestors = build_ancestor_map(policy.taxonomy)
    profiles = []
    for text in [
        *set(filter(brute_force, texts)),
        *(text for text in texts if not brute_force(text)),
    ]:
        terms = set(re.findall(r"[^\W\d_]+", text.lower()))
        entities = {text[start:end] for _, start, end in brute_force(text)}
        profiles.append(
            (entities, terms.union(*(ancestors.get(term, ()) for term in terms)))
        )
    entity_counts, term_counts = (
        Counter(value for profile in profiles for value in profile[i]) for i in (0, 1)
    )
    max_scores = Counter()
    for (entity, term), pair_count in Counter(
        pair for profile in profiles for pair in product(*profile)
    ).items():
        prior = entity_counts[entity] / len(profiles)
        max_scores[term] = max(
            max_scores[term],
            math.log(pair_count / term_counts[term] / prior) / -math.log(prior),
        )

    def get_replacement(term):
        return [
            *(
                name
                for name in ancestors.get(term, ())
                if max_scores[name] < policy.max_disclosure
            ),
            "[removed]",
        ][0]

    return {
        term: (score, get_replacement(term))
        for term, score in max_scores.items()
        if score >= policy.max_disclosure
    }


def test_disclosures_and_spans_match_brute_force(spark):
    rng = random.Random(2)
    words = [*prose(0, 300).split(), *HYPERNYMS]
    policy = Policy(max_disclosure=0.61)
    people = [(f"10.0.{n}.1", *rng.sample(words, 4)) for n in range(25)]

    def generate_text():
        mentioned_people = rng.sample(
            people[: rng.choice([4, 25])], rng.choice([0, 0, 1, 1, 3])
        )
        parts = [
            part for person in mentioned_people for part in person if rng.random() < 0.8
        ]
        parts += rng.choices(words, k=rng.choice([1, 5, 40]))
        return " ".join(
            rng.choice([part, part.upper()]) for part in rng.sample(parts, len(parts))
        )

    texts = [generate_text() for _ in range(200)] + [
        "10.1.1.1 10.1.1.2 twins",
        "10.1.1.2 twins 10.1.1.1",
        "twins",
    ]
    texts += texts[:20]
    expected = brute_force_disclosures(texts, policy)
    docs = documents(spark, enumerate(texts))
    assert (
        20 < len(expected) < 300
        and len({replacement for _, replacement in expected.values()}) > 3
    )
    assert_same_rows(
        find_revealing_terms(docs, policy),
        [(term, *entry) for term, entry in expected.items()],
    )
    for doc_id, row in collect_by_id(sanitise(docs, policy)).items():
        terms = (
            (*match.span(), expected.get(match[0].lower()))
            for match in re.finditer(r"[^\W\d_]+", texts[doc_id])
        )
        assert [span[1:] for span in row.spans if span.kind == "term"] == [
            (*offsets, entry[1]) for *offsets, entry in terms if entry
        ]


def test_redacts_names_at_any_distance_and_generalises_only_to_safe_hypernyms(spark):
    filler = "and so on " * 17
    cases = {
        "Quillby aged 42 pays with card 4111111111111111": "[removed] aged 42 pays with card [card]",
        "mail Eve eve77@x.example": "mail [removed] [email]",
        f"Zorvath {filler}10.0.0.7": f"[removed] {filler}[ip]",
        'mail oncologist token = "0123456789abcdef0123"': "mail worker [secret]",
    }
    background_texts = [
        f"nurse aged {n} pays with card and so on, mail" for n in range(9)
    ]
    rows_by_id = collect_by_id(
        sanitise(documents(spark, enumerate([*cases, *background_texts])))
    )
    assert [rows_by_id[doc_id].sanitised for doc_id in sorted(rows_by_id)] == [
        *cases.values(),
        *background_texts,
    ]


def test_directory_with_individual_pages_avoids_entity_term_cross_join(spark):
    names = ["".join(letters) for letters in product("bcdfghjklmnp", repeat=4)]
    pages = [f"{name} 10.{n // 250}.{n % 250}.1" for n, name in enumerate(names)]
    result = find_revealing_terms(
        documents(spark, enumerate([" ".join(pages), *pages]))
    )
    assert result.groupBy("disclosure").count().collect() == [(1.0, len(names))]


@pytest.mark.parametrize(("max_words", "most_passing"), [(2**22, 5100), (2, 50_000)])
def test_bloom_filter_has_no_false_negatives_and_is_selective_when_large_enough(
    spark, max_words, most_passing
):
    matched, unmatched = split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 10), "id", max_words
    )
    assert (
        matched.filter("id % 10 = 0").count()
        == 5000
        <= 50_000 - unmatched.count()
        == matched.count()
        <= most_passing
    )


def test_report_scans_documents_three_times_without_python_udfs(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = capture_executed_plans(lambda: personal_data_report(spark, sample_dir))
    assert plans.count("/documents.parquet]") == 3 and not re.search(
        "Python|Arrow", plans
    )


def test_duplicate_documents_do_not_inflate_disclosure(spark):
    texts = (
        ["harbour 10.0.0.1"] * 200 + [f"harbour {n}" for n in range(3)] + ["calm"] * 50
    )
    assert find_revealing_terms(documents(spark, enumerate(texts))).collect() == []


def test_supports_custom_entities_and_taxonomy(spark):
    policy = Policy(
        [protected_words("illness", ["Blue pox"])], taxonomy={"zorvex": "medicine"}
    )
    docs = documents(
        spark,
        enumerate(["takes Zorvex for blue POX", *["takes medicine for colds"] * 9]),
    )
    assert (
        collect_by_id(sanitise(docs, policy))[0].sanitised
        == "takes medicine for [illness]"
    )


def test_handles_overlapping_spans_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    rows = [(None, "\ufeff😀 +1 10.20.30.40 and\ufeff 1.2.3.4@x.example\ufeff")] * 2
    docs = with_extra_columns(
        documents(spark, rows), "spans", "_key", "_replacements", "term"
    )
    result = sanitise(docs).select("sanitised", "_key", "term").collect()
    assert (
        result == [("\ufeff😀 [phone] and\ufeff [email]\ufeff", "extra", "extra")] * 2
    )
    assert sanitise(docs.limit(0)).collect() == []


def test_report_matches_brute_force_without_python_udfs(spark, larger_dir, corpus):
    report = personal_data_report(spark, larger_dir)
    assert not re.search("Python|Arrow", get_physical_plan(report))
    for doc_id, row in collect_by_id(report).items():
        spans = brute_force(corpus[doc_id])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
