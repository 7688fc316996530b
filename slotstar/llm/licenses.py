"""Detect licence notices with priority-ordered regex rules, using only built-in DataFrame functions.

Text is tokenized into lowercase words, so line breaks, comment markers and punctuation are
ignored. A rule is evaluated only if its keyword is among those words; most texts trigger no rules.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from slotstar.llm.columns import (
    ascii_lower,
    let,
    locate_all,
    null_to_empty,
    running,
    with_struct_fields,
)
from slotstar.llm.license_rules import RULES, LicenseRule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "array<struct<rule: int, label: string, keyword: string, pattern: string, score: double>>"


def _rules_to_literal(rules: Sequence[LicenseRule]) -> Column:
    """Encode the rules as one literal. Patterns consume each word's trailing space, so counting spaces counts words."""
    rows = [
        asdict(rule) | {"rule": i, "pattern": f"(?<![^ ])(?:{rule.pattern}) "}
        for i, rule in enumerate(rules)
    ]
    return from_json(lit(json.dumps(rows)), _RULE_TYPE)


def _word_count(spaced: Column) -> Column:
    return octet_length(spaced) - octet_length(replace(spaced, lit(" ")))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _find_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the rules whose keyword appears in `words`.

    The keyword prefilter uses Unicode-lowercased `words`, which is faster and causes no false negatives.
    The patterns run on text with only A to Z lowercased.
    """

    def match_rule(rule: Column, spaced: Column) -> Column:
        rule_fields = [rule[name].alias(name) for name in ("rule", "label", "score")]
        spans = locate_all(spaced, rule["pattern"], _word_count)
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"), span["end"].alias("end"), *rule_fields
            ),
        )

    def apply_rules(found_keywords: Column) -> Column:
        candidate_rules = F.filter(
            _rules_to_literal(rules),
            lambda rule: array_contains(found_keywords, rule["keyword"]),
        )
        text = concat(
            array_join(_extract_words(ascii_lower(col("text"))), " "), lit(" ")
        )
        matches = let(
            text,
            lambda spaced: flatten(
                transform(candidate_rules, lambda rule: match_rule(rule, spaced))
            ),
        )
        return when(size(found_keywords) > 0, matches).otherwise(array())

    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    return let(array_intersect(words, keywords), apply_rules)


def _sort_matches(matches: Column) -> Column:
    """Sort matches by start position, then by descending length, then by rule priority."""

    def compare(a: Column, b: Column) -> Column:
        by_end = when(a["end"] != b["end"], b["end"] - a["end"]).otherwise(
            a["rule"] - b["rule"]
        )
        return when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(by_end)

    return array_sort(matches, compare)


def _drop_contained_matches(matches: Column) -> Column:
    """Drop matches contained in another. In sorted order, these are exactly those ending no later than a prior match."""

    def keep_outermost(max_ends: Column) -> Column:
        return F.filter(
            matches,
            lambda match, i: match["end"] > coalesce(get(max_ends, i - 1), lit(0)),
        )

    return let(running(matches["end"], greatest), keep_outermost)


def _drop_lower_priority_overlaps(matches: Column) -> Column:
    """Drop matches that overlap a match from a higher-priority (earlier) rule.

    No match contains another, so starts and ends are both increasing, and a match of n words can overlap only
    its n nearest neighbours on either side.
    """

    def should_keep(match: Column, i: Column) -> Column:
        def is_higher_priority_overlap(other: Column) -> Column:
            return (
                (other["rule"] < match["rule"])
                & (other["start"] < match["end"])
                & (match["start"] < other["end"])
            )

        length = match["end"] - match["start"]
        neighbour_indices = sequence(
            greatest(i - length, lit(0)), least(i + length, size(matches) - 1)
        )
        return ~exists(
            neighbour_indices, lambda j: is_higher_priority_overlap(matches[j])
        )

    return F.filter(matches, should_keep)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Annotate each row with the licence notices found in its `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Added columns:

    - `n_words`, and all `matches`: `start` and exclusive `end` as word offsets, the `rule`'s index in
      `rules`, its `label` and its `score`;
    - `detections`: the matches not contained in another and, among those, not overlapping a match from
      an earlier rule. For identical spans, the earliest rule's match is kept;
    - `labels`, sorted and distinct, and the highest `score` of the detections (0 if there are none).

    Null or empty text has no words, and very long text is scanned in full. Rows are scanned independently with
    no shuffle, so null ids and duplicate rows have no effect. Empty input produces empty output.
    """

    def scan(words: Column) -> Column:
        matches = _sort_matches(_find_matches(words, rules))
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    with_matches = with_struct_fields(
        docs, let(_extract_words(lower(null_to_empty("text"))), scan)
    )
    with_detections = with_matches.withColumn(
        "detections",
        let(_drop_contained_matches(col("matches")), _drop_lower_priority_overlaps),
    )
    labels = sort_array(array_distinct("detections.label"))
    return with_detections.withColumns(
        {"labels": labels, "score": coalesce(array_max("detections.score"), lit(0.0))}
    )
