"""Information-theoretic sanitisation (Sanchez and Batet, "C-sanitized", 2016), using only DataFrame functions.

Masking an identifier is not enough if other terms can re-identify its owner. How much a term discloses about
each protected entity is estimated from the whole corpus; see `disclosure`. A term that reaches the disclosure
threshold for any entity is replaced everywhere: with its most specific hypernym that is below the same
threshold, or with a placeholder if there is none.

The documents are scanned three times: once to extract terms and entities, once for the documents that need
no term replaced, and once for the rest. Only that last group is shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slotstar.functions.constants import typed_literal
from slotstar.llm.columns import (
    bisect,
    let,
    locate_all,
    null_to_empty,
    running,
    unique_column_name,
    with_struct_fields,
)
from slotstar.llm.disclosure import (
    TERM_SEPARATOR,
    compute_disclosure_scores,
    explode_terms,
)
from slotstar.llm.identifiers import IDENTIFIERS, SECRET, EntityKind
from slotstar.llm.screens import split_by_bloom_filter
from slotstar.llm.taxonomy import HYPERNYMS, build_ancestor_map
from slotstar.operators.joins import null_safe_join
from slotstar.session import pin
from slotstar.sources.inline import inline_table

TERM_KIND = "term"
REMOVED = "[removed]"

_TERM_PATTERN = r"[\p{L}\p{M}]++"

# The UTF-32 decoder strips a leading byte order mark. Prepending this one preserves any BOM in the text itself.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Policy:
    """Sanitisation settings: the entity kinds to protect and the disclosure threshold.

    A term must disclose less than `max_disclosure` of any entity's information. `taxonomy` maps lowercase words
    and classes to their direct hypernym. A document contains a class if it contains any word in that class.
    """

    kinds: Sequence[EntityKind] = (*IDENTIFIERS, SECRET)
    max_disclosure: float = 0.95
    taxonomy: Mapping[str, str] = field(default_factory=HYPERNYMS.copy)


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _row_key() -> Column:
    """Hash a row into a join key. Colliding rows only share revealing terms, which must be replaced anyway."""
    return xxhash64("doc_id", "text")


def _build_profiles(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return each row's `key` and the inputs to `compute_disclosure_scores`. Terms include their hypernyms."""
    text = null_to_empty("text")
    ancestor_map = build_ancestor_map(policy.taxonomy)

    def add_hypernyms(terms: Column) -> Column:
        taxonomy_terms = array_intersect(
            terms, typed_literal(list(ancestor_map), "array<string>")
        )
        ancestors = transform(
            taxonomy_terms,
            lambda term: typed_literal(ancestor_map, "map<string,array<string>>")[term],
        )
        return array_join(array_union(terms, flatten(ancestors)), TERM_SEPARATOR)

    entities = concat(*(kind.entities(text) for kind in policy.kinds))
    profiles = docs.select(
        _row_key(), xxhash64(text), entities, let(_extract_terms(text), add_hypernyms)
    )
    return pin(profiles.toDF("key", "document", "entities", "terms"))


def _select_revealing_terms(profiles: DataFrame, policy: Policy) -> DataFrame:
    revealing_terms = pin(
        compute_disclosure_scores(profiles).filter(
            col("disclosure") >= policy.max_disclosure
        )
    )
    hypernyms = inline_table(
        profiles.sparkSession, zip(set(policy.taxonomy.values())), "term string"
    )
    unsafe_hypernyms = {
        row["term"] for row in revealing_terms.join(hypernyms, "term", "semi").collect()
    }
    safe_replacements = [
        (word, next((name for name in ancestors if name not in unsafe_hypernyms), None))
        for word, ancestors in build_ancestor_map(policy.taxonomy).items()
    ]
    replacement_lookup = inline_table(
        profiles.sparkSession, safe_replacements, "term string, replacement string"
    )
    return revealing_terms.join(replacement_lookup, "term", "left").fillna(
        {"replacement": REMOVED}
    )


def find_revealing_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each `term` or class that reaches the threshold, with its maximum `disclosure` (up to 1) and `replacement`."""
    return (
        _select_revealing_terms(_build_profiles(docs, policy), policy)
        .filter("term <> ''")
        .select("term", "disclosure", "replacement")
    )


def _replacements_by_row(profiles: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Collect the sorted, distinct (`term`, `replacement`) pairs of the revealing terms for each row `key`.

    Most documents mention no entity and contain few revealing terms, so they use a separate Bloom filter.
    """

    def find_candidates(condition: str, terms: DataFrame) -> DataFrame:
        return split_by_bloom_filter(
            profiles.filter(condition).select("key", explode_terms()), terms, "term"
        )[0]

    candidates = find_candidates("size(entities) > 0", revealing_terms).union(
        find_candidates("size(entities) = 0", revealing_terms.filter("elsewhere"))
    )
    matches = null_safe_join(
        candidates, revealing_terms.select("term", "replacement"), ["term"], "inner"
    )
    return pin(
        matches.groupBy("key").agg(
            sort_array(collect_set(struct("term", "replacement")))
        )
    )


def _find_spans(text: Column, replacements: Column, policy: Policy) -> Column:
    def build_span(kind: str, offsets: Column, replacement: Column | str) -> Column:
        fields = {
            "kind": kind,
            "start": offsets["start"],
            "end": offsets["end"],
            "replacement": replacement,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def find_entity_spans(kind: EntityKind) -> Column:
        return transform(
            kind.spans(text),
            lambda offsets: build_span(kind.name, offsets, f"[{kind.name}]"),
        )

    def find_term_spans(sorted_terms: Column) -> Column:
        def look_up_term(term: Column, offsets: Column) -> Column:
            def build_span_if_match(entry: Column) -> Column:
                return when(
                    entry["term"] == term,
                    build_span(TERM_KIND, offsets, entry["replacement"]),
                )

            return let(
                get(replacements, bisect(sorted_terms, term)), build_span_if_match
            )

        return array_compact(
            zip_with(
                _extract_terms(text), locate_all(text, lit(_TERM_PATTERN)), look_up_term
            )
        )

    term_spans = when(
        replacements.isNotNull(), let(replacements["term"], find_term_spans)
    ).otherwise(array())
    return concat(*map(find_entity_spans, policy.kinds), term_spans)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in the text. Overlapping spans are merged and use the earliest, longest span's replacement."""

    def assemble_text(
        utf32_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_BYTE_ORDER_MARK),
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        return concat_ws(
            "",
            transform(sorted_spans, build_segment),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    def to_sort_key(span: Column) -> Column:
        return span.dropFields("kind").withField("end", -span["end"])

    def rewrite_text(sorted_spans: Column) -> Column:
        running_max_ends = running(
            transform(sorted_spans, lambda span: -span["end"]), greatest
        )
        # UTF-32 has a fixed four bytes per character, so slicing does not scan from the start of the text.
        return let(
            encode(text, "UTF-32"),
            lambda utf32_bytes: let(
                running_max_ends,
                lambda max_ends: assemble_text(utf32_bytes, sorted_spans, max_ends),
            ),
        )

    return when(
        size(spans) > 0, let(sort_array(transform(spans, to_sort_key)), rewrite_text)
    ).otherwise(text)


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add the `spans` of personal data in each `text`, and the `sanitised` text.

    A span has a `kind`, `start` and exclusive `end` character offsets, and a `replacement`. Spans are
    ordered by kind (in policy order, with revealing terms last) and then by start. Spans of different
    kinds may overlap. A term is a case-insensitive sequence of letters.

    Null or empty texts have no spans and are returned unchanged. Long texts are processed in full, regardless
    of the distance between terms and entities. Null ids have no effect, and duplicate rows are preserved.
    Exact duplicates of a text containing an entity count as one observation, but near duplicates count
    separately, so remove those first. Empty input produces empty output.
    """
    key_col = unique_column_name(docs, "_key")
    replacements_col = unique_column_name(docs, "_replacements")
    profiles = _build_profiles(docs, policy)
    row_replacements = _replacements_by_row(
        profiles, _select_revealing_terms(profiles, policy)
    ).toDF(key_col, replacements_col)
    candidates, unmatched = split_by_bloom_filter(
        docs.withColumn(key_col, _row_key()), row_replacements, key_col
    )
    with_replacements = unmatched.unionByName(
        candidates.join(row_replacements, key_col, "left"), allowMissingColumns=True
    )
    with_spans = with_struct_fields(
        with_replacements,
        struct(
            _find_spans(null_to_empty("text"), col(replacements_col), policy).alias(
                "spans"
            )
        ),
    )
    return with_spans.drop(key_col, replacements_col).withColumn(
        "sanitised", _replace_spans(col("text"), col("spans"))
    )
