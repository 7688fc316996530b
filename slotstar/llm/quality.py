"""Quality filtering by two fixed rules, followed by rules learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    when,
    xxhash64,
)

from slotstar.llm.columns import with_struct_fields
from slotstar.llm.decision_list import Rule, first_match, learn_rules
from slotstar.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _fixed_rejection_reason() -> Column:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return when(col("n_words") < MIN_WORDS, "too short").when(
        too_repetitive, "too repetitive"
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features available to learned rules, derived from the text statistics."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "words": col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Select the `sample_size` labelled documents with the lowest id hashes, pre-filtering to keep the sort small."""
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("junk"))
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        doc_labels.where(uniform_hash * doc_labels.count() <= 2 * sample_size + 100)
        .orderBy(uniform_hash, "doc_id")
        .limit(sample_size)
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn ordered rules that reject the junk documents missed by the fixed rules.

    `labels` has `doc_id` and `quality` (0 for junk). At most `max_examples` labels are sampled by id
    hash, which bounds the size of the broadcast and of the statistics collected for training.

    Null labels and labels with no matching document are ignored. A document with conflicting labels is junk,
    and a duplicate `doc_id` counts as one example. No rules are returned unless both classes have examples.
    """
    sample = docs.select("doc_id", "text").join(
        broadcast(_sample_labels(labels, max_examples)), "doc_id"
    )
    with_stats = sample.select(
        "doc_id", "junk", text_statistics("text").alias("counts")
    )
    deduplicated = (
        with_stats.groupBy("doc_id", "junk")
        .agg(F.max("counts").alias("counts"))
        .select("*", "counts.*")
    )
    features = [value.alias(name) for name, value in _feature_columns().items()]
    examples = (
        deduplicated.where(_fixed_rejection_reason().isNull())
        .select("doc_id", "junk", *features)
        .toArrow()
        .to_pandas()
    )
    examples = examples.set_index("doc_id").sort_index()
    is_junk = examples.pop("junk").to_numpy(bool)
    return learn_rules(examples, is_junk, min_cover=max(3, len(is_junk) // 1000))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, `base_failed` (rejected by a fixed rule), `kept`, and the rejection `reason`.

    Rows are evaluated independently without a shuffle, so null ids and duplicate rows have no
    effect. Null or empty texts are rejected as too short, and long texts are not truncated. Empty
    input produces empty output.
    """
    reason = coalesce(_fixed_rejection_reason(), first_match(rules, _feature_columns()))
    result_columns = {
        "base_failed": _fixed_rejection_reason().isNotNull(),
        "kept": reason.isNull(),
        "reason": reason,
    }
    return with_struct_fields(docs, text_statistics("text")).withColumns(result_columns)
