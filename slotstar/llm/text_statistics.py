"""Document-level text statistics for quality filtering."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from slotstar.llm.batches import (
    count_per_segment,
    interval_coverage_mask,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
    to_struct_array,
    make_text_udf,
)
from slotstar.llm.words import WHITESPACE_RULE, WHITESPACE, Words, split_words

SYMBOLS = "#*$%&|<>"

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)

_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    raw_bytes = data.tobytes()

    def count_bytes(byte_values: bytes) -> np.ndarray:
        mask = raw_bytes.translate(bytes(byte in byte_values for byte in range(256)))
        return count_per_segment(np.frombuffer(mask, bool), offsets)

    return {
        "word_chars": np.diff(offsets)
        - count_bytes(WHITESPACE.encode() + _UTF8_CONTINUATION),
        "n_symbols": count_bytes(SYMBOLS.encode()),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
        "n_punctuation": count_bytes(string.punctuation.encode()),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"text_no": line_lists.value_parent_indices(), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.not_equal(pc.ascii_trim(lines["line"], WHITESPACE), ""))
    distinct = lines.group_by(["text_no", "line"], use_threads=False).aggregate([])
    n_lines, n_distinct = (
        np.bincount(rows["text_no"].to_numpy(), minlength=len(texts))
        for rows in (lines, distinct)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    """Count the distinct words and the words covered by repeated 8-grams in each text.

    Uses prefix doubling: an n-gram can repeat only if both of its halves do.
    """
    n_words = len(words.ids)
    vocab_size = max(1, len(words.vocabulary))
    text_idx = offsets_to_parent_indices(words.offsets)
    starts = np.arange(n_words)
    distinct, ngram_ids, counts = np.unique(
        text_idx * vocab_size + words.ids, return_inverse=True, return_counts=True
    )
    for half_width in (1, 2, 4):
        id_by_position = np.full(n_words + half_width, -1)
        id_by_position[starts] = np.where(counts[ngram_ids] > 1, ngram_ids, -1)
        starts = starts[
            (id_by_position[starts] >= 0) & (id_by_position[starts + half_width] >= 0)
        ]
        starts = starts[text_idx[starts] == text_idx[starts + half_width]]
        pair_keys = (
            id_by_position[starts] * n_words + id_by_position[starts + half_width]
        )
        _, ngram_ids, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
    starts = starts[counts[ngram_ids] > 1]
    return {
        "n_distinct_words": np.bincount(
            distinct // vocab_size, minlength=len(words.counts)
        ),
        "n_repeat_words": count_per_segment(
            interval_coverage_mask(starts, starts + 8, n_words), words.offsets
        ),
    }


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITESPACE_RULE)
    counts = (
        {"n_words": words.counts}
        | _character_counts(texts)
        | _line_counts(texts)
        | _repetition_counts(words)
    )
    return to_struct_array(**{name: counts[name] for name in COUNT_FIELDS})


def text_statistics(text: Column | str) -> Column:
    """Return a struct column with the `COUNT_FIELDS`. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and `word_chars` is their total character count. Uppercase
    letters, digits and punctuation are ASCII only. `n_lines` counts non-blank lines, and `n_dup_lines`
    counts those that duplicate an earlier line. `n_repeat_words` counts the words covered by any
    word 8-gram that occurs at least twice in the text.
    """
    return make_text_udf(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )(text)
