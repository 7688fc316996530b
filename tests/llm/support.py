"""Synthetic texts and tables for the corpus tests."""

import random
import re
from collections.abc import Iterable

from hypothesis import strategies as st
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from slotstar.sources.inline import inline_table

# Synthetic edge cases that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "one",
    "!!! ???",
    "nul\x00inside and\x1cseparators\x85next\xa0line\u2028end",
    "\ufeffÉCOLE İstanbul \u212a ΣΊΣΥΦΟΣ straße",
    "😀 emoji 👩\u200d👩\u200d👧 and 𝔞𝔰𝔱𝔯𝔞𝔩 letters 漢字かな 한국어 단어",
    "windows\r\nline ends\r\nwindows\r\n",
    "x" * 3000,
]

# Generate texts from fragments where tokenizers tend to disagree on token boundaries.
_FRAGMENTS = [
    *" \n\t\xa0\u3000\x1c\x85'.,!<|as7éß漢😀",
    "ll",
    "re",
    "the",
    "<|endoftext|>",
    "<|endof",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.builds(str.__mul__, st.sampled_from(_FRAGMENTS), st.sampled_from([1, 1, 2, 50]))
).map("".join)


def prose(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no word 5-gram."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return inline_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in names})


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
