"""A Bloom filter built from DataFrame functions, which keeps most non-matching rows out of a join's shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from slotstar.llm.columns import unique_column_name

# The filter grows with the key count up to this many 64-bit words, keeping false positives low for about 30 million keys.
MAX_WORDS = 2**22

_KEYS_PER_WORD = 2


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into rows whose `key` may occur in `build_df` and rows whose key definitely does not."""
    word_index_col = unique_column_name(probe_df, "_word_no")
    bits_col = unique_column_name(probe_df, "_bits")
    n_words = min(build_df.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = expr(f"shiftrightunsigned(xxhash64(`{key}`), 24) % {n_words}")
    # shiftleft uses only the low six bits of the shift amount.
    bit_masks = (
        expr(f"shiftleft(1L, shiftright(hash(`{key}`), {shift}))")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)

    bloom_filter = build_df.groupBy(word_index.alias(word_index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined = probe_df.join(
        broadcast(bloom_filter), word_index == col(word_index_col), "left"
    )
    might_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(word_index_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_index_col, bits_col)
