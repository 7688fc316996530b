"""Deterministic train/test splits and bootstrap resampling.

Sampling uses a seeded hash of the row id, so results are unaffected by task retries, partitioning
or row order.
"""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    create_map,
    expr,
    inline,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from slotstar.operators.selection import select_order_statistics

# Maximum bootstrap weight. The Poisson(1) tail probability beyond this is less than 1e-14.
_MAX_DRAWS = 16

# The Poisson(1) CDF scaled to the bigint range. A sampling hash below the threshold at index k has weight at most k.
_POISSON_THRESHOLDS = [
    int(cdf * 2**64) - 2**63
    for cdf in itertools.accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_DRAWS)
    )
]


def sampling_hash(id_col: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed bigint per row, independent across salts.

    For a fixed seed the hash is a permutation of the 64-bit integers, so distinct ids never collide.
    """
    return xxhash64(lit(f"{seed}/{salt}"), col(id_col).cast("bigint"))


def stratified_split(
    df: DataFrame,
    id_col: str,
    stratum_col: str,
    split_cols: Sequence[str],
    seed: int,
    train_ratio: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Add an independent `train`/`test` assignment column for each name in `split_cols`.

    A stratum of n rows gets exactly ceil(train_ratio * n) training rows: those with the lowest
    sampling hashes. Only the cutoff hash is computed, so the rows are never sorted or shuffled.
    The cutoff lies within about sqrt(n) rows of its expected value; starting there halves the number of scans.
    `id_col` must contain unique integers, and `stratum_col` must be a low-cardinality string column.
    """
    hashes = {name: sampling_hash(id_col, seed, name) for name in split_cols}
    group_keys = {
        name: concat_ws("/", lit(str(i)), stratum_col)
        for i, name in enumerate(split_cols)
    }
    structs = [
        struct(group_keys[name].alias("lottery"), hashes[name].alias("number"))
        for name in split_cols
    ]
    hashed = df.select(inline(array(*structs)))
    estimate = float(train_ratio * 2**64 - 2**63)
    order_stats = select_order_statistics(
        hashed,
        "lottery",
        "number",
        lambda size: [math.ceil(train_ratio * size)],
        estimate,
    )
    entries = [
        (group_key, *stats.values.values()) for group_key, stats in order_stats.items()
    ]
    cutoffs = create_map(*map(lit, itertools.chain(*entries))).cast(
        "map<string,bigint>"
    )
    train_flags = {
        name: hashes[name] <= try_element_at(cutoffs, group_keys[name])
        for name in split_cols
    }
    return df.withColumns(
        {
            name: when(is_train, "train").otherwise("test")
            for name, is_train in train_flags.items()
        }
    )


def bootstrap_weight(hash_col: str) -> Column:
    """Return the number of times a row appears in a bootstrap resample, given its `sampling_hash` column.

    When sampling n of n rows with replacement, each row's count converges to Poisson(1) as n grows,
    so weights can be computed independently per row.
    """
    cases = " ".join(
        f"WHEN `{hash_col}` < {bound} THEN {weight}"
        for weight, bound in enumerate(_POISSON_THRESHOLDS)
    )
    return expr(f"CASE {cases} ELSE {_MAX_DRAWS} END")


def is_out_of_bag(hash_col: str) -> Column:
    """Return whether the row's `bootstrap_weight` is 0.

    This is a separate predicate for performance: Spark inlines an expression shared by two aggregates,
    and with many resamples the generated method becomes too large for the JVM to compile.
    """
    return expr(f"`{hash_col}` < {_POISSON_THRESHOLDS[0]}")
