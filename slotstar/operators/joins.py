"""Null-safe equi-joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from slotstar.functions.constants import typed_literal
from slotstar.session import shuffle_width


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Null-safe join on `keys` (default: all shared columns), keeping one copy of each join key.

    `how` is `left`, `inner`, `semi`, `anti` or `full`.

    No join hints are used. Adaptive query execution (AQE) broadcasts the right side if it is small at
    runtime and otherwise splits skewed partitions. Splitting requires both inputs to come directly
    from a shuffle; null-safe keys guarantee that, even after grouping by the same columns.
    """
    keys = list(keys or (name for name in left.columns if name in right.columns))
    if not keys:
        raise ValueError("The two tables share no column to join on.")
    if how == "full":
        # Full outer joins support neither broadcasting nor skew splitting, but left and anti joins support both.
        unmatched = null_safe_join(right, left.select(*keys).distinct(), keys, "anti")
        return null_safe_join(left, right, keys).unionByName(
            unmatched, allowMissingColumns=True
        )
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Return salt bucket counts, by key hash, for keys larger than a quarter of an average shuffle partition.

    The result has fewer than four keys per shuffle partition, regardless of table size.
    """
    counts = df.groupBy(_key_hash(keys)).count()
    num_salts = ceil(
        counts["count"]
        * (4.0 * shuffle_width(df.sparkSession))
        / df.agg(count("*")).scalar()
    )
    return dict(counts.withColumn("count", num_salts).filter("count > 1").collect())


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).cast("string")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: Mapping[str, int]
) -> DataFrame:
    """Null-safe left join that salts `hot_keys` (from `find_hot_keys`) with a hash of each left row.

    AQE detects skew only from compressed input size, so it misses keys whose rows compress well or
    fan out in the join.
    """
    num_salts = coalesce(
        try_element_at(typed_literal(hot_keys, "map<string,int>"), _key_hash(keys)),
        lit(1),
    )
    salted_left = left.withColumn("_salt", pmod(F.hash(*left.columns), num_salts))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_left, replicated_right, [*keys, "_salt"]).drop("_salt")


def with_group_total(
    df: DataFrame, measure: str, group_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each group's sum of `measure` as `output_col`, using an aggregation and join instead of a window."""
    return null_safe_join(
        df, df.groupBy(*group_by).agg(F.sum(measure).alias(output_col)), group_by
    )
