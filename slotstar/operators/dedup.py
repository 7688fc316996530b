"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` value per key, with key columns first. Null keys compare equal.

    `order_by` must be non-null, and rows with the same key and `order_by` value must be identical.

    Uses an aggregation rather than a window: each task reduces a hot key to one row before the shuffle,
    streaming is supported, and unused columns are pruned at the scan.
    """
    agg_exprs = [
        expr(f"min_by(`{name}`, `{order_by}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
