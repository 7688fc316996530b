"""A range sort that balances partitions by bytes rather than by row count.

Spark picks range boundaries by sampling rows, so a run of long documents skews one task. Here only keys
and sizes are sorted first, and the boundaries are derived from their exact running total. The full rows
are scanned twice and shuffled once, and the driver collects one key per range.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from slotstar.functions.constants import typed_literal
from slotstar.llm.columns import bisect, unique_column_name
from slotstar.session import pin


def _find_range_boundaries(sizes: DataFrame, target_size: int) -> list[dict]:
    """Return, in order, the last `key` that starts in each `target_size` interval of the running total of `size`."""
    sorted_sizes = sizes.groupBy("key").agg(F.sum("size").alias("size")).orderBy("key")
    blocks = pin(sorted_sizes.withColumn("block", spark_partition_id()))
    block_totals = dict(blocks.groupBy("block").sum("size").collect())
    block_offsets = list(
        accumulate(
            (
                block_totals.get(block, 0)
                for block in range(max(block_totals, default=0))
            ),
            initial=0,
        )
    )

    offset_in_block = F.sum("size").over(
        Window.partitionBy("block").orderBy("key")
    ) - col("size")
    with_offsets = blocks.withColumn(
        "start",
        typed_literal(block_offsets, "array<bigint>")[col("block")] + offset_in_block,
    )
    ranges = with_offsets.groupBy(expr(f"start div {target_size}")).agg(F.max("key"))
    return [key.asDict() for _, key in sorted(ranges.collect())]


def sort_into_ranges(
    df: DataFrame, key: Column, size: Column, target_size: int
) -> DataFrame:
    """Sort by `key` (a struct of integers, nulls first) into partitions with a total `size` of about `target_size`.

    Rows with equal keys stay together. Excluding the rows of its last key, every partition is below `target_size`.
    The boundaries do not depend on the input partitioning. Empty input produces one empty partition.
    """
    if target_size < 1:
        raise ValueError("A range needs a size of at least one.")
    key_col = unique_column_name(df, "_key")
    keyed = df.withColumn(key_col, key)
    key_type = keyed.schema[key_col].dataType
    last_keys = _find_range_boundaries(
        df.select(key.alias("key"), size.alias("size")), target_size
    )
    bounds = typed_literal(last_keys[:-1], f"array<{key_type.simpleString()}>")
    partitioned = keyed.repartitionById(
        max(len(last_keys), 1), bisect(bounds, col(key_col))
    )
    # Sort by the individual fields: Spark's sort prefix avoids row lookups for a primitive first column, but not a struct.
    return partitioned.sortWithinPartitions(
        *(col(key_col)[field] for field in key_type.names)
    ).drop(key_col)
