"""Consecutive row numbering, ranking and top-N for tables too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    get,
    lit,
    pmod,
    row_number,
)

from slotstar.functions.constants import typed_literal
from slotstar.operators.joins import null_safe_join
from slotstar.session import pin

# Prefilter only this many of the largest groups, so Spark knows at planning time that it can broadcast the bounds.
_BOUNDED_GROUPS = 1000


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from `start`. Column names in `order_by` sort ascending with nulls last.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the preceding
    partitions. Only one row per partition is collected. The sorted rows are checkpointed first, because
    partition boundaries are sampled and would change on recomputation.
    """
    ordered = rows.orderBy(
        *(asc_nulls_last(key) if isinstance(key, str) else key for key in order_by)
    )
    indexed = pin(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _tick",
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_block").agg(F.min("_tick"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_block"] + 1 if partition_stats else 0)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start - min_id
        start += row_count
    offset = get(typed_literal(offsets, "array<bigint>"), "_block")
    return indexed.withColumn(name, col("_tick") + offset).drop("_block", "_tick")


def number_rows_by_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window, this distributes a large group across tasks."""
    numbered = number_rows(rows, [*group_by, *order_by], name)
    if not group_by:
        return numbered
    offsets = numbered.groupBy(*group_by).agg((F.min(name) - 1).alias("_before"))
    return (
        null_safe_join(numbered, offsets, group_by)
        .withColumn(name, col(name) - col("_before"))
        .drop("_before")
    )


def rank_rows(
    rows: DataFrame, measure: str, label: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by `measure` in descending order.

    Adds `rank_no`, which is equal for tied rows, and `position_no`, which breaks ties by `label`.
    """
    numbered = number_rows_by_group(
        rows, group_by, [desc_nulls_last(measure), label], "position_no"
    )
    ranks = numbered.groupBy(*group_by, measure).agg(
        F.min("position_no").alias("rank_no")
    )
    return null_safe_join(numbered, ranks, [*group_by, measure])


def _with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Column | str,
    descending: bool,
    name: str,
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(
        desc(order_by) if descending else order_by
    )
    return rows.withColumn(name, row_number().over(window))


def _prefilter_top_n(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    descending: bool,
    count: int,
) -> DataFrame:
    """Drop rows that cannot be in the top `count` of a large group.

    Each group is hashed into buckets, and each bucket is aggregated to its best value. At least `count`
    rows match or beat the `count`-th best of these values, so rows beyond that bound can be dropped.
    """
    best_value = F.max(order_by) if descending else F.min(order_by)
    buckets = rows.groupBy(*group_by, pmod(F.hash(order_by), 4 * count + 1))
    bucket_stats = buckets.agg(best_value.alias("_bound"), F.count("*").alias("_size"))
    bounds = _with_row_number(
        bucket_stats, group_by, "_bound", descending, "_lane_no"
    ).filter(col("_lane_no") == count)
    largest_groups = (
        bounds.orderBy(desc("_size")).limit(_BOUNDED_GROUPS).select(*group_by, "_bound")
    )
    beyond_bound = (
        col(order_by) < col("_bound") if descending else col(order_by) > col("_bound")
    )
    return (
        null_safe_join(rows, largest_groups, group_by)
        .filter(~coalesce(beyond_bound, lit(False)))
        .drop("_bound")
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Column | str,
    count: int,
    name: str,
    descending: bool = False,
    few_groups: bool = True,
) -> DataFrame:
    """Return the first `count` rows of each group, with their row numbers in column `name`.

    Spark applies the limit within each task before the shuffle, but only after sorting all of the task's
    rows. To reduce sorting, a first pass over `group_by` and `order_by` prefilters the large groups. This
    requires `order_by` to be a column name, since a sort expression does not expose its direction.

    Pass `few_groups=False` if most groups have fewer than `count` rows: they cannot be prefiltered, and
    the first pass would shuffle about as many rows as they contain.
    """
    if group_by and few_groups and isinstance(order_by, str):
        rows = _prefilter_top_n(rows, group_by, order_by, descending, count)
    return _with_row_number(rows, group_by, order_by, descending, name).filter(
        col(name) <= count
    )


def top_n_with_ties(
    rows: DataFrame, measure: str, group_by: Sequence[str], count: int
) -> DataFrame:
    """Return the `count` rows with the largest `measure` in each group, plus any ties at the cutoff.

    The cutoff is computed first and joined back, so the work stays distributed even if all rows tie.
    """
    top_rows = top_n_per_group(
        rows, group_by, measure, count, "_place", descending=True
    )
    cutoffs = top_rows.groupBy(*group_by).agg(F.min(measure).alias("_cutoff"))
    return (
        null_safe_join(rows, cutoffs, group_by)
        .filter(col(measure) >= col("_cutoff"))
        .drop("_cutoff")
    )
