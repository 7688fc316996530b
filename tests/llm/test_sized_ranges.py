from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct

from slotstar.llm.sized_ranges import sort_into_ranges
from slotstar.session import settings
from slotstar.sources.inline import inline_table

SCHEMA = "id bigint, size bigint, _key string"


def collect_ids_by_range(df, target_size):
    partitioned_df = sort_into_ranges(df, struct("id"), col("size"), target_size)
    assert partitioned_df.columns == df.columns
    rows = partitioned_df.select(spark_partition_id(), "id").collect()
    return [[row.id for row in group] for _, group in groupby(rows, lambda row: row[0])]


@pytest.mark.parametrize("partitions", [1, 5])
def test_ranges_split_by_cumulative_size_regardless_of_input_partitioning(
    spark, partitions
):
    sizes = {
        None: 3,
        -(2**63): 1,
        **dict.fromkeys(range(300), 2),
        300: 5000,
        **dict.fromkeys(range(301, 320), 170),
    }
    sizes[2**63 - 1] = 1
    start_offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    expected = [
        list(group)
        for _, group in groupby(sizes, lambda key: start_offsets[key] // 500)
    ]
    df = inline_table(spark, [(*entry, "extra") for entry in sizes.items()], SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_ids_by_range(df.repartition(partitions), 500) == expected


def test_colocates_equal_keys_and_handles_empty_input(spark):
    df = inline_table(spark, [(1, 6, None)] * 3 + [(2, 6, None), (3, 6, None)], SCHEMA)
    assert collect_ids_by_range(df, 10) == [[1, 1, 1], [2], [3]]
    assert collect_ids_by_range(df.limit(0), 10) == []
