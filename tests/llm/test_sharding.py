"""Tests that the shuffle preserves every row, produces exact shard sizes, and is uniform."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from slotstar.llm.queries import shard_assignment
from slotstar.llm.sharding import (
    CommunicationMatrix,
    draw_without_replacement,
    shuffle_into_shards,
)
from slotstar.session import settings
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import LARGE_DATA_CONF, assert_same_rows, get_physical_plan


def places(num_rows, num_shards):
    return [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(len(range(shard, num_rows, num_shards)))
    ]


def assert_chi_square_fit(observed, expected):
    """Assert that Pearson's chi-square statistic is within five standard deviations of its mean."""
    observed = np.ravel(observed)
    expected = np.ravel(expected)
    dof = len(observed) - 1
    assert abs(((observed - expected) ** 2 / expected).sum() - dof) < 5 * math.sqrt(
        2 * dof
    )


def test_report_assigns_each_document_exactly_once(spark, larger_dir, corpus):
    report_df = shard_assignment(spark, larger_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in corpus.items()
    ]
    assert_same_rows(report_df.drop("shard", "slot"), expected)
    assert report_df.select("shard", "slot").collect() == places(len(corpus), 16)


def test_communication_matrix_distribution_matches_uniform_permutations():
    source_sizes = np.array([2, 0, 3, 1])
    target_sizes = np.array([3, 1, 2])
    num_samples = 4000
    matrices = (
        CommunicationMatrix(source_sizes, target_sizes, seed)
        for seed in range(num_samples)
    )
    observed = Counter(
        tuple(tuple(matrix.row(source)) for source in range(len(source_sizes)))
        for matrix in matrices
    )

    def factorial_product(counts):
        return math.prod(map(math.factorial, np.ravel(counts)))

    assert all(
        (np.sum(cells, axis=0) == target_sizes).all()
        and (np.sum(cells, axis=1) == source_sizes).all()
        for cells in observed
    )
    probabilities = [
        factorial_product(source_sizes)
        * factorial_product(target_sizes)
        / factorial_product(source_sizes.sum())
        / factorial_product(cells)
        for cells in observed
    ]
    assert sum(probabilities) == pytest.approx(1)
    assert_chi_square_fit(
        list(observed.values()), np.multiply(probabilities, num_samples)
    )


def test_large_population_samples_match_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    counts = np.array([10**12, 0, 3 * 10**12])
    sample_size = 3 * 10**12
    samples = np.array(
        [draw_without_replacement(rng, counts, sample_size) for _ in range(3000)]
    )
    z_scores = (samples[:, 0] - sample_size / 4) / math.sqrt(
        sample_size * (1 / 4) * (3 / 4) * (1 / 4)
    )
    assert (samples.sum(axis=1) == sample_size).all() and not samples[:, 1].any()
    assert abs(z_scores.mean()) < 0.1 and abs(z_scores.std() - 1) < 0.1


def test_output_position_is_independent_of_input_position(spark):
    skewed_df = spark.range(0, 16_000, numPartitions=1).union(
        spark.range(16_000, 48_000, numPartitions=9)
    )
    shuffled_ids = np.array(
        [
            row.id
            for row in shuffle_into_shards(
                skewed_df, 3, seed=7, source_rows=4096
            ).collect()
        ]
    )
    assert sorted(shuffled_ids) == list(range(48_000))
    assert_chi_square_fit(
        np.histogram2d(shuffled_ids, np.arange(48_000), 40)[0], np.full((40, 40), 30)
    )
    assert abs((np.diff(shuffled_ids) > 0).sum() - 24_000) < 5 * math.sqrt(48_000 / 12)


def test_shuffle_is_deterministic_per_seed_across_evaluations(spark):
    shuffled_df, same_seed_df, other_seed_df = (
        shuffle_into_shards(spark.range(500), 4, seed) for seed in (1, 1, 2)
    )
    assert (
        shuffled_df.collect()
        == shuffled_df.select("*").collect()
        == same_seed_df.collect()
        != other_seed_df.collect()
    )
    assert shuffled_df.filter("shard = 2").collect() == [
        row for row in same_seed_df.collect() if row.shard == 2
    ]


def test_two_shards_of_duplicates_are_balanced_across_partitions_with_one_exchange(
    spark,
):
    duplicates_df = spark.range(32_000, numPartitions=2).selectExpr(
        "1 AS doc_id", "'same' AS text"
    )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "32"}):
        shuffled_df = shuffle_into_shards(duplicates_df, 2)
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in shuffled_df.select(
                spark_partition_id(), "slot"
            ).collect()
        )
        assert (
            list(partition_sizes.values()) == [1000] * 32
            and get_physical_plan(shuffled_df).count("Exchange") == 1
        )


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_handles_edge_case_rows_and_column_name_collisions(spark, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, ""),
        (None, None),
        (None, None),
        (99, "long " * 500_000),
    ]
    shuffled_df = shuffle_into_shards(
        with_extra_columns(documents(spark, rows), "slot", "_row_no", "_block"), shards
    )
    assert_same_rows(
        shuffled_df.drop("shard", "slot"), [(*row, "extra", "extra") for row in rows]
    )
    assert shuffled_df.select("shard", "slot").collect() == places(len(rows), shards)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        shuffle_into_shards(documents(spark, []), 0)
