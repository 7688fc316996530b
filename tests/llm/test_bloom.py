import numpy as np
import pytest

from slotstar.llm.bloom import (
    BloomFilter,
    might_contain,
    might_contain_duplicate,
    build_bloom_filter,
)


@pytest.fixture
def keys(spark):
    """Return keys 0 to 49,999. Keys below 1,000 are duplicated across partitions; hot key 7 is a third of the rows."""
    return (
        spark.range(50_000)
        .union(spark.range(1_000))
        .union(spark.range(25_000).selectExpr("7L AS id"))
    )


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark, keys):
    candidates = spark.range(100_000).filter(might_contain(keys, "id"))
    assert candidates.filter("id < 50000").count() == 50_000
    assert candidates.filter("id >= 50000").count() < 1_000


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark, keys):
    candidates = spark.range(50_000).filter(might_contain_duplicate(keys, "id"))
    assert candidates.filter("id < 1000").count() == 1_000
    assert candidates.filter("id >= 1000").count() < 1_000


def test_filter_capped_at_max_bytes_has_no_false_negatives(keys):
    hashes = keys.selectExpr("xxhash64(id) AS hash")
    bitset = build_bloom_filter(hashes, twice=False, max_bytes=16_384).value
    assert bitset.nbytes <= 16_384
    assert BloomFilter(bitset).may_hold(np.array(hashes.toArrow()["hash"])).all()
