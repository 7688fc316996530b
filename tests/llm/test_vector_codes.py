"""Tests for product quantisation against a brute-force search using exact integer arithmetic."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from slotstar.llm.equal_average import find_nearest_entries
from slotstar.llm.queries import vector_code_report
from slotstar.llm.tables import EMBEDDINGS
from slotstar.llm.vector_codes import Quantisation, train_codebooks
from slotstar.sources.inline import inline_table
from tests.llm.support import with_extra_columns
from tests.support import assert_same_rows, read_rows


def brute_force_nearest(points, entries):
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def compute_reference_codes(vectors, quantisation=Quantisation(), dtype=np.int64):
    """Return the reference codes, errors and codebooks. The vectors must be sorted by ID."""
    int_vectors = np.array(
        [[math.floor(quantisation.scale * x) for x in vector] for vector in vectors],
        dtype,
    )
    codes, errors, codebooks = [], 0, []
    for points in np.split(int_vectors, quantisation.parts, axis=1):
        entries = points[: quantisation.entries].copy()
        for _ in range(quantisation.rounds):
            assignments, _ = brute_force_nearest(points, entries)
            for cluster in set(assignments):
                entries[cluster] = points[assignments == cluster].sum(axis=0) // int(
                    (assignments == cluster).sum()
                )
        assignments, distances = brute_force_nearest(points, entries)
        codes, errors, codebooks = (
            [*codes, assignments],
            errors + distances,
            [*codebooks, entries.tolist()],
        )
    return [bytes(map(int, code)) for code in zip(*codes)], errors.tolist(), codebooks


def make_vectors_df(spark, rows):
    return inline_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.integers(1, 5),
    st.integers(1, 40),
    st.sampled_from([1, 3, 16]),
    st.booleans(),
)
def test_search_matches_brute_force_with_ties_and_large_values(
    seed, dimension, num_entries, stride, use_large_values
):
    rng = np.random.default_rng(seed)
    points, entries = (
        rng.integers(-3, 4, (count, dimension)) + use_large_values * 2**61
        for count in (30, num_entries)
    )
    actual = find_nearest_entries(points, entries, stride)
    expected = brute_force_nearest(points, entries)
    assert (actual.index.tolist(), actual.distance.tolist()) == (
        expected[0].tolist(),
        expected[1].tolist(),
    )


def test_tie_at_pruning_bound_resolves_to_lower_index():
    for entries in ([[1, 1], [-1, -1]], [[-1, -1], [1, 1]]):
        assert find_nearest_entries(
            np.array([[0, 0]]), np.array(entries), stride=1
        ).index.tolist() == [0]


def test_search_prunes_most_entries_when_sums_are_well_separated():
    rng = np.random.default_rng(0)
    points, entries = (
        rng.integers(0, 5000, (n, 1)) + rng.integers(0, 30, (n, 16))
        for n in (2000, 256)
    )
    assert find_nearest_entries(points, entries).compared < 2000 * 256 / 10
    assert find_nearest_entries(points, entries, stride=1).compared < 2000 * 256 / 50


def test_report_matches_reference_implementation(spark, larger_dir):
    rows = sorted(read_rows(larger_dir, EMBEDDINGS), key=lambda row: row["vec_id"])
    codes, errors, codebooks = compute_reference_codes(
        [row["embedding"] for row in rows]
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    encoded = zip(rows, codes, errors)
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in encoded
    ]
    assert_same_rows(vector_code_report(spark, larger_dir), expected)


def test_report_drops_invalid_vectors_and_groups_null_labels(spark, tmp_path):
    rows = [
        (1, [0.0], None),
        (2, [3.0], None),
        (3, [6.0], 7),
        (4, None, 7),
        (5, [math.nan], None),
    ]
    inline_table(spark, rows, EMBEDDINGS.schema).write.parquet(
        EMBEDDINGS.path(str(tmp_path))
    )
    report_df = vector_code_report(
        spark, str(tmp_path), Quantisation(parts=1, entries=1, rounds=1, scale=1)
    )
    assert_same_rows(
        report_df.drop("codebooks_sha256"),
        [(1, "00", 9, 9), (2, "00", 0, 9), (3, "00", 9, 9)],
    )


def test_invalid_vectors_get_null_codes_and_do_not_affect_valid_vectors(spark):
    rng = np.random.default_rng(1)
    quantisation = Quantisation(parts=2, entries=6, rounds=3, scale=4)
    valid_rows = [
        (0, [-0.1] * 4),
        (0, [-0.1] * 4),
        (0, [1.0] * 4),
        (1, [1e18, -1e18, 0.0, 0.0]),
    ]
    valid_rows += [(n, rng.normal(size=4).tolist()) for n in range(2, 90)] + [
        (None, [1e18, -1e18, 2.0, 3.0])
    ] * 3
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        *([0.0, 0.0, 0.0, x] for x in (None, math.nan, -math.inf, 1e300)),
    ]
    df = with_extra_columns(
        make_vectors_df(
            spark, [*valid_rows, *((-1, vector) for vector in invalid_vectors)]
        ),
        "code",
        "_record",
    )
    codes, errors, expected_codebooks = compute_reference_codes(
        [vector for _, vector in valid_rows], quantisation, object
    )

    codebooks = train_codebooks(df, quantisation)
    assert codebooks.entries.tolist() == expected_codebooks
    expected = [
        (row[0], *code_and_error, "extra")
        for row, *code_and_error in zip(valid_rows, codes, errors)
    ]
    actual_df = codebooks.compress(df).select("vec_id", "code", "error", "_record")
    assert_same_rows(
        actual_df, expected + [(-1, None, None, "extra")] * len(invalid_vectors)
    )


def test_reconstruction_error_matches_reported_error(spark):
    df = make_vectors_df(
        spark,
        enumerate(
            np.random.default_rng(2).integers(-9, 9, (50, 7)).astype(float).tolist()
        ),
    )
    codebooks = train_codebooks(
        df, Quantisation(parts=3, entries=20, rounds=1, scale=2)
    )
    for row in (
        codebooks.compress(df)
        .withColumn("decoded", codebooks.decode(col("code")))
        .collect()
    ):
        assert (np.subtract(row.embedding, row.decoded) ** 2).sum() * 2**2 == row.error
    (outlier,) = codebooks.compress(make_vectors_df(spark, [(1, [1e15] * 7)])).collect()
    assert len(outlier.code) == 3 and outlier.error is None


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_codebooks_are_empty_without_valid_vectors(spark, rows):
    codebooks = train_codebooks(make_vectors_df(spark, rows), Quantisation(rounds=1))
    assert codebooks.entries.size == 0
    assert codebooks.compress(make_vectors_df(spark, rows)).collect() == [
        (*row, None, None) for row in rows
    ]
