"""Compare the generic operators with brute-force implementations, using many small partitions."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, desc, expr, lit

from slotstar.operators import intervals, numbering, sampling, selection
from slotstar.operators.components import connected_components
from slotstar.operators.dedup import keep_first
from slotstar.operators.histogram import histogram
from slotstar.operators.joins import null_safe_join
from slotstar.operators.profile import profile_tables
from slotstar.operators.rates import violation_rates
from slotstar.session import settings
from slotstar.sources.inline import inline_table
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_sorted_rows

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
labels = st.none() | st.text("aB �\U0001f600", max_size=2)


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def nulls_last_key(values):
    return [(value is None, value) for value in values]


def test_keep_first_preserves_entire_row_including_nulls(spark):
    rows = [("a", 2, "later"), ("a", 1, None), (None, 9, "later"), (None, -3, "first")]
    deduplicated_df = keep_first(
        inline_table(spark, rows, "key string, line bigint, note string"),
        ["key"],
        "line",
    )
    assert_same_rows(deduplicated_df, [("a", 1, None), (None, -3, "first")])


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(None, 1, 10)]),
        ("left", [(None, 1, 10), ("a", 2, None)]),
        ("full", [(None, 1, 10), ("a", 2, None), ("b", None, 20), ("b", None, 20)]),
        ("semi", [(None, 1)]),
        ("anti", [("a", 2)]),
    ],
)
def test_null_safe_join_matches_null_keys_on_shared_columns(spark, how, expected):
    left_df = inline_table(spark, [(None, 1), ("a", 2)], "key string, x bigint")
    right_df = inline_table(
        spark, [(None, 10), ("b", 20), ("b", 20)], "key string, y bigint"
    )
    assert_same_rows(null_safe_join(left_df, right_df, how=how), expected)


def test_null_safe_join_raises_without_shared_columns(spark):
    with pytest.raises(ValueError, match="share no column"):
        null_safe_join(spark.range(1), spark.range(1).toDF("other"))


def test_ranks_are_correct_across_partitions_with_many_ties(spark):
    rng = random.Random(1)
    scores = [
        (
            rng.choice(["x", "x", "y", None]),
            f"n{n}",
            rng.choice([5, 5, rng.randrange(9)]),
        )
        for n in range(400)
    ]
    df = inline_table(spark, scores, "league string, name string, score bigint")

    def get_rank_and_position(league, name, score):
        sort_keys = [
            (-other, other_name)
            for other_league, other_name, other in scores
            if other_league == league
        ]
        return 1 + sum(key[0] < -score for key in sort_keys), 1 + sum(
            key < (-score, name) for key in sort_keys
        )

    ranked_df = numbering.rank_rows(df, "score", "name", ["league"]).select(
        "name", "rank_no", "position_no"
    )
    assert_same_rows(
        ranked_df, [(row[1], *get_rank_and_position(*row)) for row in scores]
    )
    top_df = numbering.top_n_with_ties(df, "score", ["league"], 20)
    assert_same_rows(
        top_df, [row for row in scores if get_rank_and_position(*row)[0] <= 20]
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("count", [1, 6])
def test_top_n_per_group_is_exact_with_ties_nulls_and_unbounded_groups(
    spark, monkeypatch, count, descending
):
    monkeypatch.setattr(numbering, "_BOUNDED_GROUPS", 4)
    rng = random.Random(3)
    groups = {
        None: range(-200, 200),
        "strided": range(0, 25_000, 25),
        "tied": [rng.randrange(12) for _ in range(300)],
        "gappy": [None, None, *range(300)],
        "blank": [None] * 9,
        "short": [7, None, 3],
        **{f"small {n}": rng.sample(range(1000), 20) for n in range(5)},
    }
    scores = [(group, score) for group, values in groups.items() for score in values]
    df = inline_table(
        spark, rng.sample(scores, len(scores)), "league string, score bigint"
    )

    expected = []
    for group, values in groups.items():
        ordered = sorted(
            values, key=lambda score: (score is not None, score), reverse=descending
        )
        expected += [
            (group, score, position)
            for position, score in enumerate(ordered[:count], start=1)
        ]
    assert_same_rows(
        numbering.top_n_per_group(df, ["league"], "score", count, "place", descending),
        expected,
    )
    sort_expr = desc("score") if descending else asc("score")
    assert_same_rows(
        numbering.top_n_per_group(df, ["league"], sort_expr, count, "place"), expected
    )


def test_violation_rates_count_only_applicable_rows(spark):
    df = inline_table(
        spark,
        [("a", True), ("a", False), ("a", None), ("c", True)],
        "part string, broken boolean",
    )
    rates_df = violation_rates(df, {"rule": "broken"}, per=("part", ["a", "b"]))
    assert_same_rows(rates_df, [("a", "rule", 1, 2, 50.0), ("b", "rule", 0, 0, None)])


def make_intervals_df(spark, spans):
    def to_timestamp(hour):
        return None if hour is None else datetime(2015, 2, 3) + timedelta(hours=hour)

    rows = [
        (day, line, to_timestamp(start), to_timestamp(end))
        for line, (day, start, end) in enumerate(spans)
    ]
    return inline_table(
        spark,
        rows,
        "day bigint, line bigint, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )


def test_daily_breaks_match_sequential_scan_with_tied_start_times(spark):
    rng = random.Random(2)
    hours = [None, 8, 9, 12, 15]
    spans = [
        (rng.randrange(60), rng.choice(hours), rng.choice(hours)) for _ in range(300)
    ]
    expected = []
    for day in {span[0] for span in spans}:
        ordered = sorted(
            (span for span in spans if span[0] == day),
            key=lambda span: nulls_last_key([span[1]]),
        )
        gaps = [
            max(curr[1] - prev[2], 0)
            for prev, curr in zip(ordered, ordered[1:])
            if None not in (prev[2], curr[1])
        ]
        expected.append((day, sum(gaps) * 3600, sum(gap >= 3 for gap in gaps)))
    assert_same_rows(
        intervals.daily_breaks(
            make_intervals_df(spark, spans), ["day"], "line", 3 * 3600
        ),
        expected,
    )


def test_daily_coverage_matches_hourly_counts(spark):
    rng = random.Random(3)
    spans = [(rng.randrange(40), *sorted(rng.sample(range(12), 2))) for _ in range(150)]
    expected = []
    for day, count in Counter(span[0] for span in spans).items():
        occupancy = Counter(
            hour
            for span_day, start, end in spans
            if span_day == day
            for hour in range(start, end)
        )
        expected.append(
            (
                day,
                count,
                occupancy.total() * 3600,
                len(occupancy) * 3600,
                max(occupancy.values()),
            )
        )
    assert_same_rows(
        intervals.daily_coverage(make_intervals_df(spark, spans), ["day"]), expected
    )


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(4)
    samples = {
        "normal": rng.normal(size=20_000),
        "mostly_tied": np.where(rng.random(5_000) < 0.9, 1.5, rng.normal(size=5_000)),
        "tight_cluster": np.concatenate(
            [1e6 + rng.random(9_000) * 1e-6, [1e6 + 100, -1e300, 1e300]]
        ),
        "tiny": rng.normal(size=500) * 10.0 ** rng.integers(-40, 0, 500),
        "zeros": np.array([0.0, -0.0, 0.0]),
        None: np.array([7.0]),
    }
    df = inline_table(
        spark,
        [(name, x) for name, values in samples.items() for x in values],
        "name string, x double",
    )
    probabilities = [0, 0.1, 0.5, 0.75, 1]
    actual = selection.exact_quantiles(df, "name", "x", probabilities)
    for name, values in samples.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), rtol=1e-12
        )


def test_order_statistics_are_exact_for_integers_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 100).withColumn("group", lit("all"))
    assert selection.select_order_statistics(df, "group", "id", lambda size: [41]) == {
        "all": (100, {41: 2**62 + 40})
    }


def test_stratified_split_is_exact_per_stratum_and_independent_of_row_order(spark):
    df = spark.range(20_007).withColumn(
        "label", expr("CASE WHEN id = 0 THEN 'lone' ELSE string(id % 5 = 0) END")
    )
    split_df = sampling.stratified_split(df, "id", "label", ["one", "two"], seed=7)
    split_pdf = split_df.toPandas()
    for _, stratum in split_pdf.groupby("label"):
        assert set((stratum[["one", "two"]] == "train").sum()) == {
            math.ceil(4 * len(stratum) / 5)
        }
    assert (split_pdf["one"] == split_pdf["two"]).mean() == pytest.approx(
        0.68, abs=0.02
    )
    assert (
        split_pdf["one"][split_pdf["id"] < 5_000] == "train"
    ).mean() == pytest.approx(0.8, abs=0.02)
    assert_same_rows(
        sampling.stratified_split(
            df.repartition(5), "id", "label", ["one", "two"], seed=7
        ),
        split_df,
    )
    assert collect_sorted_rows(
        sampling.stratified_split(df, "id", "label", ["one", "two"], seed=8)
    ) != collect_sorted_rows(split_df)


def test_bootstrap_weights_are_independent_poisson_counts(spark):
    hash_cols = [
        sampling.sampling_hash("id", 7, name).alias(name) for name in ("one", "two")
    ]
    hashes_df = spark.range(40_000).select(*hash_cols)
    weights = hashes_df.select(
        *(sampling.bootstrap_weight(name).alias(name) for name in hashes_df.columns)
    ).toPandas()
    for count in range(4):
        assert (weights["one"] == count).mean() == pytest.approx(
            math.exp(-1) / math.factorial(count), abs=0.01
        )
    assert abs(weights["one"].corr(weights["two"])) < 0.02


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = [f"c{n}" for n in rng.sample(range(70), 70)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"h{n}") for n in range(50)),
        *((f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(50)),
        ("lone", "lone"),
    ]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        inline_table(spark, edges * 2, "a string, b string")
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_long_chain_of_numeric_ids_forms_one_component(spark):
    actual_df = connected_components(
        spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert actual_df.groupBy("component", "size").count().collect() == [(0, 3001, 3001)]


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(spark):
    df = inline_table(spark, [(0.0,), (1.0,), (4.0,), (4.0,), (None,)], "x double")
    expected = [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 0), (4, 3.0, 4.0, 2)]
    assert histogram(df, "x", 4, "n").collect() == expected
    assert histogram(df.where("x = 4"), "x", 4, "n").collect() == []


def test_profile_counts_null_as_distinct_value_and_includes_empty_tables(spark):
    df = inline_table(
        spark, [(1, "a"), (2, "A"), (3, None), (4, None)], "id bigint, name string"
    )
    expected = [
        ("full", "id", "bigint", 4, 0, 4),
        ("full", "name", "string", 4, 2, 3),
        ("none", "id", "bigint", 0, 0, 0),
    ]
    assert_same_rows(profile_tables({"full": df, "none": spark.range(0)}), expected)
