"""Test that sketch-based queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from slotstar.plans import inputs, preparation, sales
from slotstar.timetable.quality import estimate_yearly_distinct_counts
from slotstar.warehouse.reports import PROFIT_QUANTILES, estimate_profit_quantiles_by
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb_query


def test_small_distinct_counts_are_exact(spark, any_dir):
    exact = run_duckdb_query(any_dir, "exact_timetable_distincts")[1]
    assert_same_rows(preparation.approx_timetable_distincts(spark, any_dir), exact)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_root
):
    folder = str(data_root / "sf0.1")
    estimates = collect_sorted_rows(
        preparation.approx_timetable_distincts(spark, folder)
    )
    for estimate, exact in zip(
        estimates,
        sorted(run_duckdb_query(folder, "exact_timetable_distincts")[1]),
        strict=True,
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.05
        )

    parsed_df = inputs.uni_parsed(spark, folder)
    assert_same_rows(
        estimate_yearly_distinct_counts(parsed_df.union(parsed_df)),
        [(year, 2 * n, *rest) for year, n, *rest in estimates],
    )


def assert_quantiles_within_tolerance(quantiles_df, lines_df):
    profits = defaultdict(list)
    for subcategory, profit in (
        lines_df.select("product_subcategory", "profit")
        .dropna(subset="profit")
        .collect()
    ):
        profits[subcategory].append(profit)
    estimates = quantiles_df.collect()
    assert {row["product_subcategory"]: row["lines"] for row in estimates} == {
        key: len(profits[key]) for key in profits
    }
    for row in estimates:
        sorted_profits = sorted(profits[row["product_subcategory"]])
        for name, quantile in PROFIT_QUANTILES.items():
            min_rank = bisect_left(sorted_profits, row[name]) + 1
            max_rank = bisect_right(sorted_profits, row[name])
            tolerance = 0.01 * len(sorted_profits) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_profits)
                <= max_rank + tolerance
            )


def test_profit_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    assert_quantiles_within_tolerance(
        sales.approx_profit_quantiles(spark, any_dir),
        inputs.store_lines(spark, any_dir),
    )


def test_profit_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    profit = expr("cast(9000000000000000 + id * 7.01 AS decimal(18,2)) AS profit")
    lines_df = spark.range(60_000).select(
        lit("Desks").alias("product_subcategory"), profit
    )
    assert_quantiles_within_tolerance(
        estimate_profit_quantiles_by(lines_df, "product_subcategory"), lines_df
    )
