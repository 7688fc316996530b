"""Single-scan ordinary least squares regression with t-tests and an F-test."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    struct,
    when,
)

from slotstar.models.distributions import f_upper_tail, reported_p_value, t_two_sided
from slotstar.models.terms import (
    INTERCEPT,
    DummyEncoding,
    find_independent_terms,
    invert_scaled,
    term_name,
)


@dataclass(frozen=True)
class Formula:
    """A response column regressed on an intercept, numeric columns and categorical string columns."""

    response: str
    numbers: tuple[str, ...]
    factors: tuple[str, ...] = ()

    def is_complete(self) -> Column:
        """Return a predicate for rows where every variable is non-null and every numeric value is finite."""
        finite_checks = [
            f"abs(`{name}`) < double('inf')" for name in (self.response, *self.numbers)
        ]
        return expr(
            " AND ".join(
                [*finite_checks, *(f"`{name}` IS NOT NULL" for name in self.factors)]
            )
        )


@dataclass(frozen=True)
class LinearModel:
    """A fitted OLS model. Terms collinear with earlier terms have no estimate, and undefined statistics are None."""

    formula: Formula
    indicators: DummyEncoding
    estimates: Mapping[str, float]
    unscaled_variances: Mapping[str, float]
    rows: int
    residual_squares: float
    total_squares: float

    @property
    def residual_df(self) -> int:
        return self.rows - len(self.estimates)

    @property
    def residual_variance(self) -> float | None:
        return self.residual_squares / self.residual_df if self.residual_df else None

    def fitted(self) -> Column:
        """Return a column expression for the fitted value, which is null for incomplete rows."""
        numeric_effects = [
            col(name) * self.estimates.get(name, 0.0) for name in self.formula.numbers
        ]
        value = sum(
            [*numeric_effects, *self.indicators.effects(self.estimates)],
            lit(self.estimates.get(INTERCEPT, 0.0)),
        )
        return when(self.formula.is_complete(), value)

    def residual(self) -> Column:
        return col(self.formula.response) - self.fitted()

    def coefficient_tests(self) -> list[tuple]:
        """Return the name, estimate, standard error, t-statistic and two-sided p-value of each term."""

        def t_test(term: str) -> tuple:
            estimate = self.estimates.get(term)
            if estimate is None or not self.residual_variance:
                return term, estimate, None, None, None
            std_err = math.sqrt(self.residual_variance * self.unscaled_variances[term])
            return (
                term,
                estimate,
                std_err,
                estimate / std_err,
                reported_p_value(t_two_sided(estimate / std_err, self.residual_df)),
            )

        return [
            t_test(term)
            for term in (INTERCEPT, *self.formula.numbers, *self.indicators.terms)
        ]

    def goodness_of_fit(self) -> tuple:
        """Return R-squared, adjusted R-squared, the residual standard error, the F-statistic and its p-value."""
        variance = self.residual_variance
        num_slopes = len(self.estimates) - 1
        r_squared = adj_r_squared = f_value = f_p_value = None
        if self.total_squares:
            r_squared = 1 - self.residual_squares / self.total_squares
        if self.total_squares and self.residual_df:
            adj_r_squared = 1 - (1 - r_squared) * (self.rows - 1) / self.residual_df
        if variance and num_slopes:
            f_value = (
                (self.total_squares - self.residual_squares) / num_slopes / variance
            )
            f_p_value = reported_p_value(
                f_upper_tail(f_value, num_slopes, self.residual_df)
            )
        return (
            r_squared,
            adj_r_squared,
            None if variance is None else math.sqrt(variance),
            f_value,
            f_p_value,
        )


def _compute_moments(
    df: DataFrame, variables: Sequence[str], factors: Sequence[str]
) -> tuple[DummyEncoding, int, np.ndarray, np.ndarray]:
    """Return the dummy encoding, row count, means and centred cross products, with variables before dummy terms.

    A single aggregation uses grouping sets of zero, one and two factors, so each result row fills entries
    of the cross-product matrix. Spark centres the products, avoiding catastrophic cancellation with large means.
    """
    grouping_sets = [
        grouping for size in range(3) for grouping in combinations(factors, size)
    ]
    centred = (array(*(regr_sxy(y, x) for x in variables)) for y in variables)
    moments_df = df.groupingSets(grouping_sets, *factors).agg(
        count("*").alias("rows"),
        array(*map(avg, variables)).alias("means"),
        array(*centred).alias("products"),
    )
    by_levels = {
        tuple((f, group[f]) for f in factors if group[f] is not None): group
        for group in moments_df.collect()
    }
    factor_levels = sorted(levels[0] for levels in by_levels if len(levels) == 1)
    encoding = DummyEncoding(
        {
            factor: [level for name, level in factor_levels if name == factor]
            for factor in factors
        }
    )
    term_index = {
        term: idx for idx, term in enumerate(encoding.terms, start=len(variables))
    }
    size = len(variables) + len(term_index)
    numeric_slice = slice(len(variables))
    means = np.zeros(size)
    products = np.zeros((size, size))
    grand_total = by_levels.pop((), None)
    if not grand_total or not grand_total["rows"]:
        return encoding, 0, means, products

    for levels, group in by_levels.items():
        i, j = (term_index.get(term_name(*levels[pos])) for pos in (0, -1))
        if i is not None and j is not None:
            products[i, j] = products[j, i] = group["rows"]
        if i is not None and i == j:
            means[i] = group["rows"] / grand_total["rows"]
            mean_diffs = np.subtract(group["means"], grand_total["means"])
            products[i, numeric_slice] = products[numeric_slice, i] = (
                group["rows"] * mean_diffs
            )
    products -= grand_total["rows"] * np.outer(means, means)
    means[numeric_slice], products[numeric_slice, numeric_slice] = (
        grand_total["means"],
        grand_total["products"],
    )
    return encoding, grand_total["rows"], means, products


def fit_linear(df: DataFrame, formula: Formula) -> LinearModel:
    """Fit an OLS model on the rows that are complete for `formula`."""
    variables = (formula.response, *formula.numbers)
    complete_df = df.filter(formula.is_complete())
    encoding, row_count, means, products = _compute_moments(
        complete_df, variables, formula.factors
    )
    if not row_count:
        return LinearModel(formula, encoding, {}, {}, 0, 0.0, 0.0)

    names = [*variables, *encoding.terms]
    independent_idx = [idx + 1 for idx in find_independent_terms(products[1:, 1:])]
    inverse = invert_scaled(products[np.ix_(independent_idx, independent_idx)])
    slopes = inverse @ products[0, independent_idx]
    terms = [INTERCEPT, *(names[idx] for idx in independent_idx)]
    estimates = [means[0] - slopes @ means[independent_idx], *slopes]
    variances = [
        1 / row_count + means[independent_idx] @ inverse @ means[independent_idx],
        *np.diag(inverse),
    ]
    return LinearModel(
        formula,
        encoding,
        estimates=dict(zip(terms, map(float, estimates))),
        unscaled_variances=dict(zip(terms, map(float, variances))),
        rows=row_count,
        residual_squares=max(
            float(products[0, 0] - slopes @ products[0, independent_idx]), 0.0
        ),
        total_squares=float(products[0, 0]),
    )


def trend_lines(df: DataFrame, col1: str, col2: str, num_points: int = 80) -> DataFrame:
    """Regress each column on the other and return both lines as evenly spaced points over the observed x range."""

    def fit_line(y: str, x: str) -> Column:
        return struct(
            lit(f"{y}_on_{x}").alias("line"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
        )

    complete_df = df.filter(Formula(col1, (col2,)).is_complete())
    lines_df = complete_df.agg(
        array(fit_line(col1, col2), fit_line(col2, col1)).alias("lines")
    ).select(inline("lines"))
    return (
        lines_df.filter("low < high")
        .selectExpr("*", f"explode(sequence(1, {num_points})) AS point_no")
        .selectExpr("*", f"low + (high - low) * (point_no - 1) / {num_points - 1} AS x")
        .selectExpr(
            "line", "point_no", "x", "intercept + slope * x AS y", "slope", "intercept"
        )
    )
