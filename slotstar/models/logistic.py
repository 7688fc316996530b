"""Maximum-likelihood logistic regression on categorical predictors, fitted by Newton's method on class counts.

Each input row is a contingency table *cell*: non-null string factors with `events` and `others` counts.
Each iteration runs one Spark aggregation over the cells and updates the models for all samples together.

The first iteration starts from each cell's empirical log-odds (McCullagh and Nelder, 1989, section 4.4)
and also collects the factor levels. With large cell counts, three more iterations are enough to converge.
"""

import math
from collections.abc import Generator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    transform,
    try_element_at,
)

from slotstar.functions.constants import typed_literal
from slotstar.models.distributions import normal_two_sided, reported_p_value
from slotstar.models.terms import (
    INTERCEPT,
    DummyEncoding,
    find_independent_terms,
    invert_scaled,
    term_name,
)
from slotstar.session import pin

# Stop when the expected decrease in deviance is below this. That takes under ten iterations, or about
# thirty if a level contains only one class (separation), as its coefficient has no finite optimum.
_CONVERGENCE_TOLERANCE = 1e-9
MAX_ITERATIONS = 200

# If every coefficient update is below this, apply the step and stop without another pass over the cells.
_STEP_TOLERANCE = 1e-9

# Cap each coefficient update to avoid overshooting into a region where the likelihood is too flat to recover.
_MAX_STEP_SIZE = 3.0


class ConvergenceError(ValueError):
    """Raised when a fit does not converge within the iteration limit."""


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model of the event's log-odds. Terms collinear with earlier terms have no estimate."""

    indicators: DummyEncoding
    estimates: Mapping[str, float]
    std_errors: Mapping[str, float]
    deviance: float
    null_deviance: float

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.indicators.terms]

    @property
    def aic(self) -> float:
        return self.deviance + 2 * len(self.estimates)

    def log_odds(self) -> Column:
        """Return a column expression for the event's log-odds."""
        return sum(
            self.indicators.effects(self.estimates),
            lit(self.estimates.get(INTERCEPT, 0.0)),
        )

    def coefficient_tests(self) -> list[tuple]:
        """Return the name, estimate, standard error, z-statistic and two-sided p-value of each term."""

        def z_test(term: str) -> tuple:
            estimate = self.estimates.get(term)
            std_err = self.std_errors.get(term)
            if not std_err:
                return term, estimate, None, None, None
            return (
                term,
                estimate,
                std_err,
                estimate / std_err,
                reported_p_value(normal_two_sided(estimate / std_err)),
            )

        return [z_test(term) for term in self.terms]


def log_odds_by_sample(
    models: Sequence[LogisticModel], factors: Sequence[str]
) -> Column:
    """Return the event's log-odds for each row, using the model indexed by its `sample` column."""
    sample_estimates = typed_literal(
        [model.estimates for model in models], "array<map<string,double>>"
    )[F.col("sample")]
    return sum(
        coalesce(try_element_at(sample_estimates, term), lit(0.0))
        for term in _active_terms(factors)
    )


def _active_terms(factors: Sequence[str]) -> list[Column]:
    return [
        lit(INTERCEPT),
        *(concat(lit(term_name(factor, "")), factor) for factor in factors),
    ]


def _to_symmetric_matrix(sums: pd.DataFrame, name: str, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[sums["i"], sums["j"]] = matrix[sums["j"], sums["i"]] = sums[name]
    return matrix


class _Likelihood(NamedTuple):
    deviance: float
    score: np.ndarray
    information: np.ndarray

    @classmethod
    def of(cls, sums: pd.DataFrame, size: int) -> "_Likelihood":
        """Build the likelihood statistics from the `_sum_over_cells` rows for one sample."""
        deviance = float(sums["deviance"][sums["j"] == 0].sum())
        return cls(
            deviance,
            np.diag(_to_symmetric_matrix(sums, "residual", size)),
            _to_symmetric_matrix(sums, "weight", size),
        )


def _sum_by_term_pair(cells_df: DataFrame, **exprs: str) -> pd.DataFrame:
    """Sum each SQL expression over the cells, grouped by `sample` and by pair `i` <= `j` of their `terms`."""
    values_df = cells_df.selectExpr(
        "sample", "terms", *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
    pairs_df = (
        values_df.selectExpr("*", "explode(terms) AS i")
        .selectExpr("*", "explode(terms) AS j")
        .where("i <= j")
    )
    agg_exprs = (F.expr(f"sum({name}) AS {name}") for name in exprs)
    return pairs_df.groupBy("sample", "i", "j").agg(*agg_exprs).toArrow().to_pandas()


def _initial_wls_sums(cells_df: DataFrame) -> pd.DataFrame:
    """Compute weighted least squares sums for the cells' empirical log-odds. Adding 0.5 per class keeps them finite."""
    weight = "(events + others) * (events + 0.5D) * (others + 0.5D) / pow(events + others + 1, 2)"
    residual = "(events - others) / (2 * (events + others + 1))"
    response = f"{weight} * ln((events + 0.5D) / (others + 0.5D)) + {residual}"
    return _sum_by_term_pair(
        cells_df, weight=weight, response=response, events="events", others="others"
    )


def _sum_over_cells(
    coded: DataFrame, width: int, coefficients: Sequence[list[float] | None]
) -> pd.DataFrame:
    """Aggregate the weights, residuals and deviance for each sample whose coefficients are not None."""
    log_odds = " + ".join(f"own[terms[{idx}]]" for idx in range(width))
    scored_df = coded.withColumn(
        "own", typed_literal(coefficients, "array<array<double>>")[F.col("sample")]
    ).selectExpr(
        "*",
        f"{log_odds} AS log_odds",
        "least(log_odds, 0) - log1p(exp(-abs(log_odds))) AS log_p",
        "least(-log_odds, 0) - log1p(exp(-abs(log_odds))) AS log_q",
    )
    return _sum_by_term_pair(
        scored_df.where("own IS NOT NULL"),
        weight="(events + others) * exp(log_p + log_q)",
        residual="events * exp(log_q) - others * exp(log_p)",
        deviance="-2 * (events * log_p + others * log_q)",
    )


def _newton_solver(
    wls_sums: pd.DataFrame,
    levels: Mapping[str, Sequence[str]],
    term_index: Mapping[str, int],
    max_iter: int,
) -> Generator[np.ndarray, _Likelihood, LogisticModel]:
    """Fit one sample from its initial `wls_sums`. Yields trial coefficients and receives their likelihood via `send`."""
    size = len(term_index)
    class_counts = [
        int(wls_sums[name][wls_sums["i"] + wls_sums["j"] == 0].sum())
        for name in ("events", "others")
    ]
    null_deviance = float(
        2
        * sum(
            count * math.log(sum(class_counts) / count)
            for count in class_counts
            if count
        )
    )
    gram = _to_symmetric_matrix(wls_sums, "events", size) + _to_symmetric_matrix(
        wls_sums, "others", size
    )
    seen_levels = {
        f: [level for level in values if gram[0, term_index[term_name(f, level)]]]
        for f, values in levels.items()
    }
    candidates = [
        term_index[term] for term in (INTERCEPT, *DummyEncoding(seen_levels).terms)
    ]
    independent_idx = [
        candidates[idx]
        for idx in find_independent_terms(gram[np.ix_(candidates, candidates)])
    ]

    def solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        solution = np.zeros(size)
        solution[independent_idx] = (
            invert_scaled(matrix[np.ix_(independent_idx, independent_idx)])
            @ rhs[independent_idx]
        )
        return solution

    coefficients = solve(
        _to_symmetric_matrix(wls_sums, "weight", size),
        _to_symmetric_matrix(wls_sums, "response", size)[0],
    )
    deviance, score, information = yield coefficients
    if deviance > null_deviance + 1:
        # Conflicting cells can make the empirical log-odds a worse starting point than all-zero coefficients.
        deviance, score, information = yield (coefficients := np.zeros(size))

    for _ in range(1, max_iter):
        step = solve(information, score)
        expected_gain = score @ step
        step_size = np.abs(step).max()
        if step_size < _STEP_TOLERANCE:
            coefficients = coefficients + step
            break
        step /= max(step_size / _MAX_STEP_SIZE, 1)
        # Backtracking line search: halve the step until the deviance no longer increases beyond rounding error.
        while (trial := (yield coefficients + step)).deviance > deviance * (1 + 1e-12):
            step /= 2
        coefficients = coefficients + step
        deviance, score, information = trial
        if expected_gain < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise ConvergenceError(
            f"The logistic fit has not converged after {max_iter} steps."
        )

    terms = list(term_index)
    variances = np.diag(
        invert_scaled(information[np.ix_(independent_idx, independent_idx)])
    )
    return LogisticModel(
        DummyEncoding(seen_levels),
        estimates={terms[idx]: float(coefficients[idx]) for idx in independent_idx},
        std_errors={
            terms[idx]: math.sqrt(max(variance, 0))
            for idx, variance in zip(independent_idx, variances)
        },
        deviance=deviance,
        null_deviance=null_deviance,
    )


def fit_logistic_by_sample(
    cells_df: DataFrame,
    factors: Sequence[str],
    num_samples: int,
    max_iter: int = MAX_ITERATIONS,
) -> list[LogisticModel]:
    """Fit one unpenalised model per zero-based `sample`, using an intercept and the levels present in that sample."""
    terms_df = cells_df.select(
        "sample", "events", "others", array(*_active_terms(factors)).alias("terms")
    )
    wls_sums = _initial_wls_sums(terms_df)
    seen_terms = sorted(set(wls_sums["i"]))
    prefixes = {factor: term_name(factor, "") for factor in factors}
    levels = {
        f: [term.removeprefix(prefix) for term in seen_terms if term.startswith(prefix)]
        for f, prefix in prefixes.items()
    }
    names = [
        INTERCEPT,
        *(term_name(factor, level) for factor in factors for level in levels[factor]),
    ]
    term_index = {name: idx for idx, name in enumerate(names)}
    wls_sums = wls_sums.assign(
        **{
            col: np.array([term_index[term] for term in wls_sums[col]], int)
            for col in "ij"
        }
    )
    index_lookup = typed_literal(term_index, "map<string,int>")
    encoded_df = pin(
        terms_df.withColumn(
            "terms", transform("terms", lambda term: index_lookup[term])
        )
    )

    solvers = {
        n: _newton_solver(
            wls_sums[wls_sums["sample"] == n], levels, term_index, max_iter
        )
        for n in range(num_samples)
    }
    trial_coefs = [next(solver).tolist() for solver in solvers.values()]
    models = {}
    while pending_samples := solvers.keys() - models.keys():
        sums = _sum_over_cells(encoded_df, len(factors) + 1, trial_coefs)
        for sample in pending_samples:
            try:
                trial_coefs[sample] = (
                    solvers[sample]
                    .send(_Likelihood.of(sums[sums["sample"] == sample], len(names)))
                    .tolist()
                )
            except StopIteration as stop:
                trial_coefs[sample], models[sample] = None, stop.value
    return [models[sample] for sample in range(num_samples)]


def fit_logistic(
    cells_df: DataFrame, factors: Sequence[str], max_iter: int = MAX_ITERATIONS
) -> LogisticModel:
    """Fit a single logistic model on all cells."""
    return fit_logistic_by_sample(
        cells_df.withColumn("sample", lit(0)), factors, 1, max_iter
    )[0]
