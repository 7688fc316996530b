"""Compare the cholesterol models with a least-squares reference fit on the full design matrix."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from slotstar.jobs.studies import cholesterol_regression_study
from slotstar.models import cholesterol, distributions
from slotstar.models.linear import Formula, fit_linear
from slotstar.plans import studies
from slotstar.session import settings
from slotstar.sources.inline import inline_table
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import CHOLESTEROL_EXAMS
from tests.support import LARGE_DATA_CONF, assert_same_rows


class ReferenceFit(NamedTuple):
    exams: pd.DataFrame
    design: pd.DataFrame
    estimates: np.ndarray
    residuals: pd.Series


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fit_reference_model(folder, formula):
    exams = pd.read_parquet(CHOLESTEROL_EXAMS.path(folder)).set_index("exam_id")
    exams = exams[np.isfinite(exams[["chol", *formula.numbers]]).all(axis=1)].dropna(
        subset=list(formula.factors)
    )
    design = exams[list(formula.numbers)].assign(intercept=1.0)
    for factor in formula.factors:
        for level in sorted(set(exams[factor]))[1:]:
            design[f"{factor}={level}"] = 1.0 * (exams[factor] == level)
    estimates = np.linalg.lstsq(design, exams["chol"])[0]
    return ReferenceFit(exams, design, estimates, exams["chol"] - design @ estimates)


def test_coefficients_and_t_tests_match_reference(spark, folder, tmp_path):
    expected = []
    for name, formula in cholesterol.FORMULAS.items():
        _, design, estimates, residuals = fit_reference_model(folder, formula)
        dof = len(design) - len(estimates)
        std_errors = np.sqrt(
            np.diag(np.linalg.inv(design.T @ design)) * (residuals**2).sum() / dof
        )
        for term, estimate, std_error in zip(design, estimates, std_errors):
            p_value = distributions.reported_p_value(
                distributions.t_two_sided(estimate / std_error, dof)
            )
            expected.append(
                (name, term, estimate, std_error, estimate / std_error, p_value)
            )
    assert_same_rows(
        cholesterol_regression_study(spark, folder, str(tmp_path)), expected, 1e-8
    )
    output_tables = OutputFolder(spark, tmp_path).table_names()
    assert output_tables == [
        "coefficients",
        "fit_statistics",
        "residual_histogram",
        "residuals",
    ]


def test_fit_statistics_match_reference(spark, folder):
    expected = []
    for name, formula in cholesterol.FORMULAS.items():
        exams, design, _, residuals = fit_reference_model(folder, formula)
        (n, p), rss = design.shape, (residuals**2).sum()
        r_squared = 1 - rss / (exams["chol"].var() * (n - 1))
        f_value = r_squared / (p - 1) / ((1 - r_squared) / (n - p))
        fit_stats = (
            r_squared,
            1 - (1 - r_squared) * (n - 1) / (n - p),
            np.sqrt(rss / (n - p)),
            f_value,
        )
        p_value = distributions.reported_p_value(
            distributions.f_upper_tail(f_value, p - 1, n - p)
        )
        expected.append(
            (
                name,
                n,
                *fit_stats,
                p_value,
                *np.quantile(residuals, [0, 0.25, 0.5, 0.75, 1]),
            )
        )
    assert_same_rows(studies.cholesterol_fit_statistics(spark, folder), expected, 1e-8)


def test_residuals_and_histogram_match_reference(spark, folder):
    residuals = fit_reference_model(folder, cholesterol.FORMULAS["full"]).residuals
    exam_ids = pd.read_parquet(CHOLESTEROL_EXAMS.path(folder))["exam_id"].tolist()
    actual_df = studies.cholesterol_residuals(spark, folder).select(
        "exam_id", "residual"
    )
    assert_same_rows(
        actual_df, [(exam_id, residuals.get(exam_id)) for exam_id in exam_ids], 1e-9
    )

    counts, edges = np.histogram(residuals, 30)
    expected = zip(range(1, 31), edges, edges[1:], counts.tolist())
    assert_same_rows(
        studies.cholesterol_residual_histogram(spark, folder), expected, 1e-9
    )


def test_fit_is_independent_of_partitioning(spark, odd_dir):
    exams_df = CHOLESTEROL_EXAMS.read(spark, odd_dir)
    formula = cholesterol.FORMULAS["full"]
    with settings(spark, LARGE_DATA_CONF):
        distributed_model = fit_linear(exams_df.repartition(5), formula)
    assert_same_rows(
        distributed_model.coefficient_tests(),
        fit_linear(exams_df, formula).coefficient_tests(),
    )


def test_fit_supports_high_cardinality_factor(spark):
    df = spark.range(6300).selectExpr(
        "double(id div 2100) AS x", "string(id % 2100) AS a", "2 * x + id % 2100 AS y"
    )
    estimates = fit_linear(df, Formula("y", ("x",), ("a",))).estimates
    assert (len(estimates), estimates["x"], estimates["a=2099"]) == pytest.approx(
        (2101, 2, 2099)
    )


def test_fit_is_numerically_stable_with_large_mean_and_collinear_term_has_null_estimate(
    spark,
):
    points = [(3.0 * n + (-1) ** n, 1e9 + n, 2.0 * n) for n in range(101)]
    model = fit_linear(
        inline_table(spark, points, "y double, x double, twice double"),
        Formula("y", ("x", "twice")),
    )
    assert model.estimates["x"] == pytest.approx(3, rel=1e-8)
    assert model.coefficient_tests()[-1] == ("twice", None, None, None, None)


def test_empty_input_yields_null_estimates(spark, empty_dir):
    assert {
        row["estimate"]
        for row in cholesterol_regression_study(spark, empty_dir).collect()
    } == {None}
    assert [
        row["exams"]
        for row in studies.cholesterol_fit_statistics(spark, empty_dir).collect()
    ] == [0, 0]
    assert studies.cholesterol_residual_histogram(spark, empty_dir).collect() == []
