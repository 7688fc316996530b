"""Tests that the single-pass model fits match Spark ML, which scans every row on each iteration."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col

from slotstar.models import births, cholesterol
from slotstar.models.linear import fit_linear
from slotstar.plans import inputs
from slotstar.sources.tables import CHOLESTEROL_EXAMS
from tests.support import assert_same_rows


def assert_coefficient_tests_match(actual, df, label, family):
    """Fit the same terms with Spark ML, assert that the coefficient tests match, and return its training summary."""
    terms = [test[0] for test in actual[1:]]

    def build_feature_column(term):
        name, is_categorical, level = term.partition("=")
        return (col(name) == level if is_categorical else col(name)).cast("double")

    feature_columns = {
        f"x{index}": build_feature_column(term) for index, term in enumerate(terms)
    }
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    training_df = assembler.transform(
        df.withColumns({**feature_columns, "label": label.cast("double")})
    )
    model = GeneralizedLinearRegression(family=family, tol=1e-10).fit(training_df)
    summary = model.summary
    estimates = [*model.coefficients, model.intercept]
    coefficient_stats = (
        summary.coefficientStandardErrors,
        summary.tValues,
        summary.pValues,
    )
    assert_same_rows(
        actual, zip([*terms, "intercept"], estimates, *coefficient_stats), 1e-7
    )
    return summary


def test_linear_regression_matches_spark_ml(spark, odd_dir):
    exams_df = CHOLESTEROL_EXAMS.read(spark, odd_dir)
    formula = cholesterol.FORMULAS["full"]
    model = fit_linear(exams_df, formula)
    complete_df = exams_df.filter(formula.is_complete())
    summary = assert_coefficient_tests_match(
        model.coefficient_tests(), complete_df, exams_df["chol"], "gaussian"
    )
    assert model.residual_squares == pytest.approx(summary.deviance)


def test_logistic_regression_matches_spark_ml(spark, odd_dir):
    births_df = inputs.recoded_births(spark, odd_dir).filter("complete")
    model = births.fit_place_of_birth(births_df)
    summary = assert_coefficient_tests_match(
        model.coefficient_tests(),
        births_df,
        births_df["home"] == births.NOT_HOME,
        "binomial",
    )
    expected = (summary.deviance, summary.nullDeviance, summary.aic)
    assert (model.deviance, model.null_deviance, model.aic) == pytest.approx(expected)
