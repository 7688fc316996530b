"""Linear regressions of cholesterol on age alone, and on age, BMI, sex and alcohol use."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotstar.models.linear import Formula, LinearModel, fit_linear
from slotstar.operators.histogram import histogram
from slotstar.operators.selection import exact_quantiles
from slotstar.session import map_concurrently
from slotstar.sources.inline import inline_table

FORMULAS = {
    "simple": Formula("chol", numbers=("age",)),
    "full": Formula("chol", numbers=("age", "bmi"), factors=("sex", "alcohol")),
}

HISTOGRAM_BINS = 30
_QUARTILES = (0, 0.25, 0.5, 0.75, 1)

_COEFFICIENT_SCHEMA = "model string, term string, estimate double, std_error double, t_value double, p_value double"
_FIT_SCHEMA = """model string, exams bigint, r_squared double, adjusted_r_squared double, residual_std_error double,
    f_value double, f_p_value double, residual_min double, residual_q1 double, residual_median double,
    residual_q3 double, residual_max double"""


def fit_models(exams_df: DataFrame) -> dict[str, LinearModel]:
    """Fit each formula on the exams that are complete for that formula's variables."""
    models = map_concurrently(
        exams_df.sparkSession,
        lambda formula: fit_linear(exams_df, formula),
        FORMULAS.values(),
    )
    return dict(zip(FORMULAS, models))


def coefficient_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return each model's coefficients with their t-tests."""
    rows = [
        (name, *test)
        for name, model in models.items()
        for test in model.coefficient_tests()
    ]
    return inline_table(spark, rows, _COEFFICIENT_SCHEMA)


def fit_statistics(exams_df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return goodness-of-fit statistics and exact residual quartiles for each model."""
    residuals_df = exams_df.select(
        *(model.residual().alias(name) for name, model in models.items())
    )
    unpivoted_df = residuals_df.unpivot([], list(models), "model", "residual").dropna()
    quartiles = exact_quantiles(unpivoted_df, "model", "residual", _QUARTILES)
    rows = [
        (
            name,
            model.rows,
            *model.goodness_of_fit(),
            *quartiles.get(name, [None] * len(_QUARTILES)),
        )
        for name, model in models.items()
    ]
    return inline_table(exams_df.sparkSession, rows, _FIT_SCHEMA)


def residual_table(exams_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return the fitted value and residual for each exam. Both are null for incomplete rows."""
    scored_df = exams_df.select("exam_id", "chol", model.fitted().alias("fitted"))
    return scored_df.withColumn("residual", col("chol") - col("fitted"))


def residual_histogram(
    residuals_df: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Bin the output of `residual_table` to check the normality assumption behind the significance tests."""
    return histogram(residuals_df, "residual", bins, "exams")
