"""Queries for the cholesterol and home-birth models."""

from pyspark.sql import DataFrame, SparkSession

from slotstar.models import births, cholesterol, linear, metrics
from slotstar.plans import inputs
from slotstar.sources.tables import CHOLESTEROL_EXAMS


def cholesterol_trend_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return plot points for the least-squares regressions of cholesterol on age and of age on cholesterol."""
    return linear.trend_lines(CHOLESTEROL_EXAMS.read(spark, input_dir), "chol", "age")


def cholesterol_fit_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute goodness-of-fit statistics and residual quartiles for both cholesterol models."""
    exams = CHOLESTEROL_EXAMS.read(spark, input_dir)
    return cholesterol.fit_statistics(exams, cholesterol.fit_models(exams))


def cholesterol_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each exam's fitted value and residual under the full model."""
    exams = CHOLESTEROL_EXAMS.read(spark, input_dir)
    return cholesterol.residual_table(
        exams, linear.fit_linear(exams, cholesterol.FORMULAS["full"])
    )


def cholesterol_residual_histogram(
    spark: SparkSession, input_dir: str, bins: int = cholesterol.HISTOGRAM_BINS
) -> DataFrame:
    """Build a histogram of the full model's residuals."""
    return cholesterol.residual_histogram(cholesterol_residuals(spark, input_dir), bins)


def births_recoded(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the home-birth label and predictors for each birth."""
    return inputs.recoded_births(spark, input_dir)


def births_stratified_split(
    spark: SparkSession, input_dir: str, seed: int = births.SEED
) -> DataFrame:
    """Assign complete cases to the training or test set for each of the two models."""
    assignments = births.split(inputs.recoded_births(spark, input_dir), seed=seed)
    return assignments.select(
        "birth_id", "home", births.LOGISTIC_SPLIT, births.TREE_SPLIT
    )


def home_birth_logistic_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the logistic model on all complete cases and report coefficient tests, deviance and AIC."""
    complete_cases = inputs.recoded_births(spark, input_dir).filter("complete")
    return births.build_coefficient_table(
        spark, births.fit_place_of_birth(complete_cases)
    )


def home_birth_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the home-birth probability and class of each birth with the complete-case logistic model."""
    recoded = inputs.recoded_births(spark, input_dir)
    model = births.fit_place_of_birth(recoded.filter("complete"))
    return births.logistic_predictions(recoded, model)


def home_birth_classifier_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the in-sample confusion matrix and classification metrics of the complete-case logistic model."""
    return metrics.metrics_table(
        spark,
        metrics.compute_confusion_matrix(
            home_birth_predictions(spark, input_dir), births.HOME
        ),
    )


def home_birth_bootstrap_validation(
    spark: SparkSession,
    input_dir: str,
    resamples: int = births.RESAMPLES,
    seed: int = births.SEED,
) -> DataFrame:
    """Compute the logistic model's out-of-bag accuracy and kappa over bootstrap resamples of its training set."""
    train_df, _ = births.split_train_test(
        inputs.recoded_births(spark, input_dir), births.LOGISTIC_SPLIT, seed
    )
    return births.bootstrap_validation(train_df, resamples, seed)


def home_birth_tree_rules(
    spark: SparkSession, input_dir: str, seed: int = births.SEED
) -> DataFrame:
    """Fit the decision tree on its training set and return its splits and leaves."""
    train_df, _ = births.split_train_test(
        inputs.recoded_births(spark, input_dir), births.TREE_SPLIT, seed
    )
    return births.tree_to_dataframe(spark, births.fit_home_tree(train_df))
