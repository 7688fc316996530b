"""Jobs that fit a model and write its evaluation outputs."""

from pyspark.sql import DataFrame, SparkSession

from slotstar.models import births, cholesterol, metrics
from slotstar.models.tree import DEFAULT_TREE_PARAMS, TreeParams
from slotstar.plans import inputs
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import BIRTHS, CHOLESTEROL_EXAMS, validate_inputs


def cholesterol_regression_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both cholesterol models and return their `coefficients`.

    Also writes their `fit_statistics`, and the full model's `residuals` and `residual_histogram`.
    """
    validate_inputs(spark, input_dir, CHOLESTEROL_EXAMS)
    output = OutputFolder(spark, output_dir)
    exams = CHOLESTEROL_EXAMS.read(spark, input_dir)
    models = cholesterol.fit_models(exams)
    residuals = output.save(
        "residuals", cholesterol.residual_table(exams, models["full"])
    )
    summaries = {
        "coefficients": cholesterol.coefficient_table(spark, models),
        "fit_statistics": cholesterol.fit_statistics(exams, models),
        "residual_histogram": cholesterol.residual_histogram(residuals),
    }
    return output.save_all(summaries)["coefficients"]


def _evaluate(
    output: OutputFolder, predictions: DataFrame, **model_summaries: DataFrame
) -> DataFrame:
    """Write model summaries, test `predictions`, metrics (`measures`) and the `confusion` matrix, and return the matrix."""
    saved = output.save_all({"predictions": predictions, **model_summaries})
    confusion = metrics.compute_confusion_matrix(saved["predictions"], births.HOME)
    evaluation_tables = {
        "measures": metrics.metrics_table(output.spark, confusion),
        "confusion": metrics.confusion_table(
            output.spark, confusion, births.HOME, births.NOT_HOME, "births"
        ),
    }
    return output.save_all(evaluation_tables)["confusion"]


def home_birth_logistic_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = births.SEED,
) -> DataFrame:
    """Train the logistic model on 80% of the births and return its `confusion` matrix on the rest.

    Also writes its `coefficients`, the test `predictions` and their metrics (`measures`).
    """
    validate_inputs(spark, input_dir, BIRTHS)
    train_df, test_df = births.split_train_test(
        inputs.recoded_births(spark, input_dir), births.LOGISTIC_SPLIT, seed
    )
    model = births.fit_place_of_birth(train_df)
    predictions = births.logistic_predictions(test_df, model)
    return _evaluate(
        OutputFolder(spark, output_dir),
        predictions,
        coefficients=births.build_coefficient_table(spark, model),
    )


def home_birth_tree_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = births.SEED,
    tree_params: TreeParams = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Train the decision tree on 80% of the births and return its `confusion` matrix on the rest.

    Also writes its `nodes`, the test `predictions` and their metrics (`measures`).
    """
    validate_inputs(spark, input_dir, BIRTHS)
    train_df, test_df = births.split_train_test(
        inputs.recoded_births(spark, input_dir), births.TREE_SPLIT, seed
    )
    tree = births.fit_home_tree(train_df, tree_params)
    predictions = births.predict_with_tree(test_df, tree)
    return _evaluate(
        OutputFolder(spark, output_dir),
        predictions,
        nodes=births.tree_to_dataframe(spark, tree),
    )
