"""Jobs that train and save the home-birth models and use them to score incoming birth records."""

from pyspark.sql import DataFrame, SparkSession

from slotstar.models import births
from slotstar.models.storage import Classifiers
from slotstar.plans import inputs
from slotstar.sources import csv_tables, landing
from slotstar.sources.cutting import DEFAULT_SIZES, ReadSizes
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import BIRTHS, CSV_FILES, validate_inputs


def home_birth_model_training(
    spark: SparkSession, input_dir: str, model_dir: str, seed: int = births.SEED
) -> DataFrame:
    """Fit the logistic model on all complete birth records and the tree on its training split, and save both.

    Returns the categories known to the models, each with its logistic coefficient.
    """
    validate_inputs(spark, input_dir, BIRTHS)
    models = births.fit_classifiers(inputs.recoded_births(spark, input_dir), seed)
    models.save(OutputFolder(spark, model_dir))
    return births.category_table(spark, models.logistic)


def home_birth_scoring(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    sizes: ReadSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Score the births in the `csv_files` landing area with the saved models and return the `scored_births` table.

    Reads only the models and those files. Malformed records are written to `quarantine/births`.
    """
    models = Classifiers.load(OutputFolder(spark, model_dir))
    output = OutputFolder(spark, output_dir)
    files = landing.get_files_across_areas(spark, input_dir, [CSV_FILES], BIRTHS.name)
    incoming_births = births.recode(
        csv_tables.read_table(files, BIRTHS, output, sizes=sizes)
    )
    return output.save("scored_births", births.score(incoming_births, models))


def home_birth_model_deployment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = births.SEED,
) -> DataFrame:
    """Train and save both home-birth models, then reload them and score the incoming birth records."""
    output_root = OutputFolder(spark, output_dir).root
    home_birth_model_training(spark, input_dir, output_root, seed)
    return home_birth_scoring(spark, input_dir, output_root, output_root)
