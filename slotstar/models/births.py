"""Predict home births from parity, age, ethnicity and urbanisation using logistic regression and a decision tree."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    count,
    count_if,
    exp,
    least,
    posexplode,
    struct,
    when,
)

from slotstar.functions.constants import typed_literal
from slotstar.models.logistic import (
    LogisticModel,
    fit_logistic,
    fit_logistic_by_sample,
    log_odds_by_sample,
)
from slotstar.models.metrics import ConfusionMatrix, confusion_counts
from slotstar.models.storage import Classifiers
from slotstar.models.terms import term_name
from slotstar.models.tree import (
    DEFAULT_TREE_PARAMS,
    TreeParams,
    Tree,
    fit_tree,
    predicts_event,
)
from slotstar.operators.sampling import (
    sampling_hash,
    is_out_of_bag,
    stratified_split,
    bootstrap_weight,
)
from slotstar.session import pin
from slotstar.sources.inline import inline_table

HOME, NOT_HOME = "home", "not_home"
PREDICTORS = ("pari", "age_cat", "etni", "urban")

# Source values in the birth register for a home birth and for the majority ethnic group.
HOME_BIRTH = "first line child birth, at home"
MAJORITY_GROUP = "Dutch"

# Each model uses a separate train/test split.
LOGISTIC_SPLIT = "logistic_set"
TREE_SPLIT = "tree_set"
SEED = 100
RESAMPLES = 25

_COEFFICIENT_SCHEMA = """term string, estimate double, std_error double, z_value double, p_value double,
    deviance double, null_deviance double, aic double"""
_NODE_SCHEMA = """node_id bigint, split_column string, left_values string, births bigint, home_births bigint,
    predicted string"""
_RESAMPLE_SCHEMA = "resample int, training_rows bigint, out_of_bag_rows bigint, accuracy double, kappa double"


def recode(births_df: DataFrame) -> DataFrame:
    """Derive the `home` label and the four predictors, flagging rows that have all of them as `complete`."""
    parity = births_df["parity"]
    return births_df.select(
        "birth_id",
        when(births_df["child_birth"] == HOME_BIRTH, HOME)
        .otherwise(NOT_HOME)
        .alias("home"),
        when(parity > 1, "multi").when(parity <= 1, "primi").alias("pari"),
        when(births_df["etnicity"] == MAJORITY_GROUP, "Dutch")
        .otherwise("Non_Dutch")
        .alias("etni"),
        "age_cat",
        "urban",
        F.expr(
            "parity IS NOT NULL AND age_cat IS NOT NULL AND urban IS NOT NULL AS complete"
        ),
    )


def split(
    recoded_df: DataFrame,
    split_cols: Sequence[str] = (LOGISTIC_SPLIT, TREE_SPLIT),
    seed: int = SEED,
) -> DataFrame:
    """Return complete rows labelled `train` or `test` in each split column, stratified 80/20 by class."""
    return stratified_split(
        recoded_df.filter("complete"), "birth_id", "home", split_cols, seed
    )


def split_train_test(
    recoded_df: DataFrame, split_col: str, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets for one split."""
    split_df = split(recoded_df, [split_col], seed)
    return split_df.filter(split_df[split_col] == "train"), split_df.filter(
        split_df[split_col] == "test"
    )


def _cells(
    df: DataFrame, event_label: str, weight_expr: str = "1", *extra_group_cols: str
) -> DataFrame:
    """Aggregate complete rows into `events` and `others` per predictor combination. This is a fit's only input scan."""
    events = F.expr(f"sum(if(home = '{event_label}', {weight_expr}, 0)) AS events")
    non_events = F.expr(f"sum(if(home = '{event_label}', 0, {weight_expr})) AS others")
    return pin(df.groupBy(*extra_group_cols, *PREDICTORS).agg(events, non_events))


def fit_place_of_birth(train_df: DataFrame) -> LogisticModel:
    """Fit the log-odds of *not* giving birth at home, with `home` as the reference class."""
    return fit_logistic(_cells(train_df, NOT_HOME), PREDICTORS)


def build_coefficient_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return each coefficient with its z-test, repeating the model's deviances and AIC on every row."""
    rows = [
        (*test, model.deviance, model.null_deviance, model.aic)
        for test in model.coefficient_tests()
    ]
    return inline_table(spark, rows, _COEFFICIENT_SCHEMA)


def _home_probability(model: LogisticModel) -> Column:
    return 1 / (1 + exp(model.log_odds()))


def _to_class_label(is_home: Column) -> Column:
    return when(is_home, HOME).when(~is_home, NOT_HOME)


def logistic_predictions(recoded_df: DataFrame, model: LogisticModel) -> DataFrame:
    """Return the home birth probability and predicted class for each birth. Both are null for incomplete rows."""
    probability = when(recoded_df["complete"], _home_probability(model))
    scored_df = recoded_df.select(
        "birth_id",
        recoded_df["home"].alias("actual"),
        probability.alias("home_probability"),
    )
    return scored_df.withColumn(
        "predicted", _to_class_label(scored_df["home_probability"] > 0.5)
    )


def bootstrap_validation(
    train_df: DataFrame, num_resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute the logistic model's out-of-bag accuracy and kappa for each bootstrap resample.

    A single scan counts the in-bag and out-of-bag rows for all resamples, which are then fitted together.
    """
    hash_cols = {
        f"lottery_{n}": sampling_hash("birth_id", seed, f"resample {n}")
        for n in range(1, num_resamples + 1)
    }
    counts = (
        struct(
            F.sum(bootstrap_weight(hash_col)).alias("births"),
            count_if(is_out_of_bag(hash_col)).alias("left_out"),
        )
        for hash_col in hash_cols
    )
    by_cell = train_df.withColumns(hash_cols).groupBy(*PREDICTORS, "home")
    counts_df = pin(
        by_cell.agg(count("*").alias("rows"), array(*counts).alias("draws"))
    )
    cells_df = counts_df.select(
        "*", posexplode("draws").alias("sample", "draw")
    ).select("*", "draw.*")
    models = fit_logistic_by_sample(
        _cells(cells_df, NOT_HOME, "births", "sample"), PREDICTORS, num_resamples
    )

    scored_df = cells_df.withColumn(
        "said_home", log_odds_by_sample(models, PREDICTORS) < 0
    )
    agg_exprs = confusion_counts(
        scored_df["said_home"], scored_df["home"] == HOME, scored_df["left_out"]
    )
    rows = []
    for sample, train_count, *oob_counts in sorted(
        scored_df.groupBy("sample").agg(F.sum("rows"), *agg_exprs).collect()
    ):
        confusion = ConfusionMatrix(*oob_counts)
        rows.append(
            (
                sample + 1,
                train_count,
                confusion.rows,
                confusion.accuracy,
                confusion.kappa,
            )
        )
    default_rows = [
        (resample, 0, 0, None, None) for resample in range(1, num_resamples + 1)
    ]
    return inline_table(train_df.sparkSession, rows or default_rows, _RESAMPLE_SCHEMA)


def fit_home_tree(
    train_df: DataFrame, params: TreeParams = DEFAULT_TREE_PARAMS
) -> Tree:
    """Fit a decision tree that predicts the `home` label."""
    return fit_tree(_cells(train_df, HOME), PREDICTORS, params)


def tree_to_dataframe(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return one row per tree node. The split columns are null for leaves."""
    rows = [
        (
            node_id,
            node.factor,
            "|".join(node.left_levels) if node.factor else None,
            node.rows,
            node.events,
            HOME if node.predicts_event else NOT_HOME,
        )
        for node_id, node in sorted(tree.items())
    ]
    return inline_table(spark, rows, _NODE_SCHEMA)


def predict_with_tree(complete_df: DataFrame, tree: Tree) -> DataFrame:
    """Predict the class of each birth with the decision tree."""
    predicted = when(predicts_event(tree), HOME).otherwise(NOT_HOME)
    return complete_df.select(
        "birth_id", complete_df["home"].alias("actual"), predicted.alias("predicted")
    )


def fit_classifiers(recoded_df: DataFrame, seed: int = SEED) -> Classifiers:
    """Fit the logistic model on all complete rows and the tree on its training split."""
    train_df, _ = split_train_test(recoded_df, TREE_SPLIT, seed)
    return Classifiers(
        fit_place_of_birth(recoded_df.filter("complete")), fit_home_tree(train_df)
    )


def category_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """List each `predictor` and `category` seen in training. Reference levels have a null `estimate`."""
    levels = model.indicators.levels
    rows = [
        (name, level, model.estimates.get(term_name(name, level)))
        for name in PREDICTORS
        for level in levels[name]
    ]
    return inline_table(
        spark, rows, "predictor string, category string, estimate double"
    )


def score(recoded_df: DataFrame, models: Classifiers) -> DataFrame:
    """Score each birth with both models and flag categories not seen in training.

    The scores and flag are null for incomplete rows. The label column is not used.
    """
    levels = models.logistic.indicators.levels
    seen_flags = (
        array_contains(typed_literal(levels[name], "array<string>"), recoded_df[name])
        for name in PREDICTORS
    )
    probability = _home_probability(models.logistic)
    scores = {
        "unseen_category": ~least(*seen_flags),
        "home_probability": probability,
        "logistic_class": _to_class_label(probability > 0.5),
        "tree_class": _to_class_label(predicts_event(models.tree)),
    }
    return recoded_df.select(
        "birth_id",
        *(
            when(recoded_df["complete"], expr).alias(name)
            for name, expr in scores.items()
        ),
    )
