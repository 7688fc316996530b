"""Evaluation metrics for binary classification."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from slotstar.models.distributions import (
    binomial_upper_tail,
    exact_binomial_interval,
    normal_two_sided,
    reported_p_value,
)
from slotstar.sources.inline import inline_table


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


class ConfusionMatrix(NamedTuple):
    """Counts of true and false positives and negatives. Metrics with a zero denominator are None."""

    tp: int
    fp: int
    fn: int
    tn: int

    @property
    def rows(self) -> int:
        return sum(self)

    @property
    def accuracy(self) -> float | None:
        return _safe_divide(self.tp + self.tn, self.rows)

    @property
    def kappa(self) -> float | None:
        """Cohen's kappa: agreement between predicted and actual labels, corrected for chance."""
        tp, fp, fn, tn = self
        chance_agreement = (tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)
        return _safe_divide(
            (tp + tn) * self.rows - chance_agreement, self.rows**2 - chance_agreement
        )

    @property
    def mcnemar_p_value(self) -> float | None:
        """P-value of McNemar's test comparing false positives and false negatives, with continuity correction."""
        z_value = _safe_divide(
            max(abs(self.fp - self.fn) - 1, 0), math.sqrt(self.fp + self.fn)
        )
        return None if z_value is None else reported_p_value(normal_two_sided(z_value))

    def measures(self) -> dict[str, float | None]:
        """Return all metrics by name. `accuracy_p_value` tests against the majority-class baseline."""
        tp, fp, fn, tn = self
        total = self.rows
        correct = tp + tn
        positives = tp + fn
        negatives = tn + fp
        low, high = exact_binomial_interval(correct, total) if total else (None, None)
        majority_rate = _safe_divide(max(positives, negatives), total)
        return {
            "accuracy": self.accuracy,
            "accuracy_low": low,
            "accuracy_high": high,
            "no_information_rate": majority_rate,
            "accuracy_p_value": (
                reported_p_value(binomial_upper_tail(correct, total, majority_rate))
                if total
                else None
            ),
            "kappa": self.kappa,
            "mcnemar_p_value": self.mcnemar_p_value,
            "sensitivity": _safe_divide(tp, positives),
            "specificity": _safe_divide(tn, negatives),
            "balanced_accuracy": _safe_divide(
                tp * negatives + tn * positives, 2 * positives * negatives
            ),
            "positive_predictive_value": _safe_divide(tp, tp + fp),
            "negative_predictive_value": _safe_divide(tn, tn + fn),
            "prevalence": _safe_divide(positives, total),
            "detection_rate": _safe_divide(tp, total),
            "detection_prevalence": _safe_divide(tp + fp, total),
        }


def confusion_counts(
    predicted: Column, actual: Column, weight: Column | int = 1
) -> list[Column]:
    """Return aggregate expressions for the four `ConfusionMatrix` counts, counting each row `weight` times."""
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [
        coalesce(F.sum(when(condition, weight)), lit(0)) for condition in conditions
    ]


def compute_confusion_matrix(
    predictions_df: DataFrame, pos_label: str
) -> ConfusionMatrix:
    """Compute the confusion matrix from the `predicted` and `actual` columns, skipping rows where either is null."""
    predicted = col("predicted") == pos_label
    actual = col("actual") == pos_label
    return ConfusionMatrix(
        *predictions_df.agg(*confusion_counts(predicted, actual)).first()
    )


def metrics_table(spark: SparkSession, confusion: ConfusionMatrix) -> DataFrame:
    """Return a single row with the four confusion matrix counts and all metrics."""
    metrics = confusion.measures()
    columns = [
        *(f"{name} bigint" for name in ConfusionMatrix._fields),
        *(f"{name} double" for name in metrics),
    ]
    return inline_table(spark, [(*confusion, *metrics.values())], ", ".join(columns))


def confusion_table(
    spark: SparkSession,
    confusion: ConfusionMatrix,
    pos_label: str,
    neg_label: str,
    count_col: str,
) -> DataFrame:
    """Return one row per matrix cell with its count in `count_col`, the actual class total and overall accuracy."""
    tp, fp, fn, tn = confusion
    cells = [
        (pos_label, pos_label, tp, tp + fn),
        (pos_label, neg_label, fp, fp + tn),
        (neg_label, pos_label, fn, tp + fn),
        (neg_label, neg_label, tn, fp + tn),
    ]
    schema = f"predicted string, actual string, {count_col} bigint, actual_total bigint, accuracy double"
    return inline_table(spark, [(*cell, confusion.accuracy) for cell in cells], schema)
