"""Decision lists learned by sequential covering (Cohen, "Fast Effective Rule Induction", 1995).

Each rule is grown one threshold at a time on two thirds of the examples not covered by earlier rules,
then pruned on the remaining third. The final list compiles to a single Spark CASE expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = pd.DataFrame | Mapping[str, Column]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> pd.Series | Column:
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Features) -> pd.Series | Column:
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Return the first matching rule as a string, or null if no rule matches."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _find_best_threshold(
    features: pd.DataFrame, labels: np.ndarray
) -> Threshold | None:
    """Return the threshold with the highest information gain for the positive class, or None if there is no gain."""
    best_threshold, best_gain = None, 0.0
    for name, column in features.items():
        values, value_indices = np.unique(column, return_inverse=True)
        totals_below = np.cumsum(np.bincount(value_indices))[:-1]
        positives_below = np.cumsum(np.bincount(value_indices, labels))[:-1]
        split_counts = {
            False: (positives_below, totals_below),
            True: (labels.sum() - positives_below, len(column) - totals_below),
        }
        for above, (positives, totals) in split_counts.items():
            gains = positives * np.log2(
                np.maximum(positives, 1) / totals / labels.mean()
            )
            if gains.max(initial=0) > best_gain:
                idx = gains.argmax()
                best_threshold = Threshold(
                    name, above, float(values[idx : idx + 2].mean())
                )
                best_gain = gains[idx]
    return best_threshold


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> tuple[Threshold, ...]:
    """Add thresholds until the rule covers only positive examples or no threshold has any information gain."""
    thresholds = []
    while labels.any() and (threshold := _find_best_threshold(features, labels)):
        thresholds.append(threshold)
        is_covered = threshold.holds(features).to_numpy()
        features = features[is_covered]
        labels = labels[is_covered]
    return tuple(thresholds)


def _count_coverage(
    rule: Rule, features: pd.DataFrame, labels: np.ndarray
) -> tuple[int, int]:
    """Return the (positive, total) counts of examples covered by the rule."""
    is_covered = rule.holds(features).to_numpy()
    return int(labels[is_covered].sum()), int(is_covered.sum())


def learn_rules(
    features: pd.DataFrame,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_cover: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules for the positive class. Examples that match no rule are classified as negative.

    Learning stops at the first rule that covers fewer than `min_cover` positive examples, or whose
    precision on the holdout set used for pruning is below `min_precision`.

    Ties in gain go to the first threshold, ordered by feature, then `<=` before `>`, then by value.
    Ties during pruning go to the shortest rule.
    """

    def score_on_holdout(rule: Rule) -> float:
        num_positive, num_covered = _count_coverage(
            rule, features[is_holdout], labels[is_holdout]
        )
        return num_positive - min_precision * num_covered

    rules = []
    while True:
        is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        thresholds = _grow_rule(features[~is_holdout], labels[~is_holdout])
        rule = max(
            (Rule(thresholds[:length]) for length in range(1, len(thresholds) + 1)),
            key=score_on_holdout,
            default=None,
        )
        if (
            rule is None
            or score_on_holdout(rule) < 0
            or _count_coverage(rule, features, labels)[0] < min_cover
        ):
            return rules
        rules.append(rule)
        is_uncovered = ~rule.holds(features).to_numpy()
        features, labels = features[is_uncovered], labels[is_uncovered]
