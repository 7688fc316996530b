"""Test tail probabilities against closed forms and exact sums."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotstar.models import distributions
from slotstar.models.metrics import ConfusionMatrix


def exact_binomial_tail(successes, trials, rate):
    rate = Fraction(rate)
    return float(
        sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(successes, trials + 1)
        )
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.integers(0, 60), st.integers(0, 60), st.integers(0, 64))
def test_binomial_tail_matches_exact_sum(successes, failures, rate_in_64ths):
    args = (successes, successes + failures, rate_in_64ths / 64)
    assert distributions.binomial_upper_tail(*args) == pytest.approx(
        exact_binomial_tail(*args), rel=1e-11, abs=0
    )


@pytest.mark.parametrize("t", [0, 1e-6, 0.3, -2.5, 40])
def test_t_tail_matches_closed_forms_and_normal_limit(t):
    assert distributions.t_two_sided(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-11
    )
    assert distributions.t_two_sided(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-11
    )
    assert distributions.t_two_sided(t, 10**10) == pytest.approx(
        distributions.normal_two_sided(t), rel=1e-5
    )


@pytest.mark.parametrize(("f", "df"), [(0.1, 5), (3, 17), (9, 50_000)])
def test_f_tail_with_two_numerator_degrees_of_freedom(f, df):
    assert distributions.f_upper_tail(f, 2, df) == pytest.approx(
        (1 + 2 * f / df) ** (-df / 2), rel=1e-10
    )


def test_exact_interval_has_expected_tail_probabilities():
    low, high = distributions.exact_binomial_interval(17, 40)
    assert exact_binomial_tail(17, 40, low) == pytest.approx(
        0.025
    ) and exact_binomial_tail(18, 40, high) == pytest.approx(0.975)
    assert distributions.exact_binomial_interval(0, 10) == pytest.approx(
        (0, 1 - 0.025**0.1)
    )
    assert distributions.exact_binomial_interval(10, 10) == pytest.approx(
        (0.025**0.1, 1)
    )


def test_exact_interval_matches_normal_approximation_for_large_samples():
    low, high = distributions.exact_binomial_interval(7 * 10**11, 10**12)
    assert (high - low) / 2 == pytest.approx(
        1.959964 * math.sqrt(0.21 / 10**12), rel=1e-5
    )


def test_confusion_matrix_metrics_match_worked_example():
    metrics = ConfusionMatrix(tp=20, fp=5, fn=10, tn=15).measures()
    expected = {
        "accuracy": 0.7,
        "no_information_rate": 0.6,
        "accuracy_p_value": exact_binomial_tail(35, 50, 0.6),
        "kappa": 0.4,
        "mcnemar_p_value": math.erfc(math.sqrt(16 / 15 / 2)),
        "sensitivity": 2 / 3,
        "specificity": 0.75,
        "balanced_accuracy": 17 / 24,
        "positive_predictive_value": 0.8,
        "negative_predictive_value": 0.6,
        "prevalence": 0.6,
        "detection_rate": 0.4,
        "detection_prevalence": 0.5,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)


def test_metrics_with_zero_denominator_are_none():
    metrics = ConfusionMatrix(tp=0, fp=0, fn=3, tn=7).measures()
    assert metrics["positive_predictive_value"] is None and metrics["kappa"] == 0
    assert set(ConfusionMatrix(0, 0, 0, 0).measures().values()) == {None}
