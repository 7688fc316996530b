"""Tail probabilities for the models' significance tests."""

import math

# Smaller p-values add no information, and their digits depend on summation order.
MIN_P_VALUE = 1e-9

_TINY = 1e-300


def reported_p_value(p_value: float) -> float:
    """Return the p-value for reporting, rounding values below `MIN_P_VALUE` to zero."""
    return p_value if p_value >= MIN_P_VALUE else 0.0


def _stirling_error(x: float) -> float:
    """Return lgamma(x) minus its Stirling approximation."""
    if x > 100:
        return 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return math.lgamma(x) - (x - 0.5) * math.log(x) + x - 0.5 * math.log(math.tau)


def _log_beta_kernel(x: float, y: float, a: float, b: float) -> float:
    """Compute log(x^a y^b / B(a, b)), avoiding catastrophic cancellation when a and b are in the billions."""
    delta = x * b - y * a

    def weighted_log(proportion: float, weight: float, deviation: float) -> float:
        ratio = deviation / weight
        return weight * (
            math.log1p(ratio)
            if ratio > -0.5
            else math.log(proportion * (a + b) / weight)
        )

    correction = _stirling_error(a + b) - _stirling_error(a) - _stirling_error(b)
    log_kernel_at_mean = 0.5 * math.log(a * b / (a + b) / math.tau) + correction
    return log_kernel_at_mean + weighted_log(x, a, delta) + weighted_log(y, b, -delta)


def beta_cdf(x: float, a: float, b: float, complement: float | None = None) -> float:
    """Evaluate the regularised incomplete beta function using its continued fraction (DLMF 8.17.22).

    Pass 1 - x as `complement` if it is known more precisely than subtraction would give.
    """
    y = 1 - x if complement is None else complement
    if x <= 0 or y <= 0:
        return float(y <= 0)
    if x * (b + 1) > y * (a + 1):
        return 1 - beta_cdf(y, b, a, x)

    fraction = 1.0
    lentz_c = 1.0
    lentz_d = 0.0
    step = 0
    while True:
        prev_fraction = fraction
        odd = -(a + step) * (a + b + step) * x / ((a + 2 * step) * (a + 2 * step + 1))
        step += 1
        even = step * (b - step) * x / ((a + 2 * step - 1) * (a + 2 * step))
        for term in (odd, even):
            lentz_d = 1 / (1 + term * lentz_d or _TINY)
            lentz_c = 1 + term / lentz_c or _TINY
            fraction *= lentz_c * lentz_d
        if not abs(fraction / prev_fraction - 1) > 1e-14:
            return math.exp(_log_beta_kernel(x, y, a, b)) / (a * fraction)


def beta_quantile(probability: float, a: float, b: float) -> float:
    """Invert `beta_cdf` by bisection."""
    low, high = 0.0, 1.0
    for _ in range(64):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if beta_cdf(middle, a, b) < probability else (low, middle)
        )
    return (low + high) / 2


def f_upper_tail(f_value: float, numerator_df: float, denominator_df: float) -> float:
    """Return P(F > f_value)."""
    scaled_f = numerator_df * f_value
    total = denominator_df + scaled_f
    return beta_cdf(
        denominator_df / total, denominator_df / 2, numerator_df / 2, scaled_f / total
    )


def t_two_sided(t_value: float, degrees_of_freedom: float) -> float:
    """Return P(|T| > |t_value|)."""
    return f_upper_tail(t_value**2, 1, degrees_of_freedom)


def normal_two_sided(z_value: float) -> float:
    """Return P(|Z| > |z_value|), which equals the chi-squared upper tail at z_value^2 with one degree of freedom."""
    return math.erfc(abs(z_value) / math.sqrt(2))


def binomial_upper_tail(successes: int, trials: int, success_prob: float) -> float:
    """Return the binomial probability P(X >= successes)."""
    return (
        beta_cdf(success_prob, successes, trials - successes + 1) if successes else 1.0
    )


def exact_binomial_interval(
    successes: int, trials: int, confidence: float = 0.95
) -> tuple[float, float]:
    """Return the Clopper-Pearson confidence interval for a binomial proportion."""
    tail_prob = (1 - confidence) / 2
    failures = trials - successes
    low = beta_quantile(tail_prob, successes, failures + 1) if successes else 0.0
    high = beta_quantile(1 - tail_prob, successes + 1, failures) if failures else 1.0
    return low, high
