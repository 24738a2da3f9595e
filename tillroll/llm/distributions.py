"""Column expressions for binomial and beta distribution tails, which Spark does not provide."""

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    transform,
    when,
)

_CONTINUED_FRACTION_TERMS = 60
_NEWTON_STEPS = 5


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the probability of at most ``failures`` in ``trials``, or 1 if ``failures`` is at or above the mean.

    Terms more than ten standard deviations below ``failures`` are negligible in double precision and are skipped.
    """

    def pmf(count: Column) -> Column:
        log_coefficient = (
            _log_gamma(trials + 1)
            - _log_gamma(count + 1)
            - _log_gamma(trials - count + 1)
        )
        return exp(
            log_coefficient
            + count * math.log(rate)
            + (trials - count) * math.log1p(-rate)
        )

    counts = sequence(greatest(failures - ceil(10 * sqrt(failures)), lit(0)), failures)
    tail = aggregate(counts, lit(0.0), lambda total, count: total + pmf(count))
    return when(failures < trials * rate, tail).otherwise(1.0)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a beta variable exceeds with probability ``confidence``, which must be in [0.8, 1).

    Uses Newton's method on the log-odds scale, where the log CDF is concave. The CDF is evaluated as a continued
    fraction (Abramowitz and Stegun, 26.5.8). This converges poorly for ``beta`` below 0.5, so smaller values are
    clamped to 0.5, which underestimates the bound.
    """
    if not 0.8 <= confidence < 1:
        raise ValueError("The confidence must be at least 0.8, and below 1")
    beta = greatest(beta, lit(0.5))

    def continued_fraction(x: Column) -> Column:
        def apply_term(acc: Column, term: Column) -> Column:
            m = floor(term / 2)
            numerator = when(term % 2 == 0, m * (beta - m)).otherwise(
                -(alpha + m) * (alpha + beta + m)
            )
            return 1 + numerator * x / ((alpha + (term - 1)) * (alpha + term) * acc)

        return aggregate(
            sequence(lit(_CONTINUED_FRACTION_TERMS), lit(1)), lit(1.0), apply_term
        )

    def newton_step(log_odds: Column, log_target: Column) -> Column:
        log_density = alpha * log_odds - (alpha + beta) * log1p(exp(log_odds))
        slope = alpha * let(1 / (1 + exp(-log_odds)), continued_fraction)
        return let(
            slope,
            lambda slope: log_odds - (log_density - log(slope) - log_target) / slope,
        )

    log_target = (
        math.log1p(-confidence)
        + _log_gamma(alpha)
        + _log_gamma(beta)
        - _log_gamma(alpha + beta)
    )
    initial_guess = log(alpha / beta) - NormalDist().inv_cdf(confidence) * sqrt(
        1 / alpha + 1 / beta
    )
    return 1 / (
        1
        + exp(
            -aggregate(
                array_repeat(log_target, _NEWTON_STEPS), initial_guess, newton_step
            )
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``value + 12``, where it is accurate to ten decimal places."""
    x = value + 12.0
    series = (
        (x - 0.5) * log(x)
        - x
        + math.log(2 * math.pi) / 2
        + (1 / 12 - (1 / 360 - 1 / 1260 / x**2) / x**2) / x
    )
    rising_factorial = aggregate(
        sequence(lit(0), lit(11)), lit(1.0), lambda product, i: product * (value + i)
    )
    return series - log(rising_factorial)
