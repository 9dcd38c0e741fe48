"""Ratios, conditional sums and reproducible random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Critical value of g_statistic at the 1% significance level.
G_CRITICAL_VALUE = 6.63


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to two decimals, or null if the denominator is 0."""
    return F.round(F.try_divide(numerator, denominator), 2)


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(count, F.lit(0))


def sum_if(condition: Column, count_col: str = "n") -> Column:
    """Sum a count column over the rows matching a condition, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col(count_col))))


def wilson_interval(
    successes: Column, failures: Column, z: float
) -> tuple[Column, Column]:
    """Return a proportion's lower and upper Wilson score bounds, exactly 0 or 1 at the extremes."""
    trials = successes + failures
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * failures + z * z / 4)
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z)),
        F.when(failures == 0, 1.0).otherwise((centre + margin) / (trials + z * z)),
    )


def g_statistic(successes: Column, trials: Column, rate: Column) -> Column:
    """Compute the binomial G-test (likelihood-ratio) statistic for an expected rate from 0 to 1."""

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    return 2 * (
        log_ratio_term(successes, trials * rate)
        + log_ratio_term(trials - successes, trials * (1 - rate))
    )


def may_be_significant(successes: Column, trials: Column, rate: Column) -> Column:
    """Prefilter counts for the G-test without computing logarithms.

    There are no false negatives, because G is at most twice the chi-squared statistic.
    """
    expected = trials * rate
    return F.abs(successes - expected) > F.sqrt(
        G_CRITICAL_VALUE / 2 * expected * (1 - rate)
    )


def hashed_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
