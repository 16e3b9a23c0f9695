"""Means, standard deviations and rounding computed from exact integer sums.

Floating-point sums depend on task completion order, and a mean such as 1.005 has no exact binary
representation. Using integers keeps rounding deterministic across runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, nullifzero, signum, sqrt, when

_WIDE_DECIMAL = "decimal(38,0)"


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to the nearest integer, with ties away from zero.

    Returns null when the divisor is zero.
    """
    abs_divisor = F.abs(nullifzero(divisor))
    magnitude = call_function("div", F.abs(dividend) * 2 + abs_divisor, abs_divisor * 2)
    return magnitude * (signum(dividend) * signum(divisor)).cast("bigint")


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to two decimal places, with ties away from zero."""
    return divide_and_round(dividend * 100, divisor) / 100


def square(value: Column) -> Column:
    """Square an integer, using a decimal type wide enough to sum without overflow."""
    return value.cast(_WIDE_DECIMAL) * value


def scaled_squared_deviations(
    count: Column, total: Column, sum_squares: Column
) -> Column:
    """Return `count` times the sum of squared deviations, without cancellation error."""
    return (sum_squares.cast(_WIDE_DECIMAL) * count - square(total)).cast("double")


def sample_stddev(
    count: Column, total: Column, sum_squares: Column, scale: int = 1
) -> Column:
    """Return `scale` times the sample standard deviation, or null for fewer than two values."""
    denominator = count.cast("double") * (count - 1)
    return when(
        count > 1,
        sqrt(
            scaled_squared_deviations(count, total, sum_squares)
            * scale**2
            / denominator
        ),
    )


def rounded_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return the sample standard deviation, rounded half up to two decimal places."""
    return floor(sample_stddev(count, total, sum_squares, scale=100) + 0.5) / 100
