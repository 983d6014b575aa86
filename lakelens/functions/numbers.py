"""Numeric expressions for ratios and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    try_divide,
    when,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def percent(value: Column, total: Column) -> Column:
    """Return `value` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(value * 100.0, total)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round the exact ratio of two integers to two decimals, ties away from zero. The denominator must be positive.

    Floating-point division would round a tie such as 1.005 the wrong way. Decimal division is slow, so it
    is only used for values that would overflow a long.
    """
    abs_num = F.abs(numerator.cast("decimal(24,0)"))
    denom = denominator.cast("decimal(20,0)")
    long_result = integer_divide(
        abs_num.cast("long") * 200 + denominator, denominator.cast("long") * 2
    )
    dividend = abs_num * 200 + denom
    divisor = denom * 2
    decimal_result = (dividend - dividend % divisor) / divisor
    fits_long = greatest(abs_num, denom) < 2**55
    hundredths = when(fits_long, long_result.cast("double")).otherwise(
        decimal_result.cast("double")
    )
    return when(numerator < 0, 0 - hundredths).otherwise(hundredths) / 100


def band(
    value: Column, thresholds: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the highest threshold that `value` meets, or `default` if it meets none or is null."""
    cases = [
        when(value >= threshold, label)
        for threshold, label in sorted(thresholds, reverse=True)
    ]
    return coalesce(*cases, lit(default))
