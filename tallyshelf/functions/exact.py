"""Exact arithmetic helpers that keep results independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

# Every integer below this limit is exactly representable as a double.
LARGEST_EXACT_DOUBLE = 2.0**53


def to_wide_decimal(value: Column, scale: int = 0) -> Column:
    """Cast to a 38-digit decimal, for multiplications that would overflow 64 bits."""
    return value.cast(f"decimal(38,{scale})")


def wide_decimal_literal(value: int) -> Column:
    """Return an integer as a decimal literal, or null if it exceeds 38 digits."""
    return lit(str(value)).try_cast("decimal(38,0)")


def divide_truncating(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", numerator, lit(denominator))


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient to the nearest integer, ties to even. The denominator must be positive."""
    shifted_numerator = 2 * F.abs(numerator) + denominator
    half_up = divide_truncating(shifted_numerator, 2 * denominator)
    is_odd_tie = shifted_numerator % (4 * denominator) == 2 * denominator
    return (half_up - is_odd_tie.cast("long")) * when(numerator < 0, -1).otherwise(1)
