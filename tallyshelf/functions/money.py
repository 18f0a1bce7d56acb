"""Fixed-point money in ticks: ten-thousandths of a currency unit, stored as 64-bit integers.

Tick sums are exact like decimal sums, but use primitive types in generated code, which is several
times faster. They can represent up to 922 trillion currency units. Tick columns have the suffix
`_ticks` and are converted back to amounts as the final step of a query.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, rint, try_divide, when

from tallyshelf.functions.exact import divide_half_even

TICKS_PER_UNIT = 10_000
TICKS_PER_CENT = 100


def to_ticks(amount: Column) -> Column:
    """Convert an amount to ticks, rounding to four decimal places.

    Only amounts with more decimal places need the slow decimal cast to round correctly.
    """
    scaled = amount * TICKS_PER_UNIT
    rounded = rint(scaled)
    return when(F.abs(scaled - rounded) < 0.25, rounded.cast("long")).otherwise(
        (amount.cast("decimal(19,4)") * TICKS_PER_UNIT).cast("long")
    )


def to_amount(ticks: Column | str) -> Column:
    """Convert ticks to an unrounded amount."""
    return try_divide(ticks, lit(float(TICKS_PER_UNIT)))


def to_rounded_amount(ticks: Column | str) -> Column:
    """Convert ticks to an amount rounded half-even to cents."""
    return to_amount(bround(ticks, -2))


def average_order_value(revenue_ticks: Column, order_count: Column) -> Column:
    """Return revenue per order, rounding to cents before and after the division, or 0 if there are no orders."""
    cents = divide_half_even(bround(revenue_ticks, -2), order_count * TICKS_PER_CENT)
    return when(order_count > 0, to_amount(cents * TICKS_PER_CENT)).otherwise(0.0)
