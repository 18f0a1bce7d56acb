"""Baselines and z-scores for integer values (quantities, or money in ticks).

A baseline is built from exact moments: the number of `observations`, their `total` and their sum of
squares. Moments can be added and subtracted, so they support map-side aggregation and rolling updates
without numerical drift. `with_baseline` derives `mean` and `deviation` from them, and the scoring
expressions require all of these columns in the DataFrame they are applied to.

Squares overflow 64 bits, and wide decimals are slow. Each value is therefore split into a high and a
low part, and their three products are summed separately. This supports 90 values of 10^16 each.
Decimals are used only for the rare rows where double precision is insufficient.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    when,
)

from tallyshelf.functions.columns import with_columns_no_pushdown
from tallyshelf.functions.exact import (
    LARGEST_EXACT_DOUBLE,
    divide_truncating,
    to_wide_decimal,
    wide_decimal_literal,
)

MOMENTS = ("observations", "total", "high_squares", "cross_products", "low_squares")

_SPLIT_BASE = 2**25

# A difference of doubles is accurate to twelve digits if it is at least this fraction of its operands.
_CANCELLATION_THRESHOLD = 1e-3
# Comparisons use doubles unless both sides are equal within this relative tolerance.
_TIE_TOLERANCE = 1e-10


def moment_terms(value: Column, times: Column | int = 1) -> dict[str, Column]:
    """Return a row's contribution to each moment, where the row represents `times` occurrences of the value."""
    times = lit(times).cast("long")
    high = divide_truncating(value, _SPLIT_BASE)
    low = value % _SPLIT_BASE
    terms = (
        times,
        times * value,
        times * high * high,
        times * high * low,
        times * low * low,
    )
    return dict(zip(MOMENTS, terms))


def aggregate_moments(value: Column, times: Column | int = 1) -> list[Column]:
    """Return aggregate expressions that compute the moments of a value."""
    return [
        F.sum(term).alias(name) for name, term in moment_terms(value, times).items()
    ]


def merge_moments() -> list[Column]:
    """Return aggregate expressions that sum precomputed moments."""
    return [F.sum(name).alias(name) for name in MOMENTS]


def with_baseline(df: DataFrame) -> DataFrame:
    """Add `mean` and `deviation`, the sample standard deviation (null for one observation, 0 if all are equal)."""
    count, total, high, cross, low = (col(name).cast("double") for name in MOMENTS)
    scaled_squares = count * ((high * _SPLIT_BASE + 2 * cross) * _SPLIT_BASE + low)
    approx_numerator = scaled_squares - total * total
    is_precise = (scaled_squares < LARGEST_EXACT_DOUBLE) | (
        approx_numerator > _CANCELLATION_THRESHOLD * scaled_squares
    )
    variance_numerator = when(is_precise, approx_numerator).otherwise(
        _exact_variance_numerator().cast("double")
    )
    return with_columns_no_pushdown(
        df,
        mean=try_divide(total, count),
        deviation=sqrt(try_divide(variance_numerator, count * (count - 1))),
    )


def z_score(value: Column) -> Column:
    """Return the number of standard deviations above the mean, or null if the baseline has no variance."""
    return try_divide(value - col("mean"), col("deviation"))


def z_score_exceeds(value: Column, threshold: float, two_sided: bool = False) -> Column:
    """Check whether the exact z-score, or its absolute value if `two_sided`, is strictly above the threshold.

    Small quantities often score exactly 2 or 3 and must not be flagged because of floating-point error.
    Near ties are resolved with exact integer arithmetic, as long as the terms fit in 38 digits.
    """
    if threshold < 0:
        raise ValueError(f"the z threshold must not be negative, but is {threshold}")
    mean = col("mean")
    deviation = col("deviation")
    count = col("observations")
    diff = value - mean
    scaled_diff = to_wide_decimal(value) * count - col("total")
    if two_sided:
        diff = F.abs(diff)
        scaled_diff = F.abs(scaled_diff)
    excess = diff - float(threshold) * deviation
    is_conclusive = F.abs(excess) > _TIE_TOLERANCE * (F.abs(diff) + F.abs(mean))

    numerator, denominator = (Fraction(str(threshold)) ** 2).as_integer_ratio()
    score_side = reduce(
        try_multiply,
        [scaled_diff, F.abs(scaled_diff), count - 1, wide_decimal_literal(denominator)],
    )
    threshold_side = reduce(
        try_multiply,
        [_exact_variance_numerator(), count, wide_decimal_literal(numerator)],
    )
    exact_result = when(~is_conclusive, score_side > threshold_side)
    return when(deviation > 0, coalesce(exact_result, excess > 0)).otherwise(False)


def _exact_variance_numerator() -> Column:
    """Return n(n - 1) times the sample variance, which is always an integer."""
    count, total, high, cross, low = map(col, MOMENTS)
    return (
        (to_wide_decimal(high) * _SPLIT_BASE + cross + cross) * _SPLIT_BASE + low
    ) * count - to_wide_decimal(total) * total
