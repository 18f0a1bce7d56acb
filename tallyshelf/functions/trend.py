"""Moving average and least-squares trend of a zero-filled series, computed from three sums.

Days without sales contribute nothing to the sums, so zero rows never need to be materialized. For a series y
on days x = 0..n-1, with tilt = 2*sum(x*y) - (n-1)*sum(y), the least-squares line at x = n-1+h is

    (sum(y)*(n^2-1) + 3*tilt*(n-1+2h)) / (n*(n^2-1))

For integer units, both the numerator and the denominator are integers, so the rounded forecast is exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyshelf.defaults import AVERAGE_DAYS
from tallyshelf.functions.exact import divide_half_even, to_wide_decimal


def validate_window(window: int) -> None:
    if window < 1:
        raise ValueError(f"the average needs a window of at least 1 day, not {window}")


@dataclass(frozen=True)
class TrendSeries:
    """Column expressions for a series of `length` days whose sums are stored in the struct column `name`."""

    length: Column
    window: int = AVERAGE_DAYS
    name: str = "sums"

    def __post_init__(self) -> None:
        validate_window(self.window)

    def summed(self, day_index: Column, units: Column) -> Column:
        """Return the aggregate expression that builds the struct column."""
        recent_units = when(day_index >= self.length - self.window, units).otherwise(0)
        return struct(
            F.sum(units).alias("total"),
            F.sum((2 * day_index.cast("long") - (self.length - 1)) * units).alias(
                "tilt"
            ),
            F.sum(recent_units).alias("recent"),
        ).alias(self.name)

    @property
    def total(self) -> Column:
        return col(f"{self.name}.total")

    @property
    def tilt(self) -> Column:
        return col(f"{self.name}.tilt")

    @property
    def recent_total(self) -> Column:
        return col(f"{self.name}.recent")

    @property
    def recent_days(self) -> Column:
        return least(self.length, lit(self.window))

    @property
    def average(self) -> Column:
        """Unrounded mean of the last `window` days, or of all days if there are fewer."""
        return self.recent_total / self.recent_days

    @property
    def rounded_average(self) -> Column:
        return rint(100 * self.recent_total / self.recent_days).cast("long") / 100

    @property
    def slope(self) -> Column:
        """Trend slope in units per day, or 0 for a single-day series."""
        num_days = self.length.cast("double")
        return zeroifnull(
            try_divide(6.0 * self.tilt, num_days * (num_days * num_days - 1))
        )

    @property
    def intercept(self) -> Column:
        return self.trend(1 - self.length)

    @property
    def explained_squares(self) -> Column:
        """Explained sum of squares: the part of sum((y - mean)^2) accounted for by the trend line."""
        return self.slope * self.tilt / 2

    def trend(self, days_ahead: Column) -> Column:
        """Evaluate the trend line `days_ahead` days after the last day. A single-day series gives a flat line."""
        fraction = self._fraction(days_ahead, lambda term: term.cast("double"))
        return coalesce(try_divide(*fraction), self.total)

    def trend_hundredths(self, days_ahead: Column) -> Column:
        """Return the trend in integer hundredths, clamped to a minimum of 0 except for a single-day series.

        Rounding uses doubles, falling back to exact decimal arithmetic when the value is close to a tie.
        """
        approx = 100 * self.trend(days_ahead)
        numerator, denominator = self._fraction(
            days_ahead, lambda term: to_wide_decimal(term, scale=4)
        )
        is_near_tie = F.abs(approx % 1 - 0.5) < 0.01
        rounded = when(
            is_near_tie, divide_half_even(100 * numerator, denominator)
        ).otherwise(greatest(rint(approx).cast("long"), lit(0)))
        return when(self.length > 1, rounded).otherwise(
            rint(100 * self.total).cast("long")
        )

    def reorder(self, days_ahead: Column) -> Column:
        """Return a conservative reorder quantity: the larger of the unrounded average and the rounded trend."""
        return greatest(self.average, self.trend_hundredths(days_ahead) / 100)

    def _fraction(
        self, days_ahead: Column, cast_fn: Callable[[Column], Column]
    ) -> tuple[Column, Column]:
        total_weight = self.length.cast("long") * self.length - 1
        tilt_weight = 3 * (self.length - 1 + 2 * days_ahead)
        return (
            cast_fn(self.total) * total_weight + cast_fn(self.tilt) * tilt_weight,
            cast_fn(self.length) * total_weight,
        )
