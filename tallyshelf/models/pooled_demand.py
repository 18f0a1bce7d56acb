"""A demand model pooled across all products, so that slow sellers benefit from other products' data.

The model is a linear regression on the cube root of daily units. On that scale demand is nearly
symmetric (Wilson and Hilferty), so the cubed prediction estimates median daily demand, which
minimizes absolute error and is robust to mistyped quantities. Store-wide outlier days, such as
closures or clearance sales, are excluded from training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    cbrt,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    try_divide,
    when,
    zeroifnull,
)

from tallyshelf.defaults import LOOKBACK_DAYS
from tallyshelf.periods import Calendar
from tallyshelf.sinks.staging import stage

FOLDER = "pooled_demand_model"

DAYS_PER_WEEK = 7
TRAINING_WEEKS = 6
PATTERN_WEEKS = 12

# A day is an outlier if store activity differs from the median for its weekday by more than this factor.
OUTLIER_DAY_FACTOR = 1.5


def get_training_calendar(cutoff: date) -> Calendar:
    """Return the days of demand history needed to train up to `cutoff`."""
    return Calendar.before(cutoff, LOOKBACK_DAYS + TRAINING_WEEKS * DAYS_PER_WEEK)


@dataclass(frozen=True)
class PooledDemandModel:
    """Predicts a week of daily units from rows of `product_id`, `sale_date` and `units_sold`."""

    regression: LinearRegressionModel

    @classmethod
    def train(cls, daily_sales: DataFrame, cutoff: date) -> PooledDemandModel:
        """Fit the model on the weeks that end before `cutoff`."""
        origins = [
            cutoff - timedelta(weeks=weeks) for weeks in range(1, TRAINING_WEEKS + 1)
        ]
        outlier_days = _find_outlier_days(daily_sales, get_training_calendar(cutoff))
        examples = (
            _explode_to_daily_examples(
                stage(_build_weekly_examples(daily_sales, origins, outlier_days))
            )
            .where(~col("forecast_date").isin(outlier_days))
            .select("features", _clipped_cbrt(col("actual_units")).alias("label"))
        )
        # Add two synthetic weeks of constant demand so that the regression is solvable for a store with no history.
        days_ahead = col("id") % DAYS_PER_WEEK
        level = floor(col("id") / DAYS_PER_WEEK).cast("double")
        prior = daily_sales.sparkSession.range(0, 2 * DAYS_PER_WEEK, 1, 1).select(
            _build_feature_vector(days_ahead, *[level] * 4), level
        )
        regression = LinearRegression(
            fitIntercept=False, regParam=1e-6, solver="normal"
        )
        return cls(regression.fit(prior.toDF(*examples.columns).union(examples)))

    @classmethod
    def load(cls, path: str) -> PooledDemandModel:
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.write().overwrite().save(path)

    def predict(self, daily_sales: DataFrame, origin: date) -> DataFrame:
        """Forecast the week starting at `origin`, alongside the moving-average baseline and any actual units."""
        outlier_days = _find_outlier_days(
            daily_sales, Calendar.before(origin, LOOKBACK_DAYS)
        )
        return self.regression.transform(
            _explode_to_daily_examples(
                _build_weekly_examples(daily_sales, [origin], outlier_days)
            )
        ).select(
            "product_id",
            "forecast_date",
            "actual_units",
            "baseline_units",
            F.round(greatest("prediction", lit(0.0)) ** 3, 4).alias("predicted_units"),
        )


def _find_outlier_days(daily_sales: DataFrame, calendar: Calendar) -> list[date]:
    period_sales = daily_sales.where(
        col("sale_date").between(calendar.first, calendar.last)
    )
    observed_activity = dict(
        period_sales.groupBy("sale_date")
        .agg(F.sum(_clipped_cbrt(col("units_sold"))))
        .collect()
    )
    first_sale_date = min(observed_activity, default=calendar.first)
    activity_by_day = {
        day: observed_activity.get(day, 0.0)
        for day in calendar.days
        if day >= first_sale_date
    }

    def is_in_normal_range(day: date) -> bool:
        weekday_median = median(
            level
            for other, level in activity_by_day.items()
            if other.weekday() == day.weekday()
        )
        return (
            weekday_median / OUTLIER_DAY_FACTOR
            <= activity_by_day[day]
            <= weekday_median * OUTLIER_DAY_FACTOR
        )

    return [day for day in activity_by_day if not is_in_normal_range(day)]


def _build_weekly_examples(
    daily_sales: DataFrame, origins: Sequence[date], outlier_days: list[date]
) -> DataFrame:
    """Return demand levels and the next week's actuals per origin and product sold in its lookback window."""
    offset = col("offset")
    units = col("units_sold")

    def sum_over(value: Column, offsets: range) -> Column:
        return F.sum(when(_in_range(offset, offsets), value).otherwise(0))

    def mean_level(offsets: range) -> Column:
        """Average the cube root of units over the non-outlier days at these offsets from the origin."""
        valid_day_counts = [
            len(offsets) - sum((day - origin).days in offsets for day in outlier_days)
            for origin in origins
        ]
        return zeroifnull(
            try_divide(
                sum_over(col("root"), offsets),
                lit(valid_day_counts)[col("origin_index")],
            )
        )

    pattern_start = -PATTERN_WEEKS * DAYS_PER_WEEK
    return (
        daily_sales.withColumn(
            "root",
            when(col("sale_date").isin(outlier_days), 0).otherwise(
                _clipped_cbrt(units)
            ),
        )
        .select("*", posexplode(lit(list(origins))).alias("origin_index", "origin"))
        .withColumn("offset", datediff("sale_date", "origin"))
        .where(offset.between(-LOOKBACK_DAYS, DAYS_PER_WEEK - 1))
        .groupBy("product_id", "origin_index", "origin")
        .agg(
            bool_or(offset < 0).alias("has_history"),
            mean_level(range(-DAYS_PER_WEEK, 0)).alias("week"),
            mean_level(range(-4 * DAYS_PER_WEEK, 0)).alias("month"),
            mean_level(range(pattern_start, 0)).alias("quarter"),
            array(
                [
                    mean_level(range(pattern_start + day, 0, DAYS_PER_WEEK))
                    for day in range(DAYS_PER_WEEK)
                ]
            ).alias("weekdays"),
            array(
                [sum_over(units, range(day, day + 1)) for day in range(DAYS_PER_WEEK)]
            ).alias("actuals"),
            (sum_over(units, range(-DAYS_PER_WEEK, 0)) / DAYS_PER_WEEK).alias(
                "baseline_units"
            ),
        )
        .where("has_history")
    )


def _explode_to_daily_examples(weekly_examples: DataFrame) -> DataFrame:
    days_ahead = col("ahead")
    levels = [col("week"), col("month"), col("quarter"), col("weekdays")[days_ahead]]
    return (
        weekly_examples.select(
            "*", posexplode_outer("actuals").alias("ahead", "actual_units")
        )
        .withColumn("forecast_date", date_add("origin", days_ahead))
        .withColumn("features", _build_feature_vector(days_ahead, *levels))
    )


def _build_feature_vector(
    days_ahead: Column, week: Column, month: Column, quarter: Column, weekday: Column
) -> Column:
    """Assemble the features, with one monthly-level term per day ahead to capture store-wide weekly seasonality."""
    interaction_terms = [
        when(days_ahead == day, month).otherwise(0.0) for day in range(DAYS_PER_WEEK)
    ]
    return array_to_vector(array(week, quarter, weekday, *interaction_terms))


def _in_range(value: Column, value_range: range) -> Column:
    in_bounds = value.between(value_range.start, value_range.stop - 1)
    return (
        in_bounds
        if value_range.step == 1
        else in_bounds & ((value - value_range.start) % value_range.step == 0)
    )


def _clipped_cbrt(units: Column) -> Column:
    return cbrt(greatest(units, lit(0)))
