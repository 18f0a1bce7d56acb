"""Backtest forecast accuracy against historical demand."""

from collections.abc import Sequence
from datetime import date
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyshelf.defaults import HORIZON_DAYS, LOOKBACK_DAYS
from tallyshelf.functions.trend import TrendSeries
from tallyshelf.operators.demand import DemandSeries, daily_units
from tallyshelf.periods import DAY, Period
from tallyshelf.store import Store

CANDIDATE_WINDOWS = (3, 7, 14, 28)


def run_backtest(
    store: Store,
    origins: Sequence[date],
    history_days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute the mean absolute error and bias of the average, trend and reorder models per product.

    At each forecast origin, every product sold in the preceding `history_days` full days is forecast for
    `horizon` days, starting on the origin date.
    """
    backtest_period = Period.days(
        min(origins) - history_days * DAY, max(origins) + (horizon - 1) * DAY
    )
    series = TrendSeries(lit(history_days))
    day_index = col("day_index")
    units = col("units_sold")
    is_history = day_index < history_days
    actuals = [
        F.sum(when(day_index == history_days + offset, units).otherwise(0))
        for offset in range(horizon)
    ]
    forecast_points = (
        daily_units(store.during(backtest_period))
        .withColumn("origin", explode(lit(list(origins))))
        .withColumn("day_index", datediff("sale_date", "origin") + history_days)
        .where(day_index.between(0, history_days + horizon - 1))
        .groupBy("product_id", "origin")
        .agg(
            series.summed(day_index, when(is_history, units).otherwise(0)),
            bool_or(is_history).alias("has_history"),
            array(actuals).alias("actuals"),
        )
        .where("has_history")
        .select(
            "product_id", series.name, posexplode("actuals").alias("ahead", "actual")
        )
        .withColumn("trend", series.trend_hundredths(col("ahead") + 1) / 100)
    )
    forecasts = {
        "average": series.average,
        "trend": col("trend"),
        "reorder": greatest(series.average, "trend"),
    }
    metrics = [
        struct(
            lit(model).alias("model"),
            count("*").cast("int").alias("points"),
            F.round(avg(F.abs(forecast - col("actual"))), 6).alias("mean_abs_error"),
            F.round(avg(forecast - col("actual")), 6).alias("bias"),
        )
        for model, forecast in forecasts.items()
    ]
    metrics_df = forecast_points.groupBy("product_id").agg(
        array(metrics).alias("scores")
    )
    return metrics_df.select("product_id", inline("scores"))


def select_best_window(
    demand: DemandSeries, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Score moving-average windows by one-day-ahead forecast error and flag the best for each product.

    All windows are scored on the days for which the longest window has full history. Errors are summed
    as integers over a common denominator, so ties are exact and resolve to the shorter window.
    """
    max_window = max(windows)
    common_denominator = lcm(*windows)
    num_days = demand.calendar.length
    day_index = col("day_index")
    units = col("units_sold")
    product_window = Window.partitionBy("product_id").orderBy("day_index")
    prior_units = col("earlier_units")

    def scaled_abs_error(window: int) -> Column:
        window_sum = prior_units - lag(prior_units, window).over(product_window)
        return F.abs(window_sum - window * units) * (common_denominator // window)

    def score_window(window: int) -> Column:
        latest_window_sum = F.sum(when(day_index >= num_days - window, units))
        return struct(
            F.sum(when(day_index >= max_window, col(f"error_{window}"))).alias("error"),
            lit(window).alias("window_days"),
            (latest_window_sum / window).alias("next_forecast"),
        )

    cumulative_window = product_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        demand.by_day(demand.vectors().where(lit(num_days > max_window)))
        .withColumn("earlier_units", F.sum(units).over(cumulative_window) - units)
        .withColumns(
            {f"error_{window}": scaled_abs_error(window) for window in windows}
        )
        .groupBy("product_id")
        .agg(
            sort_array(array([score_window(window) for window in windows])).alias(
                "scores"
            )
        )
        .select("product_id", posexplode_outer("scores").alias("place", "score"))
        .select(
            "product_id",
            "score.window_days",
            try_divide(
                "score.error", lit(common_denominator * (num_days - max_window))
            ).alias("mean_abs_error"),
            (col("place") == 0).alias("is_best"),
            "score.next_forecast",
        )
    )
