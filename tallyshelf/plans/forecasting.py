"""Demand queries: time series, forecasts, forecast evaluation and reorder planning."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.jobs import forecast as forecast_runs
from tallyshelf.operators import (
    demand,
    evaluation,
    forecast,
    planning,
    pricing,
    smoothing,
)
from tallyshelf.operators.demand import DemandSeries
from tallyshelf.plans.context import (
    AS_OF,
    resolve_output_path,
    load_recent_store,
    load_recent_demand,
)
from tallyshelf.store import Store


def forecast_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the nightly forecast and return its detail rows."""
    return forecast_runs.run(
        spark, data_dir, resolve_output_path(spark, output_dir), as_of
    )["detail"]


def forecast_sink(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the nightly forecast and read back its pivot table."""
    return forecast_runs.run(
        spark, data_dir, resolve_output_path(spark, output_dir), as_of
    )["pivot"]


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 6, 23),
    last_date: date = date(2025, 6, 29),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill and return the nightly forecasts for a date range."""
    output_dir = resolve_output_path(spark, output_dir)
    output = forecast_runs.backfill(spark, data_dir, output_dir, first_date, last_date)
    return output["detail"].drop("product_name", "sku")


def sold_products(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the products eligible for forecasting: those with a recent sale."""
    return demand.get_sold_products(load_recent_store(spark, data_dir, as_of))


def date_spine(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per day from the first to the last sale in the lookback window."""
    return demand.build_date_spine(load_recent_store(spark, data_dir, as_of).lines())


def demand_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the cross join of recently sold products and the days of the shared calendar."""
    store = load_recent_store(spark, data_dir, as_of)
    return demand.build_demand_grid(store, DemandSeries.of(store))


def daily_demand(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return gap-filled daily demand for each recently sold product."""
    store = load_recent_store(spark, data_dir, as_of)
    return demand.build_daily_demand(store, DemandSeries.of(store))


def demand_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the model input for each product: name, SKU and units by zero-based day index."""
    return daily_demand(spark, data_dir, as_of).drop("sale_date")


def rolling_moving_average(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the seven-day moving average of demand for each product and day."""
    return demand.compute_rolling_average(load_recent_demand(spark, data_dir, as_of))


def moving_average_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each product's mean demand over the last seven days of the calendar."""
    return forecast.compute_moving_average(load_recent_demand(spark, data_dir, as_of))


def linear_trend_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Project each product's least-squares trend over the next seven days."""
    forecast_df = forecast.forecast_reorders(
        load_recent_demand(spark, data_dir, as_of), as_of.date()
    )
    return forecast_df.select("product_id", "forecast_date", "lr_forecast_units")


def reorder_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return seven-day moving average, trend and reorder forecasts without writing them."""
    store = load_recent_store(spark, data_dir, as_of)
    return forecast.forecast_with_product_details(
        store, DemandSeries.of(store), as_of.date()
    )


def forecast_pivot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Pivot the reorder recommendations to one row per product and one column per date."""
    return forecast.pivot_forecast(
        reorder_forecast(spark, data_dir, as_of), as_of.date()
    )


def linear_trend_fit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each product's linear trend and its goodness of fit."""
    return forecast.fit_linear_trend(load_recent_demand(spark, data_dir, as_of))


def robust_trend_fit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit trend lines that are robust to single-day spikes."""
    return smoothing.fit_robust_trend(load_recent_demand(spark, data_dir, as_of))


def forecast_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute 95% prediction intervals for each product's trend forecast."""
    return forecast.compute_prediction_intervals(
        load_recent_demand(spark, data_dir, as_of), as_of.date()
    )


def weekday_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the next seven days using each product's day-of-week seasonality."""
    return forecast.forecast_by_weekday(
        load_recent_demand(spark, data_dir, as_of), as_of.date()
    )


def smoothed_trend_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the next seven days from a smoothed level and trend (Holt's method)."""
    return smoothing.forecast_holt(
        load_recent_demand(spark, data_dir, as_of), as_of.date()
    )


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast a daily demand rate for slow-moving products using Croston's method."""
    return smoothing.forecast_croston(load_recent_demand(spark, data_dir, as_of))


def outlier_free_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare reorder recommendations with and without the lines flagged as quantity outliers."""
    return forecast.forecast_without_outliers(
        load_recent_store(spark, data_dir, as_of), as_of.date()
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, weeks: int = 4
) -> DataFrame:
    """Backtest the moving average, trend and reorder forecasts on each of the last `weeks` weeks."""
    origins = [
        as_of.date() - timedelta(weeks=weeks_ago) for weeks_ago in range(1, weeks + 1)
    ]
    return evaluation.run_backtest(Store.read(spark, data_dir), origins)


def moving_average_window_choice(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Select each product's best moving-average window by one-day-ahead forecast error."""
    return evaluation.select_best_window(load_recent_demand(spark, data_dir, as_of))


def reorder_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each product's order quantity for the next week and its projected stockout date."""
    store = load_recent_store(spark, data_dir, as_of)
    return planning.build_reorder_plan(store, DemandSeries.of(store), as_of.date())


def reorder_points(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each product's reorder point alongside the fixed low-stock threshold."""
    store = load_recent_store(spark, data_dir, as_of)
    return planning.compute_reorder_points(store, DemandSeries.of(store))


def dead_stock(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return in-stock products with no recent sales, along with their inventory value."""
    return planning.find_dead_stock(Store.read(spark, data_dir), as_of)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's weekly demand."""
    return pricing.estimate_elasticity(Store.read(spark, data_dir))
