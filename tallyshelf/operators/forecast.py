"""The nightly forecast: a moving average, a linear trend, and the larger as reorder advice."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyshelf.defaults import AVERAGE_DAYS, HORIZON_DAYS, Z_THRESHOLD
from tallyshelf.functions.trend import TrendSeries
from tallyshelf.functions.zscore import z_score_exceeds
from tallyshelf.operators.anomalies import (
    compute_quantity_baselines,
    build_sales_profile,
)
from tallyshelf.operators.demand import DemandSeries, get_sales_calendar
from tallyshelf.periods import DAY, Calendar
from tallyshelf.sinks.staging import stage
from tallyshelf.store import PRODUCT_COLUMNS, Store

FORECAST_MEASURES = ("sma_forecast_units", "lr_forecast_units", "recommended_reorder")

# Standard normal quantile that leaves 2.5% on either side.
NORMAL_95_TWO_SIDED = 1.96


def validate_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1 day, not {horizon}")


def get_forecast_calendar(run_date: date, horizon: int) -> Calendar:
    """The days to forecast. They follow the run date, wherever the sales history ends."""
    validate_horizon(horizon)
    return Calendar(run_date + DAY, horizon)


def with_forecast_steps(products: DataFrame, days: Calendar) -> DataFrame:
    """Repeat each row for every `forecast_date`, whose `step` counts from 1."""
    step = explode(sequence(lit(1), lit(days.length)))
    return products.withColumn("step", step).withColumn(
        "forecast_date", days.day_at(col("step") - 1)
    )


def measures(series: TrendSeries) -> list[Column]:
    """The three forecast measures of rows that have the sums of a series and a `step`."""
    step = col("step")
    values = (
        series.rounded_average,
        series.trend_hundredths(step) / 100,
        series.reorder(step),
    )
    return [value.alias(name) for name, value in zip(FORECAST_MEASURES, values)]


def compute_moving_average(
    demand: DemandSeries, window: int = AVERAGE_DAYS
) -> DataFrame:
    """Each product's unrounded mean over the last `window` days."""
    series = demand.series(window)
    return demand.summed(series).select(
        "product_id", series.average.alias("moving_average")
    )


def forecast_reorders(
    demand: DemandSeries, run_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Both forecasts and the reorder advice, per product and forecast date."""
    series = demand.series()
    steps = with_forecast_steps(
        demand.summed(series), get_forecast_calendar(run_date, horizon)
    )
    return steps.select("product_id", "forecast_date", *measures(series))


def forecast_with_product_details(
    store: Store, demand: DemandSeries, run_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """The reorder forecast with each product's name and sku."""
    series = demand.series()
    steps = with_forecast_steps(
        store.named(demand.summed(series)), get_forecast_calendar(run_date, horizon)
    )
    return steps.select(*PRODUCT_COLUMNS, "forecast_date", *measures(series))


def pivot_forecast(
    forecast: DataFrame, run_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """The reorder advice of a named forecast, with a row per product and a column per date."""
    dates = get_forecast_calendar(run_date, horizon).days
    # Spelled out, this takes one shuffle where `pivot` takes two.
    advice = [
        avg(when(col("forecast_date") == day, col("recommended_reorder")))
        for day in dates
    ]
    return (
        forecast.groupBy(*PRODUCT_COLUMNS)
        .agg(*advice)
        .toDF(*PRODUCT_COLUMNS, *map(str, dates))
    )


def fit_linear_trend(demand: DemandSeries) -> DataFrame:
    """Each product's least-squares line and the share of the variance that it explains."""
    series = demand.series()
    return _aggregate_series_stats(demand, series).select(
        "product_id",
        series.length.alias("day_count"),
        series.total.alias("total_units"),
        F.round(series.slope, 6).alias("slope"),
        F.round(series.intercept, 6).alias("intercept"),
        F.round(try_divide(series.explained_squares, "variation"), 6).alias(
            "r_squared"
        ),
    )


def compute_prediction_intervals(
    demand: DemandSeries, run_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """A 95% range around the trend. It takes three days of history to estimate one."""
    series, step = demand.series(), col("step")
    fits = _aggregate_series_stats(demand, series).where(series.length >= 3)
    days = float(max(demand.calendar.length, 3))
    from_centre = (days - 1) / 2 + step
    widening = 1 + 1 / days + 12 * from_centre**2 / (days * (days**2 - 1))
    variance = greatest(col("variation") - series.explained_squares, lit(0.0)) / (
        days - 2
    )
    trend = col("trend")
    margin = NORMAL_95_TWO_SIDED * sqrt(col("variance") * widening)
    return (
        with_forecast_steps(
            fits.withColumn("variance", variance),
            get_forecast_calendar(run_date, horizon),
        )
        .withColumn("trend", series.trend(step))
        .select(
            "product_id",
            "forecast_date",
            F.round(trend, 6).alias("trend_units"),
            F.round(margin, 6).alias("margin"),
            F.round(greatest(trend - margin, lit(0.0)), 6).alias("lower_units"),
            F.round(greatest(trend + margin, lit(0.0)), 6).alias("upper_units"),
        )
    )


def forecast_by_weekday(
    demand: DemandSeries, run_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """The moving average, scaled by how each forecast date's weekday usually sells."""
    series = demand.series()
    calendar = demand.calendar
    # Days a whole number of weeks apart share a weekday, so day_index mod 7 stands for it.
    weekday_units = array(
        [
            F.sum(when(col("day_index") % 7 == phase, col("units_sold")).otherwise(0))
            for phase in range(7)
        ]
    )
    weekday_days = lit([len(range(phase, calendar.length, 7)) for phase in range(7)])
    phase = pmod(calendar.index_of(col("forecast_date")), 7)
    index = when(
        (weekday_days[phase] > 0) & (series.total > 0),
        (col("weekday_units")[phase] / weekday_days[phase])
        / (series.total / series.length),
    ).otherwise(1.0)
    products = demand.summed(series, weekday_units.alias("weekday_units"))
    return with_forecast_steps(
        products, get_forecast_calendar(run_date, horizon)
    ).select(
        "product_id",
        "forecast_date",
        index.alias("weekday_index"),
        greatest(index * series.average, lit(0.0)).alias("forecast_units"),
    )


def forecast_without_outliers(
    store: Store,
    run_date: date,
    horizon: int = HORIZON_DAYS,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """The reorder advice with and without the outsized lines, both on the calendar of all lines."""
    profile = stage(build_sales_profile(store).drop("revenue_ticks"))
    outsized = z_score_exceeds(col("quantity"), z_threshold)
    units = col("quantity") * col("lines")
    calendar = get_sales_calendar(profile)
    day_index = calendar.index_of(col("sale_date"))
    whole = TrendSeries(lit(calendar.length), name="whole")
    cleaned = TrendSeries(lit(calendar.length), name="cleaned")
    products = (
        profile.join(compute_quantity_baselines(profile), "product_id")
        .withColumn("removed", when(outsized, col("lines")).otherwise(0))
        .groupBy("product_id")
        .agg(
            whole.summed(day_index, units),
            cleaned.summed(day_index, units - col("quantity") * col("removed")),
            F.sum("removed").alias("removed_lines"),
            F.sum(col("quantity") * col("removed")).alias("removed_units"),
        )
    )
    return with_forecast_steps(
        products, get_forecast_calendar(run_date, horizon)
    ).select(
        "product_id",
        "forecast_date",
        whole.reorder(col("step")).alias("recommended_reorder"),
        cleaned.reorder(col("step")).alias("cleaned_reorder"),
        "removed_lines",
        "removed_units",
    )


def _aggregate_series_stats(demand: DemandSeries, series: TrendSeries) -> DataFrame:
    """The sums of each product's series, and its `variation`: Σ(y - mean)²."""
    variation = zeroifnull(col("deviation") ** 2) * (series.length - 1)
    return demand.with_levels(series).withColumn("variation", variation)
