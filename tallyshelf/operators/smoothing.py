"""Per-product forecasts based on exponential smoothing and iteratively reweighted regression."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    size,
    struct,
)

from tallyshelf.defaults import HORIZON_DAYS
from tallyshelf.operators.demand import DemandSeries
from tallyshelf.operators.forecast import get_forecast_calendar, with_forecast_steps


def forecast_holt(
    demand: DemandSeries,
    run_date: date,
    horizon: int = HORIZON_DAYS,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Forecast with Holt's method, whose smoothed level and trend adapt quickly to recent demand."""

    def update_state(state: Column, units: Column) -> Column:
        level = level_weight * units + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return struct(level.alias("level"), trend.alias("trend"))

    units = col("units")
    initial_state = struct(
        units[0].cast("double").alias("level"), lit(0.0).alias("trend")
    )
    final_state = aggregate(F.slice(units, 2, size(units)), initial_state, update_state)
    states_df = demand.vectors().select("product_id", final_state.alias("state"))
    projected = col("state.level") + col("step") * col("state.trend")
    return with_forecast_steps(
        states_df, get_forecast_calendar(run_date, horizon)
    ).select(
        "product_id",
        "forecast_date",
        greatest(projected, lit(0.0)).alias("forecast_units"),
    )


def forecast_croston(demand: DemandSeries, weight: float = 0.1) -> DataFrame:
    """Forecast with Croston's method: smoothed demand size divided by the smoothed days between sales."""

    def smooth(smoothed: Column, observed: Column) -> Column:
        return coalesce(
            smoothed + weight * (observed - smoothed), observed.cast("double")
        )

    def update_state(state: Column, sale: Column) -> Column:
        return struct(
            smooth(state["size"], sale["units_sold"]).alias("size"),
            smooth(state["interval"], sale["day_index"] - state["day"]).alias(
                "interval"
            ),
            sale["day_index"].alias("day"),
        )

    null_double = lit(None).cast("double")
    initial_state = struct(
        null_double.alias("size"), null_double.alias("interval"), lit(-1).alias("day")
    )
    demand_days_df = DemandSeries(
        demand.daily.where(col("units_sold") > 0), demand.calendar
    ).sale_days()
    return demand_days_df.withColumn(
        "state", aggregate("sales", initial_state, update_state)
    ).select(
        "product_id",
        size("sales").alias("demand_days"),
        col("state.size").alias("demand_size"),
        col("state.interval").alias("demand_interval"),
        (col("state.size") / col("state.interval")).alias("daily_forecast"),
    )


def fit_robust_trend(demand: DemandSeries, num_iterations: int = 10) -> DataFrame:
    """Fit outlier-resistant trend lines using iteratively reweighted least squares with Huber weights.

    A day is downweighted when its absolute residual exceeds twice the mean absolute residual or
    1 unit, whichever is larger. All iterations for a batch of products are vectorized in one pass;
    in SQL, each iteration would need two more passes over every product-day.
    """
    num_days = demand.calendar.length

    # Nested functions are serialized by value, so executors do not need this package installed.
    @arrow_udf("plain_slope double, slope double, intercept double")
    def fit_huber(vectors: pa.Array) -> pa.Array:
        y = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), num_days)
        x = np.arange(num_days, dtype=float)

        def fit_weighted_line(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            normalized_weights = weights / weights.sum(axis=1, keepdims=True)
            mean_x = (normalized_weights * x).sum(axis=1)
            mean_y = (normalized_weights * y).sum(axis=1)
            centered_x = x - mean_x[:, None]
            weighted_centered_x = normalized_weights * centered_x
            slope = (weighted_centered_x * y).sum(axis=1) / (
                weighted_centered_x * centered_x
            ).sum(axis=1)
            return slope, mean_y - slope * mean_x

        slope, intercept = fit_weighted_line(np.ones_like(y))
        ols_slope = slope
        for _ in range(num_iterations):
            abs_residuals = np.abs(y - intercept[:, None] - slope[:, None] * x)
            threshold = np.maximum(2 * abs_residuals.mean(axis=1, keepdims=True), 1.0)
            slope, intercept = fit_weighted_line(
                threshold / np.maximum(abs_residuals, threshold)
            )
        return pa.StructArray.from_arrays(
            [ols_slope, slope, intercept], ["plain_slope", "slope", "intercept"]
        )

    fitted_df = (
        demand.vectors().where(lit(num_days >= 3)).withColumn("fit", fit_huber("units"))
    )
    return fitted_df.select(
        "product_id",
        *(
            F.round(col("fit")[name], 6).alias(name)
            for name in ("plain_slope", "slope", "intercept")
        ),
    )
