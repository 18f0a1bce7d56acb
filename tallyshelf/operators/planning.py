"""Inventory planning from demand and catalog stock: reorder quantities, reorder points and dead stock."""

from datetime import date, datetime
from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, max_by, when

from tallyshelf.defaults import HORIZON_DAYS, LOOKBACK_DAYS, LOW_STOCK_THRESHOLD
from tallyshelf.functions.exact import divide_truncating
from tallyshelf.functions.money import to_amount, to_ticks
from tallyshelf.operators.demand import DemandSeries
from tallyshelf.operators.forecast import get_forecast_calendar, with_forecast_steps
from tallyshelf.periods import Period
from tallyshelf.store import PRODUCT_COLUMNS, Store

# Standard normal quantile for a 95% service level (the probability of no stockout during the lead time).
SERVICE_LEVEL_Z_SCORE = 1.645


def build_reorder_plan(
    store: Store, demand: DemandSeries, run_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the units to order for the horizon and the stockout date. Both are null if stock is unknown.

    Demand uses fixed-point arithmetic, scaled so that both the average and the trend are integers.
    Otherwise, a rounding error that put demand just above the stock would order one unit too many.
    """
    series = demand.series()
    scale_factor = 100 * series.recent_days.cast("long")
    scaled_daily_demand = greatest(
        100 * series.recent_total,
        series.recent_days * series.trend_hundredths(col("step")),
    )
    stock = col("stock_quantity")
    scaled_stock = when(stock < 0, 0).otherwise(stock) * scale_factor
    scaled_shortfall = col("horizon_parts") - scaled_stock
    running_window = Window.partitionBy("product_id").orderBy("step")

    products_df = demand.summed(series).join(store.products, "product_id")
    return (
        with_forecast_steps(products_df, get_forecast_calendar(run_date, horizon))
        .withColumn("parts_so_far", F.sum(scaled_daily_demand).over(running_window))
        .groupBy("product_id", "stock_quantity")
        .agg(
            max_by("parts_so_far", "step").alias("horizon_parts"),
            F.min(when(col("parts_so_far") > scaled_stock, col("forecast_date"))).alias(
                "stockout_date"
            ),
        )
        .select(
            "product_id",
            "stock_quantity",
            (col("horizon_parts") / scale_factor).alias("week_demand"),
            when(scaled_shortfall <= 0, 0)
            .otherwise(
                divide_truncating(scaled_shortfall + scale_factor - 1, scale_factor)
            )
            .alias("order_units"),
            "stockout_date",
        )
    )


def compute_reorder_points(
    store: Store,
    demand: DemandSeries,
    lead_days: int = 7,
    flat_threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Compute each product's reorder point as lead time demand plus safety stock."""
    demand_stats_df = demand.with_levels(demand.series())
    stddev = coalesce("deviation", lit(0.0))
    safety_stock = SERVICE_LEVEL_Z_SCORE * stddev * sqrt(lead_days)
    lead_time_demand = lead_days * col("total") / col("observations")
    reorder_point = greatest(lead_time_demand + safety_stock, lit(0.0))
    return demand_stats_df.join(store.products, "product_id").select(
        "product_id",
        col("mean").alias("mean_units"),
        stddev.alias("std_units"),
        safety_stock.alias("safety_stock"),
        reorder_point.alias("reorder_point"),
        (col("stock_quantity") < reorder_point).alias("below_reorder_point"),
        (col("stock_quantity") < flat_threshold).alias("below_flat_threshold"),
    )


def find_dead_stock(
    store: Store, as_of: datetime, idle_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return in-stock products with no sales in the last `idle_days` days, along with their stock value."""
    last_sales_df = store.per_product([], F.max("order_date").alias("last_sale"))
    has_recent_sale = Period.lookback(as_of, idle_days).contains(col("last_sale"))
    last_sale_date = col("last_sale").cast("date")
    return (
        store.products.where(col("stock_quantity") > 0)
        .join(last_sales_df, "product_id", "left")
        .where(col("last_sale").isNull() | ~has_recent_sale)
        .select(
            *PRODUCT_COLUMNS,
            "stock_quantity",
            to_amount(col("stock_quantity") * to_ticks(col("price"))).alias(
                "stock_value"
            ),
            last_sale_date.alias("last_sale_date"),
            datediff(lit(as_of.date()), last_sale_date).alias("idle_days"),
        )
    )
