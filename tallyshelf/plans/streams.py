"""Queries that run a stream over all available input and return the resulting output."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.plans.context import AS_OF, FEED_START, resolve_output_path
from tallyshelf.streaming import anomalies, sales, stock


def order_feed_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated feed lines, each either accepted or quarantined with a reason."""
    return sales.FeedIngest(
        spark, data_dir, resolve_output_path(spark, output_dir)
    ).catch_up()


def daily_sales_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return units and revenue per product for each closed day, excluding late-arriving lines."""
    return sales.ClosedDaySales(
        spark, data_dir, resolve_output_path(spark, output_dir)
    ).catch_up()


def sales_report_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each day's live summary and top product, including late-arriving lines."""
    return sales.LiveSalesReport(
        spark, data_dir, resolve_output_path(spark, output_dir)
    ).catch_up()


def forecast_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    feed_start: date = FEED_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the seven-day forecast based on stored history and the live feed."""
    output_dir = resolve_output_path(spark, output_dir)
    return sales.LiveForecast(
        spark, data_dir, output_dir, as_of=as_of, feed_start=feed_start
    ).catch_up()


def high_quantity_stream(
    spark: SparkSession,
    data_dir: str,
    feed_start: date = FEED_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Return feed lines whose quantity is far above the product's baseline from before `feed_start`."""
    output_dir = resolve_output_path(spark, output_dir)
    return anomalies.HighQuantityStream(
        spark, data_dir, output_dir, feed_start=feed_start
    ).catch_up()


def sales_spike_stream(
    spark: SparkSession,
    data_dir: str,
    feed_start: date = FEED_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Return daily product revenue spikes in the feed, relative to the baseline from before `feed_start`."""
    output_dir = resolve_output_path(spark, output_dir)
    return anomalies.SalesSpikeStream(
        spark, data_dir, output_dir, feed_start=feed_start
    ).catch_up()


def low_stock_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each low-stock record in each poll response."""
    return stock.LowStockAlerts(
        spark, data_dir, resolve_output_path(spark, output_dir)
    ).catch_up()


def current_stock_upsert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest known stock level for each product."""
    return stock.CurrentStock(
        spark, data_dir, resolve_output_path(spark, output_dir)
    ).catch_up()


def low_stock_transitions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the polls at which a product entered or left the low-stock state."""
    return stock.StockTransitions(
        spark, data_dir, resolve_output_path(spark, output_dir)
    ).catch_up()


def stock_history_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's stock history as validity intervals (SCD Type 2) for point-in-time lookups."""
    return stock.StockHistory(
        spark, data_dir, resolve_output_path(spark, output_dir)
    ).catch_up()


def low_stock_sales_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return feed lines ordered within 30 minutes after a poll reported low stock for their product."""
    return stock.LowStockSales(
        spark, data_dir, resolve_output_path(spark, output_dir)
    ).catch_up()
