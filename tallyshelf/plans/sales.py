"""Sales queries: the daily report, revenue rollups and approximate aggregates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyshelf.functions.money import to_amount
from tallyshelf.jobs import daily_sales, editions, sales_report
from tallyshelf.operators import anomalies, baskets, demand, sales, sketches
from tallyshelf.periods import Calendar
from tallyshelf.plans.context import (
    AS_OF,
    FEED_START,
    resolve_output_folder,
    resolve_output_path,
    load_recent_store,
)
from tallyshelf.sources.tables import ORDER_FEED
from tallyshelf.store import PRODUCT_COLUMNS, Store, read_catalog


def sales_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the previous day's report and return its top products joined with the daily summary."""
    output = sales_report.run(
        spark, data_dir, resolve_output_path(spark, output_dir), as_of
    )
    return output["top_products"].join(
        output["summary"].drop("line_count"), "report_date"
    )


def sales_report_sink(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the previous day's report and return its raw order lines, read back from the sink."""
    return sales_report.run(
        spark, data_dir, resolve_output_path(spark, output_dir), as_of
    )["raw_lines"]


def sales_report_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 1, 1),
    last_date: date = date(2025, 7, 1),
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the reports for a date range and return each day's summary and top product."""
    output_dir = resolve_output_path(spark, output_dir)
    output = sales_report.backfill(
        spark, data_dir, output_dir, first_date, last_date, as_of
    )
    return sales.with_top_product(output["summary"], output["top_products"]).select(
        "report_date",
        "line_count",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "top_product_id",
    )


def report_editions_job(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 6, 27),
    last_date: date = date(2025, 6, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish nightly reports from the feed, restating them for late data, and return each edition's metrics."""
    report_editions = editions.ReportEditions(
        resolve_output_folder(spark, output_dir) / editions.FOLDER
    )
    feed_df = ORDER_FEED.read(spark, data_dir, verify=True)
    catalog_df = read_catalog(spark, data_dir, verify=True)
    for day in Calendar.spanning(first_date, last_date).days:
        report_editions.issue(
            feed_df, catalog_df, datetime.combine(day, sales_report.RUN_TIME)
        )
    top_product_df = (
        report_editions.history("top_products")
        .where("rank = 1")
        .select("report_date", "edition", "product_id")
    )
    return (
        report_editions.history("summary")
        .join(top_product_df, ["report_date", "edition"])
        .select(
            "report_date",
            "edition",
            col("generated_at").alias("issued_at"),
            "is_current",
            "line_count",
            "total_orders",
            "total_revenue",
            col("product_id").alias("top_product_id"),
        )
    )


def sales_report_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ready-to-send report email for each sale date."""
    return sales.build_report_emails(
        sales.aggregate_daily_totals(Store.read(spark, data_dir))
    )


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue of all order lines, rounded to cents."""
    return sales.totals(Store.read(spark, data_dir).lines()).select("total_revenue")


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of orders with at least one line."""
    orders_df = Store.read(spark, data_dir).per_order(count("*"))
    return orders_df.agg(count("*").alias("total_orders"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value per sale date."""
    return sales.aggregate_daily_totals(Store.read(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per product."""
    return sales.aggregate_product_sales(Store.read(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by all-time revenue."""
    return sales.get_top_products(Store.read(spark, data_dir))


def top_products_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each sale date."""
    return sales.top_products_by_day(Store.read(spark, data_dir))


def daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product and sale date, omitting dates without order lines."""
    store = Store.read(spark, data_dir)
    return store.named(demand.daily_units(store)).select(
        "sale_date", *PRODUCT_COLUMNS, "units_sold"
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded revenue per product and sale date, omitting dates without order lines."""
    store = Store.read(spark, data_dir)
    revenue_col = to_amount("revenue_ticks").alias("daily_revenue")
    return store.named(anomalies.daily_revenue(store)).select(
        "sale_date", *PRODUCT_COLUMNS, revenue_col
    )


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and distinct orders per product and sale date, omitting dates without order lines."""
    return sales.daily_product_sales(Store.read(spark, data_dir))


def daily_sales_merge(
    spark: SparkSession,
    data_dir: str,
    feed_start: date = FEED_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Initialize the daily product sales table, merge the feed in weekly batches and return the table."""
    return daily_sales.run(
        spark, data_dir, resolve_output_path(spark, output_dir), feed_start
    )["product_days"]


def sales_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the report metrics by week, month and quarter."""
    return sales.rollup_by_period(Store.read(spark, data_dir))


def product_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's weekly revenue and rank with the previous week."""
    return sales.compare_week_over_week(Store.read(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by order status, showing how much is cancelled or pending."""
    return sales.revenue_by_status(Store.read(spark, data_dir))


def product_revenue_classes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank products by recent revenue and assign ABC classes."""
    return sales.assign_abc_classes(load_recent_store(spark, data_dir, as_of))


def products_bought_together(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each product's five most frequently co-purchased products in recent orders."""
    return baskets.find_co_purchased_products(load_recent_store(spark, data_dir, as_of))


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate daily orders and distinct customers over 1-, 7- and 28-day windows."""
    table = resolve_output_folder(spark, output_dir) / "daily_sketches"
    return sketches.rolling_customers(
        table.write(sketches.daily_sketches(Store.read(spark, data_dir)))
    )


def approx_product_buyers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate distinct orders and customers per product over the lookback window."""
    return sketches.product_buyers(load_recent_store(spark, data_dir, as_of))


def approx_quantity_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the median and upper quantiles of line quantity per product over the lookback window."""
    return sketches.quantity_quantiles(load_recent_store(spark, data_dir, as_of))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per day."""
    return sketches.order_value_quantiles(Store.read(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequently ordered products with approximate line counts."""
    return sketches.best_sellers(Store.read(spark, data_dir))
