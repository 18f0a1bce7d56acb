"""Queries on the source tables: scans, order lines and data quality checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyshelf.defaults import TARGET_FILE_BYTES
from tallyshelf.functions.money import to_amount
from tallyshelf.functions.text import normalize_match_key
from tallyshelf.jobs import compaction, load
from tallyshelf.operators import feed, orders, quality
from tallyshelf.operators.sales import line_detail_columns, revenue_ticks, units_sold
from tallyshelf.periods import Period, start_of_day
from tallyshelf.plans.context import (
    AS_OF,
    FEED_START,
    resolve_output_path,
    load_recent_store,
)
from tallyshelf.sources.tables import ORDER_FEED, STORE_TABLES
from tallyshelf.store import PRODUCT_COLUMNS, Store, read_catalog, with_revenue


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three store tables with their declared schemas and return row and null counts per column."""
    return quality.column_profile(
        {table.name: table.read(spark, data_dir) for table in STORE_TABLES}
    )


def product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock level of each product."""
    return read_catalog(spark, data_dir).select(*PRODUCT_COLUMNS, "stock_quantity")


def source_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the store tables, quarantine orphaned lines and return the count for each data quality check."""
    return load.load(spark, data_dir, resolve_output_path(spark, output_dir))["checks"]


def order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all order lines, denormalized with order, product, line total and sale date."""
    return load.flatten(spark, data_dir, resolve_output_path(spark, output_dir))[
        "order_lines"
    ]


def loaded_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the store bucketed by order and compute per-order line count, units and revenue without a shuffle."""
    loaded_tables = load.load(spark, data_dir, resolve_output_path(spark, output_dir))
    store = Store.of(*(loaded_tables[table.name] for table in STORE_TABLES))
    # Every loaded item has a matching product, so no catalog join is needed.
    by_order = with_revenue(store.items).groupBy("order_id")
    return store.with_orders(
        by_order.agg(count("*").alias("lines"), units_sold(), revenue_ticks())
    ).select(
        "order_id",
        "order_date",
        "status",
        "lines",
        "units_sold",
        to_amount("revenue_ticks").alias("revenue"),
    )


def lines_for_date(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the order lines for the day before `as_of`."""
    store = Store.read(spark, data_dir).during(Period.days_before(as_of.date(), 1))
    return store.lines().select(line_detail_columns())


def lines_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the order lines in the lookback window used for forecasting and anomaly detection."""
    return (
        load_recent_store(spark, data_dir, as_of)
        .lines()
        .select("line_id", *line_detail_columns(), "sale_date")
    )


def revoked_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of cancelled and refunded orders.

    All reports include these lines. Their IDs are scattered across the full history.
    """
    status = normalize_match_key("status")
    revoked_store = Store.read(spark, data_dir).where(
        status.isin("cancelled", "refunded")
    )
    return revoked_store.lines().select(
        "line_id", *line_detail_columns(), status.alias("status")
    )


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and sale date of each order line."""
    lines_df = Store.read(spark, data_dir).lines()
    return lines_df.select(
        "line_id", to_amount("revenue_ticks").alias("line_total"), "sale_date"
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no lines or whose charged total does not match the sum of their lines."""
    return orders.find_total_mismatches(Store.read(spark, data_dir))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate orders: same customer and lines as an order placed up to ten minutes earlier."""
    return orders.find_duplicate_submissions(Store.read(spark, data_dir))


def feed_reconciliation(
    spark: SparkSession, data_dir: str, feed_start: date = FEED_START
) -> DataFrame:
    """Return the order lines since `feed_start` that differ between the feed and the database."""
    store = Store.read(spark, data_dir).during(Period(start_of_day(feed_start)))
    return feed.reconcile(ORDER_FEED.read(spark, data_dir), store)


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's originally reported metrics with those restated for all late-arriving lines."""
    return feed.compute_restatements(
        ORDER_FEED.read(spark, data_dir), read_catalog(spark, data_dir)
    )


def stored_lines_compaction_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    target_bytes: int = TARGET_FILE_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the feed by arrival date, compact closed days and return line and file counts per sale date."""
    output_dir = resolve_output_path(spark, output_dir)
    table_dir = f"{output_dir}/stored_lines"
    compaction.ingest_landed_feed(spark, data_dir, table_dir)
    report_df = compaction.run(spark, table_dir, output_dir, as_of, target_bytes)[
        "compaction"
    ]
    daily_stats_df = compaction.summarize_stored_days(spark, table_dir).join(
        report_df, "sale_date"
    )
    file_count_cols = ("files_before", "files_after", "files_on_disk")
    return daily_stats_df.select(
        "sale_date",
        "is_closed",
        "line_count",
        "delivery_days",
        "revenue",
        *file_count_cols,
    )
