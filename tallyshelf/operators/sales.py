"""Sales aggregations for the daily report and longer-term revenue analysis."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    coalesce,
    col,
    count_distinct,
    date_format,
    date_sub,
    desc,
    format_number,
    format_string,
    inline,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from tallyshelf.defaults import TOP_PRODUCTS
from tallyshelf.functions.dates import moment, week_start
from tallyshelf.functions.money import average_order_value, to_amount, to_rounded_amount
from tallyshelf.functions.text import normalize_match_key
from tallyshelf.operators.ranking import rank_within, with_running_totals
from tallyshelf.periods import Calendar
from tallyshelf.store import PRODUCT_COLUMNS, Store

SUMMARY_METRICS = ("total_revenue", "total_orders", "avg_order_value")
GRAINS = ("week", "month", "quarter")

# A product is class A if higher-ranked products account for under 80% of revenue, or B if under 95%.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Templates for the daily report email.
_EMAIL_SUBJECT_TEMPLATE = "Daily Sales Report — %s"
_EMAIL_BODY_TEMPLATE = "Sales of %s\n\nTotal Revenue: $%s\nTotal Orders: %s\n"


def units_sold() -> Column:
    return F.sum("quantity").alias("units_sold")


def revenue_ticks() -> Column:
    return F.sum("revenue_ticks").alias("revenue_ticks")


def revenue_sort_order() -> list[Column]:
    return [desc("revenue_ticks"), asc("product_id")]


def line_detail_columns() -> list[Column | str]:
    """Return the order line columns shown in reports."""
    return [
        "order_id",
        "order_date",
        "customer_name",
        *PRODUCT_COLUMNS,
        "quantity",
        to_amount("price_ticks").alias("unit_price"),
        to_amount("revenue_ticks").alias("line_total"),
    ]


def totals(lines_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute line count, revenue, distinct order count and average order value.

    Without grouping columns the result is always one row, with all zeros for empty input.
    """
    return (
        lines_df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            revenue_ticks(),
            count_distinct("order_id").alias("total_orders"),
        )
        .withColumns(_revenue_metric_columns())
        .select(*group_cols, "line_count", *SUMMARY_METRICS)
    )


def aggregate_daily_totals(store: Store) -> DataFrame:
    """Compute revenue, order count and average order value for each `report_date` with sales."""
    by_day = store.per_order(revenue_ticks()).groupBy(
        col("sale_date").alias("report_date")
    )
    return compute_summary_metrics(
        by_day.agg(revenue_ticks(), F.count("*").alias("total_orders"))
    )


def compute_summary_metrics(days: DataFrame) -> DataFrame:
    """Derive the summary metrics for each `report_date` from `revenue_ticks` and `total_orders`."""
    return days.withColumns(_revenue_metric_columns()).select(
        "report_date", *SUMMARY_METRICS
    )


def build_daily_summaries(
    lines_df: DataFrame, calendar: Calendar, generated_at: datetime
) -> DataFrame:
    """Return totals for every `report_date` in the calendar, zero-filling days without order lines."""
    return (
        calendar.to_frame(lines_df.sparkSession, "report_date")
        .join(totals(lines_df, ["report_date"]), "report_date", "left")
        .fillna(0)
        .select(
            "report_date",
            *SUMMARY_METRICS,
            moment(generated_at).alias("generated_at"),
            "line_count",
        )
    )


def build_report_emails(summaries_df: DataFrame) -> DataFrame:
    """Render the email subject and body for each daily summary."""
    body_args = [
        col("report_date").cast("string"),
        format_number("total_revenue", 2),
        "total_orders",
    ]
    return summaries_df.select(
        "report_date",
        format_string(
            _EMAIL_SUBJECT_TEMPLATE, date_format("report_date", "MMMM dd, yyyy")
        ).alias("subject"),
        format_string(_EMAIL_BODY_TEMPLATE, *body_args).alias("body"),
    )


def product_totals(lines_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate line count, units and revenue per product."""
    return lines_df.groupBy(*group_cols, "product_id").agg(
        F.count("*").alias("line_count"), units_sold(), revenue_ticks()
    )


def leaders(product_days: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top `count` products per `report_date` by unrounded revenue, with their `rank`.

    Spark also applies the limit before the shuffle, so no single task receives all of a day's products.
    """
    day_window = Window.partitionBy("report_date").orderBy(*revenue_sort_order())
    ranked_df = product_days.withColumn("rank", row_number().over(day_window))
    return ranked_df.where(col("rank") <= count)


def top_products(
    store: Store, product_days: DataFrame, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each day's top products in report format, with product details and rounded revenue."""
    return format_top_products(store.named(leaders(product_days, count)))


def format_top_products(top_products_df: DataFrame) -> DataFrame:
    return top_products_df.select(
        "report_date",
        "rank",
        *PRODUCT_COLUMNS,
        "units_sold",
        to_rounded_amount("revenue_ticks").alias("revenue"),
    )


def top_products_by_day(store: Store, count: int = TOP_PRODUCTS) -> DataFrame:
    product_days = store.per_product_and_day(units_sold(), revenue_ticks())
    return top_products(
        store, product_days.withColumnRenamed("sale_date", "report_date"), count
    )


def with_top_product(summaries_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Add the `top_product_id` for each `report_date`, or null for days without sales."""
    top_product_df = ranked_df.where(col("rank") == 1).select(
        "report_date", col("product_id").alias("top_product_id")
    )
    return summaries_df.join(top_product_df, "report_date", "left")


def aggregate_product_sales(store: Store) -> DataFrame:
    """Aggregate units and unrounded revenue for each product with sales."""
    return store.named(store.per_product([], units_sold(), revenue_ticks())).select(
        *PRODUCT_COLUMNS, "units_sold", to_amount("revenue_ticks").alias("revenue")
    )


def get_top_products(store: Store, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top `count` products across all of the store's orders, by descending revenue."""
    return (
        store.named(store.per_product([], units_sold(), revenue_ticks()))
        .orderBy(revenue_sort_order())
        .limit(count)
        .select(
            *PRODUCT_COLUMNS,
            "units_sold",
            to_rounded_amount("revenue_ticks").alias("revenue"),
        )
    )


def daily_product_sales(store: Store) -> DataFrame:
    """Aggregate units, unrounded revenue and distinct orders for each product-day with order lines."""
    order_products_df = store.per_order_and_product(
        F.sum("quantity").alias("quantity"), revenue_ticks()
    )
    product_days = (
        store.workload.deal(order_products_df, "product_id", "sale_date")
        .groupBy("product_id", "sale_date")
        .agg(units_sold(), revenue_ticks(), F.count("*").alias("order_count"))
    )
    return store.named(store.workload.deal(product_days, "product_id")).select(
        "sale_date",
        *PRODUCT_COLUMNS,
        "units_sold",
        to_amount("revenue_ticks").alias("daily_revenue"),
        "order_count",
    )


def rollup_by_period(store: Store, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Roll up the daily report metrics by week, month and quarter.

    Dates are bucketed so that no bucket crosses a period boundary at any grain. Orders are pre-aggregated
    to one row per bucket and products to one row per product-day, and only those rows are exploded by grain.
    """

    def explode_periods(date_col: str) -> Column:
        periods = [
            struct(
                lit(grain).alias("grain"), trunc(date_col, grain).alias("period_start")
            )
            for grain in grains
        ]
        return inline(array(periods))

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    bucket_start = array_max(array([trunc("sale_date", grain) for grain in grains]))
    order_totals_df = (
        store.with_items(store.items.where(col("product_id").isNotNull()))
        .per_order(units_sold(), revenue_ticks())
        .groupBy("order_id", bucket_start.alias("stretch"))
        .agg(*sum_columns("units_sold", "revenue_ticks"))
        .groupBy("stretch")
        .agg(
            *sum_columns("units_sold", "revenue_ticks"),
            F.count("*").alias("total_orders"),
        )
        .select("*", explode_periods("stretch"))
    )
    product_counts_df = (
        store.per_product_and_day(F.count("*"))
        .select("product_id", explode_periods("sale_date"))
        .distinct()
        .groupBy("grain", "period_start")
        .agg(F.count("*").alias("products_sold"))
    )
    return (
        order_totals_df.unionByName(product_counts_df, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            *sum_columns("revenue_ticks", "units_sold", "total_orders", "products_sold")
        )
        .withColumns(_revenue_metric_columns())
        .select(
            "grain",
            "period_start",
            "total_revenue",
            "total_orders",
            "products_sold",
            "units_sold",
            "avg_order_value",
        )
    )


def compare_week_over_week(store: Store) -> DataFrame:
    """Compare each product's weekly revenue and rank with the previous calendar week."""
    weekly_df = store.per_product(
        [week_start(col("sale_date")).alias("week_start")], revenue_ticks()
    )
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    sold_last_week = lag("week_start").over(product_window) == date_sub("week_start", 7)
    previous_ticks = when(
        sold_last_week, lag("revenue_ticks").over(product_window)
    ).otherwise(0)
    return rank_within(weekly_df, ["week_start"], revenue_sort_order()).select(
        "week_start",
        "product_id",
        to_amount("revenue_ticks").alias("revenue"),
        "rank",
        to_amount(previous_ticks).alias("previous_revenue"),
        when(sold_last_week, lag("rank").over(product_window)).alias("previous_rank"),
        to_amount(col("revenue_ticks") - previous_ticks).alias("revenue_change"),
    )


def revenue_by_status(store: Store) -> DataFrame:
    """Aggregate daily orders and revenue by order status, ignoring case and surrounding spaces."""
    status = coalesce(normalize_match_key("status"), lit("unknown")).alias("status")
    daily_total = F.sum("revenue_ticks").over(Window.partitionBy("sale_date"))
    return (
        store.per_order(revenue_ticks())
        .groupBy("sale_date", status)
        .agg(F.count("*").alias("order_count"), revenue_ticks())
        .select(
            "sale_date",
            "status",
            "order_count",
            to_amount("revenue_ticks").alias("revenue"),
            try_divide("revenue_ticks", daily_total).alias("revenue_share"),
        )
    )


def assign_abc_classes(store: Store) -> DataFrame:
    """Rank products with positive revenue and assign class A, B or C by cumulative revenue share."""
    revenue = col("revenue_ticks")
    positive_revenue_df = store.per_product([], units_sold(), revenue_ticks()).where(
        revenue > 0
    )
    running_total = col("running_total")
    grand_total = col("grand_total")
    preceding_total = running_total - revenue
    return with_running_totals(
        positive_revenue_df, revenue_sort_order(), revenue
    ).select(
        "product_id",
        "units_sold",
        to_amount(revenue).alias("revenue"),
        "rank",
        try_divide(running_total.cast("double"), grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        when(100 * preceding_total < CLASS_A_PERCENT * grand_total, "A")
        .when(100 * preceding_total < CLASS_B_PERCENT * grand_total, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def _revenue_metric_columns() -> dict[str, Column]:
    ticks = coalesce("revenue_ticks", lit(0))
    return {
        "total_revenue": to_rounded_amount(ticks),
        "avg_order_value": average_order_value(ticks, col("total_orders")),
    }
