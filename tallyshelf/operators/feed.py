"""Validation, late-arrival handling and database reconciliation for the live order line feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tallyshelf.defaults import REPORT_DELAY
from tallyshelf.functions.money import to_rounded_amount, to_ticks
from tallyshelf.operators.sales import revenue_ticks
from tallyshelf.periods import DAY
from tallyshelf.store import Store, with_measures

ACCEPTED = "accepted"

# Required order line fields, in the order they are validated and reported.
REQUIRED_LINE_FIELDS = (
    "order_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
)


def with_validation_outcome(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `outcome`: `missing_<field>` for the first null required field, else `unknown_product` or `accepted`."""
    null_checks = [
        when(col(field).isNull(), f"missing_{field}") for field in REQUIRED_LINE_FIELDS
    ]
    known_products = catalog.select("product_id", lit(ACCEPTED).alias("outcome"))
    return feed.join(known_products, "product_id", "left").select(
        *feed.columns,
        coalesce(*null_checks, "outcome", lit("unknown_product")).alias("outcome"),
    )


def filter_complete_lines(feed: DataFrame) -> DataFrame:
    """Drop records with a null required field and add the derived measure columns."""
    return with_measures(feed.dropna(subset=REQUIRED_LINE_FIELDS))


def filter_valid_lines(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep complete records whose product is in the catalog. Redelivered lines are not deduplicated."""
    return filter_complete_lines(feed).join(catalog, "product_id", "left_semi")


def is_on_time() -> Column:
    """Return whether a line arrived before the reporting cutoff for its sale date."""
    return col("received_at") < col("sale_date").cast("timestamp_ntz") + (
        DAY + REPORT_DELAY
    )


def compute_restatements(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each day's reported totals with its final totals, which include late-arriving lines."""
    is_reported = col("on_time")
    daily_totals = (
        filter_valid_lines(feed, catalog)
        .select(
            "line_id",
            "order_id",
            "sale_date",
            "revenue_ticks",
            is_on_time().alias("on_time"),
        )
        .distinct()
        .groupBy("sale_date", "order_id")
        .agg(
            F.sum(when(is_reported, col("revenue_ticks"))).alias("reported_ticks"),
            revenue_ticks(),
            count_if(~is_reported).alias("late_lines"),
        )
        .groupBy("sale_date")
        .agg(
            to_rounded_amount(coalesce(F.sum("reported_ticks"), lit(0))).alias(
                "reported_revenue"
            ),
            count("reported_ticks").alias("reported_orders"),
            to_rounded_amount(F.sum("revenue_ticks")).alias("final_revenue"),
            count("*").alias("final_orders"),
            F.sum("late_lines").alias("late_lines"),
        )
    )
    return daily_totals.withColumn(
        "needs_restatement",
        (col("reported_revenue") != col("final_revenue"))
        | (col("reported_orders") != col("final_orders")),
    )


def reconcile(feed: DataFrame, store: Store) -> DataFrame:
    """Return lines that are missing from either the feed or the database, or that differ between them."""

    def pack_compared_fields(lines: DataFrame, struct_name: str) -> DataFrame:
        normalized_lines = lines.withColumn("unit_price", to_ticks(col("unit_price")))
        return normalized_lines.select(
            "line_id", struct(*REQUIRED_LINE_FIELDS).alias(struct_name)
        )

    feed_record = col("sent")
    db_record = col("stored")
    mismatch_type = (
        when(feed_record.isNull(), "missing_in_feed")
        .when(db_record.isNull(), "missing_in_database")
        .otherwise("differs")
    )
    differing_fields = [
        when(~feed_record[field].eqNullSafe(db_record[field]), field)
        for field in REQUIRED_LINE_FIELDS
    ]
    return (
        pack_compared_fields(
            feed.select("line_id", *REQUIRED_LINE_FIELDS).dropDuplicates(["line_id"]),
            "sent",
        )
        .join(pack_compared_fields(store.dated_items(), "stored"), "line_id", "full")
        .where(~feed_record.eqNullSafe(db_record))
        .select(
            "line_id",
            mismatch_type.alias("finding"),
            when(mismatch_type == "differs", concat_ws(",", *differing_fields)).alias(
                "differing_fields"
            ),
            feed_record["quantity"].alias("feed_quantity"),
            db_record["quantity"].alias("database_quantity"),
        )
    )
