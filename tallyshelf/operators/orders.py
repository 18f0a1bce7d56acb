"""Order-level data quality checks. They use every line item of an order, regardless of product."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyshelf.functions.dates import time_bucket
from tallyshelf.functions.money import TICKS_PER_CENT, to_amount, to_ticks
from tallyshelf.functions.text import normalize_match_key
from tallyshelf.operators.sales import revenue_ticks
from tallyshelf.store import Store, with_revenue

# Line hashes are summed in chunks of this width so that the sum cannot overflow for any realistic order.
_HASH_CHUNK_BITS = 21

# Two hashes of an order's customer and line items. Orders match when both are equal.
_FINGERPRINT_COLUMNS = ("kind_a", "kind_b")

# Order IDs are unique, so an ID block holds at most 65,536 orders.
ID_BLOCK_BITS = 16


def find_total_mismatches(store: Store) -> DataFrame:
    """Find orders with no line items, or whose charged total differs from the line total by more than a cent."""
    lines_total_ticks = coalesce("revenue_ticks", lit(0))
    charged_ticks = to_ticks(col("total_amount"))
    difference = charged_ticks - lines_total_ticks
    mismatch_type = (
        when(col("line_count").isNull(), "no_lines")
        .when(difference > TICKS_PER_CENT, "over")
        .when(difference < -TICKS_PER_CENT, "under")
    )
    return (
        store.orders.join(_aggregate_item_totals(store), "order_id", "left")
        .select(
            "order_id",
            "order_date",
            to_amount(charged_ticks).alias("total_amount"),
            coalesce("line_count", lit(0)).alias("line_count"),
            to_amount(lines_total_ticks).alias("lines_total"),
            to_amount(difference).alias("difference"),
            mismatch_type.alias("finding"),
        )
        .dropna(subset="finding")
    )


def find_duplicate_submissions(
    store: Store, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find orders with the same customer and line items as an order placed at most `max_gap` earlier.

    Each order is compared only with the previous order that has the same fingerprint. Fingerprints can
    be heavily skewed, e.g. by a walk-in customer name with a popular basket, or by an endlessly replayed
    order. Predecessors are therefore found in two steps, each over small window partitions.
    """
    order_hashes = [
        xxhash64(lit(seed), "customer", "line_count", "fingerprint") for seed in (1, 2)
    ]
    orders_df = (
        store.with_orders(
            _aggregate_item_totals(store, _fingerprint().alias("fingerprint"))
        )
        .withColumn("customer", normalize_match_key("customer_name"))
        .dropna(subset="customer")
        .withColumns(dict(zip(_FINGERPRINT_COLUMNS, order_hashes)))
    )
    linked_df = _with_earlier_predecessor(
        _with_simultaneous_predecessor(orders_df), max_gap
    )
    return linked_df.dropna(subset="previous_order_id").select(
        "order_id",
        "previous_order_id",
        "order_date",
        "line_count",
        to_amount("revenue_ticks").alias("lines_total"),
    )


def _with_simultaneous_predecessor(orders_df: DataFrame) -> DataFrame:
    """Add `previous_order_id` and `last_id` within each group sharing a fingerprint, timestamp and ID block."""
    group_window = Window.partitionBy(
        *_FINGERPRINT_COLUMNS, "order_date", "id_block"
    ).orderBy("order_id")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return orders_df.withColumn(
        "id_block", shiftright("order_id", ID_BLOCK_BITS)
    ).withColumns(
        {
            "previous_order_id": lag("order_id").over(group_window),
            "last_id": F.max("order_id").over(full_window),
        }
    )


def _with_earlier_predecessor(linked_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Link the first order of each group to the last order of the previous group, if within `max_gap`.

    First orders are partitioned by time bucket. Those near the end of a bucket are replicated into the next,
    as predecessors only. Orders that already have a predecessor pass through in partitions of their own.
    """
    order_date = col("order_date")
    bucket_width = max(6 * max_gap, timedelta(hours=1))
    order_bucket = time_bucket(order_date, bucket_width)
    bucket_window = Window.partitionBy(
        *_FINGERPRINT_COLUMNS, "slot", "previous_order_id"
    ).orderBy("order_date", "order_id")
    predecessor_id = when(
        order_date <= lag(order_date).over(bucket_window) + max_gap,
        lag("last_id").over(bucket_window),
    )
    return (
        linked_df.withColumn(
            "slot",
            explode(
                sequence(order_bucket, time_bucket(order_date + max_gap, bucket_width))
            ),
        )
        .withColumn("previous_order_id", coalesce("previous_order_id", predecessor_id))
        .where(col("slot") == order_bucket)
    )


def _aggregate_item_totals(store: Store, *aggregates: Column) -> DataFrame:
    items_by_order = with_revenue(store.items).groupBy("order_id")
    return items_by_order.agg(
        count("*").alias("line_count"), revenue_ticks(), *aggregates
    )


def _fingerprint() -> Column:
    """Return a 126-bit hash of an order's line items that ignores their ordering but counts duplicates.

    The hash is a sum, so it is partially aggregated map-side and never collects an order's lines into a list.
    """
    hashes = [
        xxhash64(lit(seed), "product_id", "quantity", "price_ticks") for seed in (1, 2)
    ]
    return struct(
        [
            F.sum(
                shiftrightunsigned(line_hash, shift).bitwiseAND(2**_HASH_CHUNK_BITS - 1)
            )
            for line_hash in hashes
            for shift in range(0, 64 - _HASH_CHUNK_BITS, _HASH_CHUNK_BITS)
        ]
    )
