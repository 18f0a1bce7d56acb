"""The store's three source tables and the joins that combine them into order lines."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyshelf import joins
from tallyshelf.bloom import BloomFilter
from tallyshelf.functions.money import to_ticks
from tallyshelf.periods import Period
from tallyshelf.ranges import RangeCover
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.staging import stage
from tallyshelf.sources.tables import ORDER_ITEMS, PRODUCTS, STORE_TABLES
from tallyshelf.workload import Workload

PRODUCT_COLUMNS = ("product_id", "product_name", "sku")

# ID ranges are not selective enough if they match more than this multiple of the filtered order count.
_LOOSE_RANGES = 1.5


def to_catalog(products: DataFrame) -> DataFrame:
    """Rename the products table's columns to the names used in output tables."""
    return products.withColumnsRenamed({"id": "product_id", "name": "product_name"})


def read_catalog(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    return to_catalog(PRODUCTS.read(spark, data_dir, verify))


def with_revenue(items: DataFrame) -> DataFrame:
    """Add `price_ticks` and the signed `revenue_ticks`."""
    price_ticks = to_ticks(col("unit_price"))
    return items.withColumns(
        {"price_ticks": price_ticks, "revenue_ticks": col("quantity") * price_ticks}
    )


def with_sale_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("sale_date", col("order_date").cast("date"))


def with_measures(lines: DataFrame) -> DataFrame:
    """Add sale date and revenue columns to batch or streaming order lines."""
    return with_revenue(with_sale_date(lines))


@dataclass(frozen=True)
class Store:
    """Products, orders and order items, with ID columns named `product_id`, `order_id` and `line_id`.

    An order line is an item whose order and product both exist. Orders are not filtered by status, and
    lines are not deduplicated. Orders are broadcast when `order_count` is known to be small.
    A store read from a directory sizes its shuffles by item count, using `workload`.
    """

    products: DataFrame
    orders: DataFrame
    items: DataFrame
    order_count: int | None = None
    workload: Workload = Workload()

    @classmethod
    def of(cls, products: DataFrame, orders: DataFrame, items: DataFrame) -> Store:
        """Create a store from three DataFrames that match the declared schemas."""
        return cls(
            to_catalog(products),
            orders.withColumnRenamed("id", "order_id"),
            items.withColumnRenamed("id", "line_id"),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, verify: bool = False) -> Store:
        readers = [
            partial(table.read, spark, data_dir, verify) for table in STORE_TABLES
        ]
        store = cls.of(*run_concurrently(spark, *readers))
        is_bucketed = ORDER_ITEMS.buckets(spark, data_dir) is not None
        return replace(store, workload=Workload(store.items, "order_id", is_bucketed))

    @property
    def spark(self) -> SparkSession:
        return self.products.sparkSession

    def during(self, period: Period) -> Store:
        """Filter the store to orders placed in the given period."""
        return self.where(period.contains(col("order_date")))

    def where(self, condition: Column) -> Store:
        """Filter the store to orders that match the condition.

        Items carry only their order's ID, so a plain join would shuffle the full history. Instead, a small job
        computes a few ranges covering the matching IDs, and the items scan skips row groups outside them.
        IDs are assigned on insert, so a period's ranges are usually narrow. If they are not, and there are too
        many orders to broadcast, a Bloom filter drops non-matching items before the shuffle.
        """
        orders = self.orders.where(condition)
        id_ranges = RangeCover.of_ids(orders, "order_id")
        in_range = id_ranges.contains("order_id")
        items = self.items.where(in_range)
        if joins.BROADCAST_ROWS < id_ranges.rows <= BloomFilter.capacity():
            if self.orders.where(in_range).count() > _LOOSE_RANGES * id_ranges.rows:
                items = BloomFilter.of(orders, "order_id", id_ranges.rows).thin_out(
                    items, "order_id"
                )
        should_size_shuffles = (
            self.workload.rows is not None and id_ranges.rows > joins.BROADCAST_ROWS
        )
        workload = replace(self.workload, rows=items if should_size_shuffles else None)
        return replace(
            self,
            orders=orders,
            items=items,
            order_count=id_ranges.rows,
            workload=workload,
        )

    def with_items(self, items: DataFrame) -> Store:
        """Return a copy of the store that uses the given filtered or enriched items in its joins."""
        return replace(self, items=items)

    def dated_items(self) -> DataFrame:
        """Return items with their order columns and measures, including products missing from the catalog."""
        return with_revenue(self._with_dealt_orders(self.workload.by_key(self.items)))

    def lines(self) -> DataFrame:
        """Return order lines with their order columns, product name, SKU and measures."""
        return self.named(self.dated_items())

    def per_product(self, keys: list[Column | str], *aggregates: Column) -> DataFrame:
        """Aggregate order lines by product and any additional grouping keys.

        The catalog join runs after the aggregation, so a best seller's lines are partially
        aggregated map-side instead of being shuffled to a single task.
        """
        return self.listed(
            self.dated_items().groupBy("product_id", *keys).agg(*aggregates)
        )

    def per_product_and_day(self, *aggregates: Column) -> DataFrame:
        """Aggregate order lines by product and `sale_date`.

        There are nearly as many groups as lines, so large inputs are repartitioned across enough tasks.
        Including the date in the partition key prevents skew from best sellers.
        """
        if not self.workload.tasks:
            return self.per_product(["sale_date"], *aggregates)
        repartition = self.workload.deal
        keys = ("product_id", "sale_date")
        daily_aggregates = (
            repartition(self.dated_items(), *keys).groupBy(*keys).agg(*aggregates)
        )
        # Spark would push a semi-join below the repartition, reverting to the session's shuffle partition count.
        catalog_ids = (
            repartition(self.products, "product_id").select("product_id").distinct()
        )
        return repartition(daily_aggregates, "product_id").join(
            catalog_ids, "product_id"
        )

    def per_order(self, *aggregates: Column) -> DataFrame:
        """Aggregate lines by order, then join the order columns. Orders without lines are excluded."""
        items = with_revenue(self.workload.by_key(self.listed_items()))
        return self._with_dealt_orders(items.groupBy("order_id").agg(*aggregates))

    def per_order_and_product(self, *aggregates: Column) -> DataFrame:
        """Aggregate items by order and product, then join the order columns. The catalog is not checked.

        Grouping by order after the join would reuse the join's partitioning, which stops Spark from
        splitting a skewed partition. Aggregating first reduces a very large order's row count instead.
        """
        items = with_revenue(self.workload.by_key(self.items))
        return self._with_dealt_orders(
            items.groupBy("order_id", "product_id").agg(*aggregates)
        )

    def with_orders(self, df: DataFrame) -> DataFrame:
        """Add the order columns and `sale_date`, dropping rows with no matching order."""
        return df.join(
            joins.lookup_side(with_sale_date(self.orders), self.order_count), "order_id"
        )

    def listed(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose product is in the catalog."""
        return df.join(self.products, "product_id", "left_semi")

    def listed_items(self) -> DataFrame:
        """Return items whose product is in the catalog, anti-joining the few unknown IDs to avoid shuffling items."""
        unknown_ids = stage(
            self.items.select("product_id")
            .distinct()
            .join(self.products, "product_id", "left_anti")
        )
        unknown_count = unknown_ids.count() if self.workload.tasks else None
        return self.items.join(
            joins.lookup_side(unknown_ids, unknown_count), "product_id", "left_anti"
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Add `product_name` and `sku`, dropping rows with no matching product."""
        return df.join(self.products.select(*PRODUCT_COLUMNS), "product_id")

    def _with_dealt_orders(self, df: DataFrame) -> DataFrame:
        """Apply `with_orders` to rows already partitioned by `workload.by_key`, co-partitioning the orders."""
        return replace(self, orders=self.workload.by_key(self.orders)).with_orders(df)
