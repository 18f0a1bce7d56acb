"""Find each product's exact top-k co-purchased products (companions) without enumerating all pairs.

Products below the minimum order count are dropped, and identical baskets are deduplicated into one weighted
basket. Candidates are then processed in tiers of descending popularity. A pair's co-occurrence count is bounded
by the order count of its less frequent product, so pairs whose upper bound cannot reach the top k are pruned.

Pruning is most effective when product popularity is skewed, as in any real catalog. If popularity is
roughly uniform and no pair dominates, few candidates are pruned and the cost remains quadratic in
basket size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tallyshelf import joins
from tallyshelf.operators.ranking import with_global_rank
from tallyshelf.sinks.staging import stage
from tallyshelf.store import Store
from tallyshelf.workload import Workload, estimate_task_count

# Baskets with more products than this are salted so that their self-join runs across several tasks.
BULK_ORDER_THRESHOLD = 2048
FIRST_TIER_SIZE = 64
TIER_GROWTH_FACTOR = 16

_PAIR_KEYS = ("product_id", "companion_id")
# Fraction of `seekers` rows sampled to estimate the total pair count, which determines the task count.
_SIZING_SAMPLE_FRACTION = 0.01


def find_co_purchased_products(
    store: Store,
    count: int = 5,
    min_shared_orders: int = 2,
    bulk_size: int = BULK_ORDER_THRESHOLD,
) -> DataFrame:
    """Return each product's top `count` companions with confidence and lift. `bulk_size` only affects performance."""
    purchases = store.with_items(store.items.where(col("quantity") > 0))
    catalog_purchases = purchases.with_items(purchases.listed_items())
    order_products = stage(
        catalog_purchases.per_order_and_product(F.count("*")).select(
            "order_id", "product_id"
        )
    )
    products = stage(_assign_popularity_tiers(order_products, min_shared_orders))
    # Both hints select a hash join with products as the build side, which avoids sorting a hot key's rows in one task.
    join_hint = (
        "broadcast" if products.count() <= joins.BROADCAST_ROWS else "shuffle_hash"
    )
    workload = store.workload
    baskets = stage(
        _deduplicate_baskets(
            order_products.join(products.hint(join_hint), "product_id"),
            bulk_size,
            workload,
        )
    )

    # A product's cutoff (`bar`) is its k-th ranking key. Until it has k companions, only `min_shared_orders` applies.
    default_cutoff = _ranking_key(lit(min_shared_orders - 1), lit(-(2**63)))
    top_k = order_products.select(
        "product_id", col("product_id").alias("companion_id")
    ).limit(0)
    top_k = top_k.withColumns({"shared_orders": lit(0).cast("long"), "rank": lit(0)})
    tier_bounds = products.groupBy("tier").agg(F.max("orders"), F.min("product_id"))
    for tier, max_orders, min_product_id in sorted(tier_bounds.collect()):
        cutoff = _ranking_key(col("shared_orders"), col("companion_id")).alias("bar")
        cutoffs = top_k.where(col("rank") == count).select("product_id", cutoff)
        eligible_items = (
            baskets.join(cutoffs.hint(join_hint), "product_id", "left")
            .withColumn("bar", coalesce("bar", default_cutoff))
            .where(_can_reach_top_k(lit(max_orders), lit(min_product_id)))
        )
        pair_counts = _count_shared_orders(
            eligible_items, baskets.where(col("tier") == tier), workload
        )
        top_k = stage(
            _best(
                top_k.drop("rank").union(
                    pair_counts.where(col("shared_orders") >= min_shared_orders)
                ),
                count,
            )
        )

    total_orders = workload.by_key(order_products.select("order_id")).distinct().count()
    order_counts = products.select("product_id", "orders")
    confidence = col("shared_orders") / col("orders")
    return (
        top_k.join(order_counts, "product_id")
        .join(order_counts.toDF("companion_id", "companion_orders"), "companion_id")
        .select(
            "product_id",
            "rank",
            "companion_id",
            "shared_orders",
            confidence.alias("confidence"),
            (confidence * total_orders / col("companion_orders")).alias("lift"),
        )
    )


def candidate_pairs(
    seekers: DataFrame, offered: DataFrame, workload: Workload = Workload()
) -> DataFrame:
    """Pair each product in `seekers` with the `offered` products in the same basket that can still reach its top k."""
    exploded_salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    candidates = offered.select(
        "order_id",
        exploded_salt,
        col("product_id").alias("companion_id"),
        col("orders").alias("companion_orders"),
    )
    join_keys = ["order_id", "part"]
    return (
        workload.deal(
            seekers.withColumn("part", pmod(xxhash64("product_id"), "parts")),
            *join_keys
        )
        .join(workload.deal(candidates, *join_keys), join_keys)
        .where(col("product_id") != col("companion_id"))
        .where(_can_reach_top_k(col("companion_orders"), col("companion_id")))
        .select(*_PAIR_KEYS, "weight")
    )


def _count_shared_orders(
    seekers: DataFrame, offered: DataFrame, workload: Workload
) -> DataFrame:
    """Count `shared_orders` per candidate pair. Pairs can far outnumber order lines, so partitions scale with them."""
    pairs = candidate_pairs(seekers, offered, workload)
    if workload.tasks:
        estimated_pairs = (
            candidate_pairs(
                seekers.sample(_SIZING_SAMPLE_FRACTION, seed=0), offered, workload
            ).count()
            / _SIZING_SAMPLE_FRACTION
        )
        pairs = pairs.repartition(
            max(estimate_task_count(estimated_pairs), workload.tasks), *_PAIR_KEYS
        )
    return pairs.groupBy(*_PAIR_KEYS).agg(F.sum("weight").alias("shared_orders"))


def _assign_popularity_tiers(order_products: DataFrame, min_orders: int) -> DataFrame:
    """Return `orders` and `tier` for products with at least `min_orders` orders. Tier sizes grow geometrically."""
    order_counts = (
        order_products.groupBy("product_id")
        .agg(F.count("*").alias("orders"))
        .where(col("orders") >= min_orders)
    )
    tier = greatest(
        ceil(log(float(TIER_GROWTH_FACTOR), col("rank") / FIRST_TIER_SIZE)), lit(0)
    )
    return with_global_rank(order_counts, [desc("orders"), "product_id"]).select(
        "product_id", "orders", tier.alias("tier")
    )


def _deduplicate_baskets(
    order_products: DataFrame, bulk_size: int, workload: Workload
) -> DataFrame:
    """Keep one order's rows per distinct set of two or more products, with that set's order count as `weight`.

    Sets are fingerprinted by two sums of hashes, so even a very large basket is never collected into an array.
    """
    hashes = [
        xxhash64(lit(seed), "product_id").cast("decimal(28,0)") for seed in (1, 2)
    ]
    order_products = workload.by_key(order_products)
    fingerprints = (
        order_products.groupBy("order_id")
        .agg(F.count("*").alias("size"), struct(*map(F.sum, hashes)).alias("contents"))
        .where(col("size") > 1)
    )
    representative_orders = (
        workload.deal(fingerprints, "size", "contents")
        .groupBy("size", "contents")
        .agg(F.min("order_id").alias("order_id"), F.count("*").alias("weight"))
        .select("order_id", "weight", ceil(col("size") / bulk_size).alias("parts"))
    )
    return order_products.join(workload.by_key(representative_orders), "order_id")


def _ranking_key(shared_orders: Column, companion_id: Column) -> Column:
    return struct(
        shared_orders.cast("long").alias("shared"),
        companion_id.cast("long").alias("id"),
    )


def _can_reach_top_k(companion_orders: Column, companion_id: Column) -> Column:
    upper_bound = least("orders", companion_orders)
    cutoff = col("bar")
    return (upper_bound > cutoff["shared"]) | (
        (upper_bound == cutoff["shared"]) & (companion_id < cutoff["id"])
    )


def _best(shared: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("shared_orders"), "companion_id"
    )
    return shared.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= count
    )
