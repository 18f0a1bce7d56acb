"""Attribute nightly findings to orders and customers, and measure their sensitivity to the threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyshelf.defaults import Z_THRESHOLD
from tallyshelf.functions.money import to_amount
from tallyshelf.functions.text import normalize_match_key
from tallyshelf.functions.zscore import z_score_exceeds
from tallyshelf.operators import anomalies
from tallyshelf.operators.sales import revenue_ticks
from tallyshelf.sinks.staging import stage
from tallyshelf.store import Store

SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)


def attribute_spikes(store: Store, z_threshold: float = Z_THRESHOLD) -> DataFrame:
    """Return the order count, top order by revenue and high-quantity line count for each revenue spike."""
    profile = stage(anomalies.build_sales_profile(store))
    join_keys = ["product_id", "sale_date"]
    outlier_lines = when(
        z_score_exceeds(col("quantity"), z_threshold), col("lines")
    ).otherwise(0)
    spikes = stage(
        anomalies.with_revenue_baseline(anomalies.aggregate_profile_revenue(profile))
        .where(z_score_exceeds(col("revenue_ticks"), z_threshold))
        .select(*join_keys)
    )
    outlier_counts = (
        profile.join(spikes, join_keys, "left_semi")
        .join(anomalies.compute_quantity_baselines(profile), "product_id")
        .groupBy(*join_keys)
        .agg(F.sum(outlier_lines).alias("outsized_lines"))
    )
    # Group by a struct instead of the join keys so that Spark can still split skewed join partitions.
    order_revenue = (
        store.dated_items()
        .join(spikes, join_keys, "left_semi")
        .groupBy(struct(*join_keys, "order_id").alias("key"))
        .agg(revenue_ticks())
        .select("key.*", "revenue_ticks")
    )
    return (
        order_revenue.groupBy(*join_keys)
        .agg(
            to_amount(F.sum("revenue_ticks")).alias("daily_revenue"),
            count("*").alias("order_count"),
            min_by("order_id", struct(-col("revenue_ticks"), "order_id")).alias(
                "top_order_id"
            ),
            to_amount(F.max("revenue_ticks")).alias("top_order_revenue"),
        )
        .join(outlier_counts, join_keys)
    )


def profile_customer_anomalies(
    store: Store, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Summarize total and flagged purchases for each named customer with at least one high-quantity line."""
    baselines = stage(
        anomalies.compute_quantity_baselines(anomalies.count_lines_by_quantity(store))
    )
    is_flagged = col("flagged")
    has_flagged_lines = col("flagged_lines") > 0
    order_stats = (
        store.items.join(baselines, "product_id")
        .withColumn("flagged", z_score_exceeds(col("quantity"), z_threshold))
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_flagged).alias("flagged_lines"),
            F.sum(when(is_flagged, col("quantity"))).alias("flagged_units"),
        )
    )
    return (
        store.with_orders(order_stats)
        .groupBy(normalize_match_key("customer_name").alias("customer_key"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("flagged_lines").alias("flagged_lines"),
            count_if(has_flagged_lines).alias("flagged_orders"),
            F.sum("flagged_units").alias("flagged_units"),
            F.max(when(has_flagged_lines, col("order_date"))).alias("last_flagged_at"),
        )
        .where(col("customer_key").isNotNull() & has_flagged_lines)
    )


def sweep_thresholds(
    store: Store, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the findings and affected products at each z-score threshold."""
    profile = stage(anomalies.build_sales_profile(store))
    quantities = anomalies.with_quantity_baseline(profile)
    quantities = quantities.withColumns(
        {"value": col("quantity"), "times": col("lines")}
    )
    product_days = anomalies.with_revenue_baseline(
        anomalies.aggregate_profile_revenue(profile)
    )
    product_days = product_days.withColumns(
        {"value": col("revenue_ticks"), "times": lit(1)}
    )

    finding_counts = [
        F.sum(when(z_score_exceeds(col("value"), threshold), col("times")))
        for threshold in thresholds
    ]
    threshold_totals = [
        struct(
            lit(float(threshold)).alias("z_threshold"),
            zeroifnull(F.sum(col("found")[index])).alias("anomaly_count"),
            count(col("found")[index]).alias("product_count"),
        )
        for index, threshold in enumerate(thresholds)
    ]

    def count_by_threshold(df: DataFrame, category: str) -> DataFrame:
        return (
            df.groupBy("product_id")
            .agg(array(finding_counts).alias("found"))
            .agg(array(threshold_totals).alias("thresholds"))
            .select(lit(category).alias("anomaly_category"), inline("thresholds"))
        )

    return count_by_threshold(quantities, anomalies.HIGH_QUANTITY_ORDERS).union(
        count_by_threshold(product_days, anomalies.SALES_SPIKES)
    )
